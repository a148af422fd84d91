from routemart.operators.frames import explode_variants, null_safe_join
from tests.support import to_multiset, frame


def test_explode_variants_uses_original_values_and_preserves_other_columns(spark):
    df = frame(spark, "id string, a int, b int", [("x", 1, 2)])
    exploded_df = explode_variants(df, {}, {"a": "b", "b": "a"}, {"sum": "a + b"})
    assert exploded_df.columns == ["id", "a", "b", "sum"]
    assert to_multiset(exploded_df) == to_multiset(
        [("x", 1, 2, None), ("x", 2, 1, None), ("x", 1, 2, 3)]
    )


def test_null_safe_join_matches_null_to_null_but_not_empty_string(spark):
    left_df = frame(spark, "key string", [(None,), ("",)])
    right_df = frame(spark, "key string, found int", [(None, 1)])
    assert to_multiset(
        null_safe_join(left_df, right_df, ["key"], "left")
    ) == to_multiset([(None, 1), ("", None)])
