import pytest

from routemart.llm.url_filter import apply_url_rules
from tests.llm.corpora import uses_python_udf, with_conflicting_columns
from tests.support import to_multiset, frame

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"

# Synthetic rules and URLs.
URL_RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("test", "/ad", "block"),
    ("test", "/ad", "allow"),
    ("invalid", None, "block"),
    (None, "/", "block"),
    ("org", "/", None),
]
LONG_PATH = "/en" * 50_000
EXPECTED_VERDICTS = {
    "http://EXAMPLE.com/en/1?a=/b#c": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com?to=x://y/en/": ("example.com", "", None, "review"),
    "https://example.com.org/en/": ("example.com.org", "/en/", None, "review"),
    f"https://example.com{LONG_PATH}": (
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    "ftp://É.test/adverts\n": ("É.test", "/adverts\n", "test/ad", "block"),
    "://a..invalid": ("a..invalid", "", "invalid", "block"),
    "example.com/en/": ("", "", None, "review"),
    "": ("", "", None, "review"),
    None: ("", "", None, "review"),
}


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_longest_matching_rule_applies_despite_hash_prefix_collisions(
    spark, prefix_bytes
):
    unrelated_rules = [(f"site{i}.example", "/", "block") for i in range(2000)]
    rows = list(zip([None, *range(len(EXPECTED_VERDICTS))], EXPECTED_VERDICTS))
    pages = with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows * 2))
    rules = frame(spark, RULES_SCHEMA, URL_RULES + unrelated_rules)
    actual = apply_url_rules(pages, rules, default="review", prefix_bytes=prefix_bytes)
    assert not uses_python_udf(actual)
    assert to_multiset(actual) == to_multiset(
        (page_id, *EXPECTED_VERDICTS[url], url) for page_id, url in rows
    )


def test_empty_rules_allow_all_and_empty_pages_return_no_rows(spark):
    pages = frame(spark, PAGES_SCHEMA, [(1, "http://a.test/")])
    rules = frame(spark, RULES_SCHEMA, URL_RULES)
    assert apply_url_rules(pages, rules.limit(0)).first().verdict == "allow"
    assert apply_url_rules(pages.limit(0), rules).collect() == []
