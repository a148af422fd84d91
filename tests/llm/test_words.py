import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from routemart.llm.arrays import split_lists, expand_ranges
from routemart.llm.tasks import split_batches
from routemart.llm.words import Words, hash_strings
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉ\x00\x1c\u00a0 \t\n\x0b", max_size=60), max_size=6
)


@given(TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_and_only_equal_tokens_share_a_hash(
    texts, lower_case
):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], lower_case)
    expected = [split_words(text, lower_case) for text in texts]
    tokens = words.strings.to_pylist()
    assert split_lists(tokens, words.counts) == expected
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )
    joined = words.joined(expand_ranges(words.starts, words.counts), words.counts)
    assert joined.to_pylist() == [" ".join(doc_tokens) for doc_tokens in expected]


def test_long_word_hash_is_order_sensitive_and_prefix_hash_ignores_suffix():
    strings = pa.array(["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8])
    assert len(set(hash_strings(strings))) == 2
    assert len(set(hash_strings(strings, 5))) == 1


def test_split_batches_preserves_all_rows_and_isolates_oversized_row():
    batch = pa.record_batch({"text": ["a", None, "b" * 50, "c", "d"]})
    chunks = split_batches([batch, batch.slice(0, 0)], max_bytes=10)
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        ["a", None],
        ["b" * 50],
        ["c", "d"],
    ]
