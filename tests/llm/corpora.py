"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.llm.corpus import WORD_PATTERN
from tests.support import frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shingle set_id size weight score copies tokens item position start word count place shard "
    "slot training label columns draw row host path rule verdict code"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower_case: bool = False) -> list[str]:
    text = text or ""
    return re.findall(WORD_PATTERN, text.translate(_LOWER) if lower_case else text)


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_words(words: list[str], *positions: int, prefix: str = "x") -> list[str]:
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Build rows with null, blank, very long and duplicate texts, plus duplicate and null ids."""
    texts = [
        None,
        None,
        "",
        " \t\n",
        "É\u00a0é \x1c",
        "y" * 300_000,
        " ".join(generate_words(-1, 30_000)),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[0],
        rows[4],
        (first_id + 2, None),
        (None, "a row without an id"),
    ]


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Drop null ids and keep the lexicographically greatest text per id, as the operators do."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(text or "", texts.get(doc_id, ""))
    return texts


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus conflicting columns."""
    return with_conflicting_columns(
        frame(spark, f"doc_id long, text string{extra_schema}", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search("Python|Pandas|Arrow", df._jdf.queryExecution().analyzed().toString())
    )
