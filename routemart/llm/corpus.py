"""Shared conventions and helpers for document tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routemart.session import prepare_session

# Words are delimited by the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{source_dir}/{name}.parquet")


def is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: Sequence[str] = ("text",)
) -> DataFrame:
    """Return one row per non-null ``key``, for operators that report by key.

    Among duplicates, keep the row whose ``content`` columns sort last. Ties are broken by the other
    columns cast to string, so task retries are deterministic. Keys are checked for duplicates
    first, which avoids shuffling the content when they are already unique.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").isEmpty():
        return df
    rank_col = make_temp_column_name(df, "place")
    # Cast to string because map columns are not orderable.
    tiebreaker = F.struct("*").dropFields(*content).cast("string")
    window = Window.partitionBy(key).orderBy(*map(F.desc, content), F.desc(rank_col))
    df = df.withColumn(rank_col, tiebreaker)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def collect_lists_by_document(df: DataFrame) -> DataFrame:
    """Collect word-level rows into parallel arrays per ``doc_id``, bounded by document length."""
    value_cols = [name for name in df.columns if name != "doc_id"]
    # Repartition first, since map-side aggregation into lists would not reduce the shuffle size.
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*value_cols)).alias("rows"))
        .select("doc_id", *(f"rows.{name}" for name in value_cols))
    )


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
