"""Pipeline that turns raw documents into sharded training data.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All stages except the last preserve the input columns. Empty input gives empty output, and null text
is treated as empty. The first and last stages do not validate IDs. The three middle stages drop
rows with a null ``doc_id`` and deduplicate by ``doc_id``, keeping the row with the maximum text.
"""

from pyspark.sql import DataFrame, SparkSession

from routemart.llm.corpus import read_table
from routemart.llm.decontamination import drop_contaminated
from routemart.llm.jaccard_join import drop_near_duplicates
from routemart.llm.mixing import repeat_documents
from routemart.llm.queries import (
    QUALITY_THRESHOLD,
    SHARD_DIMENSIONS,
    SHARDS,
    build_mix_plan,
    build_quality_model,
    stored_bytes,
)
from routemart.llm.sharding import assign_shards
from routemart.llm.tasks import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if none are labeled."""
    model = build_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.keep_good(docs, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per exact or near-duplicate group, and all with no words."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to their target weights, dropping documents with no words."""
    return repeat_documents(docs, build_mix_plan(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a byte-balanced ``shard`` and a ``slot`` in it."""
    return assign_shards(docs, SHARD_DIMENSIONS, stored_bytes(), SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
