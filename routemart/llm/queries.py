"""Queries that apply the operators, with production parameters, to a folder of Parquet tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.llm.class_model import ClassModel
from routemart.llm.corpus import is_held_out, read_table
from routemart.llm.decontamination import build_contamination_report
from routemart.llm.jaccard_join import JaccardJoin
from routemart.llm.mixing import assign_cyclic_weights, plan_mix, count_document_words
from routemart.llm.neighbours import OneBitIndex
from routemart.llm.quality import QualityModel, train_quality
from routemart.llm.sharding import assign_shards
from routemart.llm.substring_dedup import remove_duplicate_substrings
from routemart.llm.toxicity import train_toxicity
from routemart.llm.url_filter import apply_url_rules

# Each model's held-out fold as (fold index, fold count), and the classification thresholds.
TOXICITY_FOLD = (1, 3)
LANGUAGE_FOLD = (2, 7)
QUALITY_FOLD = (0, 5)
TOXICITY_THRESHOLD, QUALITY_THRESHOLD = 0.7, 0.3

# Weights assigned round-robin to the sources, and the maximum number of epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# The crawl's allowlist and blocklist rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for query ``name``; only SQL-expressible queries have it."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def build_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the production quality model on ``labels.quality``, excluding the held-out fold."""
    train_labels = labels.filter(~is_held_out(*QUALITY_FOLD)).selectExpr(
        "doc_id", "quality AS label"
    )
    return train_quality(docs, train_labels, metadata=["n_chars"])


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute how many copies of each document the production mix includes."""
    sizes = count_document_words(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MAX_EPOCHS)


def stored_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus a separator."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents whose word trigrams have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, source_dir, "documents")
    return JaccardJoin(docs, shingle_words=3, threshold=0.9).components()


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings")
    return OneBitIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for toxicity. Negative labels only help estimate the class prior."""
    docs = read_table(spark, source_dir, "documents")
    held_out = is_held_out(*TOXICITY_FOLD)
    labels = read_table(spark, source_dir, "labels").filter(~held_out)
    prior = labels.agg(F.zeroifnull(F.avg("toxic"))).first()[0]
    model = train_toxicity(docs.filter(~held_out), labels.filter("toxic = 1"), prior)
    return _to_predictions(model.score(docs), held_out, TOXICITY_THRESHOLD)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized weighted mix."""
    return build_mix_plan(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for word substitutions."""
    docs = read_table(spark, source_dir, "documents")
    return build_contamination_report(docs, read_table(spark, source_dir, "benchmark"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each crawled page's allow or block verdict and the matching rule."""
    rules = spark.range(1).select(
        F.explode(F.lit(list(map(list, URL_RULES)))).alias("rule")
    )
    rules = rules.selectExpr("rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict")
    return apply_url_rules(read_table(spark, source_dir, "pages"), rules).drop("url")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    doc_metadata = read_table(spark, source_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        stored_bytes().alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    content_key = F.struct("size", "text_crc32")
    sharded = assign_shards(
        doc_metadata, SHARD_DIMENSIONS, F.col("size"), SHARDS, group=content_key
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a class-based trigram model and a unigram baseline."""
    docs = read_table(spark, source_dir, "documents")
    model = ClassModel(docs, training=~is_held_out(*LANGUAGE_FOLD))
    return model.score().select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the words removed per document by deduplicating passages of 20 or more words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, source_dir, "documents"), min_words=20
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_table(spark, source_dir, "documents")
    model = build_quality_model(docs, read_table(spark, source_dir, "labels"))
    return _to_predictions(
        model.score(docs), is_held_out(*QUALITY_FOLD), QUALITY_THRESHOLD
    )


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
