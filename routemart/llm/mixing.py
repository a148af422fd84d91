"""Mix sources to target weights using capped water-filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemart.llm.corpus import WORD_PATTERN, deduplicate_by_key, make_temp_column_name
from routemart.llm.tasks import stored
from routemart.operators.frames import null_safe_join
from routemart.operators.ranking import with_running_totals

# Tie-breakers for duplicate ids, shared so that the plan and the mix keep the same row.
_CONTENT_COLUMNS = ("text", "source")


def count_document_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and the word count ``size`` (0 for a null or empty text).

    Rows with a null id are dropped. Duplicate ids keep the greatest text, with ties broken by the
    greatest source. Texts are never truncated, and other columns are ignored.
    """
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    docs = deduplicate_by_key(
        docs.select("doc_id", *_CONTENT_COLUMNS), content=_CONTENT_COLUMNS
    )
    return stored(docs.select("doc_id", "source", word_count.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    sources = stored(sizes.select("source").distinct().withColumn("all", F.lit(0)))
    ranked = with_running_totals(
        sources, ["all"], [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    max_epochs: float,
    fraction: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The budget is ``fraction`` of the total size, allocated to sources by ``water_fill``. Each
    document is included once per full epoch of its source. The remainder is filled in a seeded
    random order, which brings the source within half a document of its ``target``. No document gets
    more copies than ``max_epochs``, rounded up.

    ``sizes`` is the output of ``count_document_words``; ``weights`` has ``source`` and ``weight``.
    Null is treated as a regular source. Documents of size 0 get no copies. The result adds
    ``source_size``, ``target`` and ``copies``, and is independent of row order and partitioning
    because ties in the random order are broken by the smaller id. Empty input gives an empty plan.
    """
    sizes = sizes.select("doc_id", "source", "size")
    sources = null_safe_join(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    targets = water_fill(sources, max_epochs, fraction).drop("weight")
    hashed = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    running_totals = with_running_totals(
        hashed, ["source"], [F.col("draw"), F.col("doc_id")], through=F.col("size")
    )
    full_epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    extra_copy = (F.col("through") - F.col("size") / 2 < remainder).cast("long")
    copies = F.when(F.col("size") > 0, full_epochs + extra_copy).otherwise(0)
    return null_safe_join(running_totals, targets, ["source"], "inner").select(
        *sizes.columns, "source_size", "target", copies.alias("copies")
    )


def water_fill(
    sources: DataFrame, max_epochs: float, fraction: float = 1.0
) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    Targets are proportional to the weights, capped at ``max_epochs`` times the source's size. The
    excess is redistributed by weight until no source exceeds its cap. A source with a null, zero or
    negative weight gets a target of 0. If the budget exceeds the sum of the caps, every other
    source ends at its cap.

    Each iteration is one aggregation over the sources, so this scales to any number of them.
    """
    sources = stored(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    level, n_clamped = 0.0, -1
    while True:
        is_clamped = weight * level >= cap
        stats = sources.agg(
            F.count_if(is_clamped).alias("clamped"),
            F.sum("source_size").alias("size"),
            F.zeroifnull(F.sum(F.when(is_clamped, cap))).alias("held"),
            F.sum(F.when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        if stats.clamped == n_clamped or stats.free_weight is None:
            return sources.withColumn("target", F.least(weight * level, cap))
        n_clamped = stats.clamped
        level = max(level, (fraction * stats.size - stats.held) / stats.free_weight)


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each document, with all columns, as ``plan`` specifies."""
    copies_col = make_temp_column_name(docs, "copies")
    copy_counts = plan.filter("copies > 0").select(
        "doc_id", F.col("copies").alias(copies_col)
    )
    return (
        deduplicate_by_key(docs, content=_CONTENT_COLUMNS)
        .join(copy_counts, "doc_id")
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(copies_col)
    )
