"""Detect benchmark contamination in training text with spaced seeds, using only Spark built-ins.

A mask such as "11001011" hashes only the tokens at positions marked 1, so a seed still matches when
a word at another position is substituted. Matching seeds give candidate alignments between a
benchmark item and a document, which are then verified token by token.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routemart.llm.corpus import deduplicate_by_key, get_texts_by_id
from routemart.llm.tasks import stored

# Broadcast up to this many benchmark seeds (32 bytes each); above that, use a shuffle join.
MAX_BROADCAST_SEEDS = 2_000_000

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than every mask
    never overlap, since a match could be coincidental. The masks are validated to be lossless: at
    least one seed matches for every combination of substituted positions.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self):
        seeds = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(positions) for seed in seeds):
                raise ValueError(f"no mask survives substitutions at {positions}")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment of a benchmark item and a document that satisfies ``rule``.

    The columns are ``doc_id``, ``item_id``, ``offset`` (document position of the item's first
    token, negative if the item starts before the document), ``item_tokens`` and ``matched_tokens``.
    Tokens are lowercased runs of letters and digits.

    Null and empty texts never match. Documents with a null id are dropped, and duplicate ids keep
    the text that sorts last. Benchmark rows are deduplicated, but items with null or non-unique ids
    are still matched. Texts are never truncated and other columns are ignored. The result is empty
    if either input is empty.
    """
    return _compute_overlaps(get_texts_by_id(docs), benchmark, rule)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Report ``contaminated``, ``n_items`` matched and maximum ``matched_tokens`` per ``doc_id``.

    Null, empty and duplicate inputs are handled as in ``find_overlaps``.
    """
    texts = get_texts_by_id(docs)
    overlap_stats = (
        _compute_overlaps(texts, benchmark, rule)
        .groupBy("doc_id", "item_id")
        .agg(F.max("matched_tokens").alias("matched_tokens"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.max("matched_tokens").alias("matched_tokens"),
        )
    )
    return texts.join(overlap_stats, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("matched_tokens").alias("matched_tokens"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Deduplicate documents by id and drop those overlapping the benchmark, keeping all columns."""
    docs = deduplicate_by_key(docs)
    overlaps = _compute_overlaps(docs.select("doc_id", "text"), benchmark, rule)
    return docs.join(
        stored(overlaps.select("doc_id").distinct()), "doc_id", "left_anti"
    )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = stored(
        _tokenize(benchmark.select("item_id", "text"))
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    alignments = _find_candidate_alignments(texts, items, rule)

    # Re-tokenize only documents with a seed match, and slice out the tokens for each alignment.
    n_skipped = F.greatest(-F.col("offset"), F.lit(0))
    start = F.greatest("offset", F.lit(0)) + 1
    passages = (
        _tokenize(texts.join(alignments, "doc_id"))
        .select("doc_id", "tokens", F.inline("alignments"))
        .withColumn(
            "passage", F.slice("tokens", start, F.col("item_tokens") - n_skipped)
        )
        .drop("tokens")
    )
    expected_tokens = F.slice("tokens", n_skipped + 1, F.size("passage"))
    matches = F.zip_with(
        "passage", expected_tokens, lambda actual, expected: actual == expected
    )
    return (
        _with_column_evaluated_once(passages.join(items, "item"), "agreement", matches)
        .filter(_has_overlap(F.col("agreement"), rule))
        .withColumn("matched_tokens", _count_matches(F.col("agreement")))
        .select("doc_id", "item_id", "offset", "item_tokens", "matched_tokens")
    )


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Collect the distinct item alignments for each document with a seed match."""
    items_with_length = items.select(
        "item", F.size("tokens").alias("item_tokens"), "tokens"
    )
    seeds = stored(
        _explode_seeds(items_with_length, rule).withColumnRenamed(
            "position", "item_position"
        )
    )
    if seeds.count() <= MAX_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    offset = (F.col("position") - F.col("item_position")).alias("offset")
    return stored(
        _explode_seeds(_tokenize(texts), rule)
        .join(seeds, "seed")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("item", "item_tokens", offset)).alias("alignments"))
    )


def _tokenize(rows: DataFrame) -> DataFrame:
    tokens = F.array_remove(F.split(F.lower("text"), _SEPARATORS), "")
    return _with_column_evaluated_once(rows, "tokens", tokens).drop("text")


def _with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via ``explode`` so the optimizer cannot inline and re-evaluate ``value``."""
    return rows.withColumn(name, F.explode(F.array(value)))


def _explode_seeds(rows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode ``tokens`` into one row per ``position`` and mask, with its ``seed`` hash."""
    tokens = F.col("tokens")
    position = F.col("position")
    seeds = [
        F.when(
            position + len(mask) <= F.size(tokens),
            F.xxhash64(
                F.lit(mask_id),
                *(tokens[position + offset] for offset in _get_mask_offsets(mask)),
            ),
        )
        for mask_id, mask in enumerate(rule.masks)
    ]
    return (
        rows.select("*", F.posexplode(tokens).alias("position", "token"))
        .select("*", F.stack(F.lit(len(seeds)), *seeds).alias("seed"))
        .drop("tokens", "token")
        .filter("seed IS NOT NULL")
    )


def _has_overlap(matches: Column, rule: OverlapRule) -> Column:
    starts = F.sequence(F.lit(1), F.size(matches) - rule.window + 1)
    min_matches = rule.window - rule.substitutions
    has_window_match = F.exists(
        starts,
        lambda start: _count_matches(F.slice(matches, start, rule.window))
        >= min_matches,
    )
    is_exact_match = _count_matches(matches) == F.col("item_tokens")
    return F.when(F.size(matches) >= rule.window, has_window_match).otherwise(
        is_exact_match
    )


def _count_matches(matches: Column) -> Column:
    return F.size(F.array_remove(matches, False))
