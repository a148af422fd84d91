"""An exact Jaccard self-join of word shingles, by vertical partitioning.

All shingles are ordered globally, rarest first, and that order is partitioned into fragments. Each
document is split into one segment per fragment. The overlap of two documents is computed per
fragment and summed per pair (Rong et al., "Fast and Scalable Distributed Set Similarity Joins
for Big Data Analytics", 2017). Candidate pairs are pruned by filters with no false negatives:

- Identical sets are deduplicated and joined once, under their smallest id.
- Sets with too many shingles unique to them are excluded.
- A matching pair must share a shingle in both prefixes (each set's rarest shingles).
- Set sizes, the position of the shared shingle, and parity bitmaps bound the overlap.
- The same bounds, aggregated over a connected component, prune all its pairs at once.

Shingles are compared by 64-bit hashes.
"""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routemart.llm.arrays import (
    split_lists,
    hash_threshold,
    counts_to_parent_indices,
    expand_ranges,
    find_runs,
    to_lists,
)
from routemart.llm.corpus import deduplicate_by_key, get_texts_by_id
from routemart.llm.tasks import Columns, map_batches, stored
from routemart.llm.words import Words, hash_ngrams
from routemart.operators.components import connected_components
from routemart.operators.frames import prepare_for_skew_join

# Sets that share a prefix shingle are salted into blocks of about this size, to spread the work.
BLOCK_ENTRIES = 1024

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(8)]


class JaccardJoin:
    """Finds documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, with A-Z lowercased. A shorter text forms a
    single shingle. A null or blank text has no shingles and matches nothing, not even another blank
    text. Rows with a null ``doc_id`` are dropped, duplicate ids keep their greatest text, and other
    columns are ignored. Texts are never truncated, the threshold is inclusive, and empty input
    gives empty results.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and its ``set_id``, the smallest id with
    the same shingle set.
    """

    def __init__(self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1] and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._shingle_words = shingle_words
        texts = get_texts_by_id(docs)
        self.members = stored(self._members(texts))
        self._segments = stored(self._cut_into_fragments(self._linkable_sets(texts)))
        self._prefixes = stored(self._prefix_entries())

    def links(self) -> DataFrame:
        """Return matching pairs of distinct sets: ``set_id`` < ``other_id``, with ``jaccard``."""
        return self._links(self._prefixes, self._prefixes)

    def components(self) -> DataFrame:
        """Return each ``doc_id``, its ``n_shingles`` and its connected component's smallest id.

        A large cluster of near-duplicates has far more edges than are needed to connect it. Each
        set is therefore compared with one hub per prefix shingle first, and then only with sets in
        other components that pass the component-level bounds.
        """
        hub_links = stored(self._links(self._hubs(), self._prefixes))
        entries = stored(_with_component(self._prefixes, hub_links))
        cross_links = stored(
            self._links(self._visitors(entries), entries, "component_id")
        )
        links = hub_links.unionByName(cross_links)
        return _with_component(self.members, links).select(
            "doc_id", "n_shingles", "component_id"
        )

    def _members(self, texts: DataFrame) -> DataFrame:
        digest_fn = partial(_digest_sets, self._shingle_words)
        digests = stored(
            map_batches(texts, digest_fn, "doc_id long, n_shingles long, digest binary")
        )
        canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        return digests.join(prepare_for_skew_join(canonical_ids), "digest").selectExpr(
            "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, first_id) AS set_id"
        )

    def _linkable_sets(self, texts: DataFrame) -> DataFrame:
        """Return the distinct sets that may have a match, each with its ``shingles``.

        At most 1 - threshold of a matching set's shingles are unique to it. Most texts are far
        above that limit, so counting only the low end of the hash range is enough to prune them.
        """
        sample_fraction = min(Fraction(1), Fraction(5, 2) * (1 - self._threshold))
        sample_fn = partial(
            _sample_shingles, self._shingle_words, hash_threshold(sample_fraction)
        )
        unique_counts = stored(
            map_batches(texts, sample_fn, "set_id long, shingle long")
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
            .filter("holders = 1")
            .groupBy("set_id")
            .agg(F.count("*").alias("private"))
        )
        size = F.col("n_shingles")
        candidate_ids = stored(
            self.members.filter("doc_id = set_id AND n_shingles > 0")
            .join(unique_counts, "set_id", "left")
            .filter(self._reaches(size - F.zeroifnull("private"), size))
            .select("doc_id")
        )
        shingle_fn = partial(_extract_shingles, self._shingle_words)
        texts = texts.join(candidate_ids, "doc_id", "left_semi")
        return stored(
            map_batches(texts, shingle_fn, "set_id long, shingles array<long>")
        )

    @staticmethod
    def _cut_into_fragments(sets: DataFrame) -> DataFrame:
        """Return one row per set and fragment, with sorted ``shingles`` and their parity bitmap.

        The global order is by fragment, then hash. Fragment f contains the shingles that occur in
        2^f to 2^(f+1) - 1 sets, so fragment 0 never contributes to an overlap.
        """
        postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(F.log2(F.count("*")).cast("int").alias("fragment"))
            .filter("fragment > 0")
        )
        word_sql = f"pmod(shingle DIV 64, {len(_BITMAP_COLUMNS)})"
        mask_sql = "shiftleft(1L, int(pmod(shingle, 64)))"
        bitmap = [
            F.expr(f"bit_xor(if({word_sql} = {index}, {mask_sql}, 0))").alias(name)
            for index, name in enumerate(_BITMAP_COLUMNS)
        ]
        return (
            postings.join(prepare_for_skew_join(shared_shingles), "shingle", "left")
            .repartition("set_id")
            .groupBy("set_id", F.zeroifnull("fragment").alias("fragment"))
            .agg(F.sort_array(F.collect_list("shingle")).alias("shingles"), *bitmap)
        )

    def _prefix_entries(self) -> DataFrame:
        """Return one entry per shared shingle in each set's prefix.

        ``left`` counts the shingles from that position onward. ``is_early`` is true if enough
        remain to match a set of the same size.
        """
        set_window = Window.partitionBy("set_id")
        length = F.size("shingles")
        is_shared = F.col("fragment") > 0
        return (
            self._segments.select(
                "set_id",
                "fragment",
                "shingles",
                F.sum(length).over(set_window).alias("size"),
                F.sum(F.when(is_shared, length)).over(set_window).alias("shared"),
                F.sum(length)
                .over(set_window.orderBy(F.desc("fragment")))
                .alias("left"),
                *(
                    F.bit_xor(F.when(is_shared, F.col(b))).over(set_window).alias(b)
                    for b in _BITMAP_COLUMNS
                ),
            )
            .filter(is_shared & self._reaches(F.col("left"), F.col("size")))
            .select("*", F.posexplode("shingles").alias("place", "shingle"))
            .withColumn("left", F.col("left") - F.col("place"))
            .filter(self._reaches(F.col("left"), F.col("size")))
            .withColumn(
                "is_early", self._reaches(F.col("left"), F.expr("2 * size - left"))
            )
            .drop("fragment", "shingles", "place")
        )

    def _hubs(self) -> DataFrame:
        """Select one hub per prefix shingle: the entry whose set has the fewest rarer shingles."""
        rarer_count = (F.col("size") - F.col("left")).alias("rarer")
        hub = F.min(F.struct(rarer_count, *self._prefixes.columns)).alias("hub")
        return prepare_for_skew_join(
            self._prefixes.groupBy("shingle").agg(hub).select("hub.*")
        )

    def _visitors(self, entries: DataFrame) -> DataFrame:
        """Return the entries that may match a larger component, rekeyed to that component's id."""
        summaries = stored(_summarize_components(entries))
        component_pairs = stored(
            self._meetings(summaries, summaries)
            .filter("(a.sets, a.component_id) < (b.sets, b.component_id)")
            .selectExpr("shingle", "a.component_id", "b.component_id AS visited")
        )
        probes = entries.join(component_pairs, ["shingle", "component_id"]).drop(
            "component_id"
        )
        return probes.withColumnRenamed("visited", "component_id")

    def _meetings(
        self, probes: DataFrame, entries: DataFrame, *extra_keys: str
    ) -> DataFrame:
        """Join probes ``a`` to entries ``b`` on shingle and ``extra_keys``, then prune by bounds.

        The smaller set of a matching pair has an early entry, so two late entries are never joined.
        This avoids pairing the many texts that share a template but differ too much to match.
        """
        join_keys = ["shingle", "is_early", *extra_keys]
        probe_flags = F.expr("explode(if(is_early, array(true, false), array(true)))")
        probes, entries = _salt_join_keys(
            probes.withColumn("is_early", probe_flags), entries, join_keys
        )
        hamming_sql = " + ".join(
            f"bit_count(a.{bits} ^ b.{bits})" for bits in _BITMAP_COLUMNS
        )
        max_overlap = F.expr(
            f"least(a.left, b.left, (a.shared + b.shared - ({hamming_sql})) DIV 2)"
        )
        pairs = probes.alias("a").join(entries.alias("b"), [*join_keys, "block"])
        return pairs.filter(
            self._reaches(max_overlap, F.expr("a.size + b.size") - max_overlap)
        )

    def _links(
        self, probes: DataFrame, entries: DataFrame, *extra_keys: str
    ) -> DataFrame:
        """Return the candidate pairs that match, verified by summing per-fragment overlaps."""
        candidates = stored(
            self._meetings(probes, entries, *extra_keys)
            .filter("a.set_id != b.set_id")
            .selectExpr(
                "least(a.set_id, b.set_id) AS set_id",
                "greatest(a.set_id, b.set_id) AS other_id",
                "a.size + b.size AS sizes",
            )
            .distinct()
        )
        segments = self._segments.filter("fragment > 0").select(
            "set_id", "fragment", "shingles"
        )
        overlap = F.col("overlap")
        return (
            candidates.join(segments.toDF("other_id", "fragment", "others"), "other_id")
            .join(segments, ["set_id", "fragment"])
            .groupBy(*candidates.columns)
            .agg(
                F.sum(F.size(F.array_intersect("shingles", "others"))).alias("overlap")
            )
            .filter(self._reaches(overlap, F.col("sizes") - overlap))
            .selectExpr("set_id", "other_id", "overlap / (sizes - overlap) AS jaccard")
        )

    def _reaches(self, overlap: Column, union_size: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all columns."""
    components = JaccardJoin(docs, shingle_words, threshold).components()
    duplicate_ids = stored(components.filter("doc_id != component_id").select("doc_id"))
    return deduplicate_by_key(docs).join(duplicate_ids, "doc_id", "left_anti")


def _with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links, "set_id", "other_id").toDF(
        "set_id", "component_id"
    )
    return rows.join(components, "set_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "set_id")
    )


def _summarize_components(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one summary per shingle and component.

    A summary passes every bound that any of its ``sets`` passes. Its bitmap is the bitwise AND of
    theirs. Each extra bit in a set could mask one difference, so it counts as one more shared
    shingle.
    """
    popcount = sum(F.bit_count(bits) for bits in _BITMAP_COLUMNS)
    return (
        entries.groupBy("shingle", "component_id")
        .agg(
            F.count("*").alias("sets"),
            *(F.min(name).alias(name) for name in ("set_id", "size")),
            *(F.max(name).alias(name) for name in ("left", "is_early")),
            F.max(F.col("shared") + popcount).alias("shared"),
            *(F.bit_and(bits).alias(bits) for bits in _BITMAP_COLUMNS),
        )
        .withColumn("shared", F.col("shared") - popcount)
    )


def _salt_join_keys(
    probes: DataFrame, entries: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed keys: hash each entry to one ``block`` and replicate probes to every block."""
    required_blocks = F.ceil(F.count("*") / BLOCK_ENTRIES).alias("blocks")
    skewed_keys = stored(
        entries.groupBy(join_keys).agg(required_blocks).filter("blocks > 1")
    )
    probes, entries = (
        df.join(skewed_keys, join_keys, "left") for df in (probes, entries)
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    return (
        probes.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1))),
        entries.withColumn("block", F.pmod(F.xxhash64("set_id"), n_blocks)),
    )


def _compute_shingle_sets(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the count per text."""
    words = Words(texts, lower_case=True)
    # Zero-pad between texts so that a text with too few words still yields one shingle.
    starts = words.starts + length * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + length * len(texts), np.int64)
    padded[expand_ranges(starts, words.counts)] = words.hashes
    counts = np.maximum(words.window_counts(length), words.counts > 0)
    shingles = hash_ngrams(padded, length)[expand_ranges(starts, counts)]
    for doc_shingles in split_lists(shingles, counts):
        doc_shingles.sort()
    doc_indices = counts_to_parent_indices(counts)
    run_starts, _ = find_runs(doc_indices, shingles)
    return shingles[run_starts], np.bincount(
        doc_indices[run_starts], minlength=len(texts)
    )


def _digest_sets(length: int, batch: pa.RecordBatch) -> Columns:
    shingles, counts = _compute_shingle_sets(batch["text"], length)
    digests = [
        hashlib.sha256(doc_shingles).digest()[:16]
        for doc_shingles in split_lists(shingles, counts)
    ]
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": counts,
        "digest": pa.array(digests),
    }


def _sample_shingles(length: int, highest: int, batch: pa.RecordBatch) -> Columns:
    shingles, counts = _compute_shingle_sets(batch["text"], length)
    sampled = np.flatnonzero(shingles <= highest)
    return {
        "set_id": np.repeat(batch["doc_id"].to_numpy(), counts)[sampled],
        "shingle": shingles[sampled],
    }


def _extract_shingles(length: int, batch: pa.RecordBatch) -> Columns:
    return {
        "set_id": batch["doc_id"],
        "shingles": to_lists(*_compute_shingle_sets(batch["text"], length)),
    }
