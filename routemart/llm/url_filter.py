"""URL allowlists and blocklists matched by hash prefix, using only built-in Spark functions.

A rule consists of a host and a path. Each URL is expanded into the host-suffix and path-prefix
expressions that could match a rule, so matching is an equi-join regardless of list size. The join
key is the first four bytes of an expression's SHA-256, and the full digest confirms each match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routemart.llm.tasks import stored

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each distinct ``key`` and ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence, with
    ties resolved in favour of "block". Unmatched URLs get a null ``rule`` and the ``default``
    verdict.

    The host runs from the first "://" to the next "/", "?" or "#", with A-Z lowercased, and the
    path from there to "?" or "#". Both are empty if the URL is null or has no "://". Rows are
    deduplicated, null keys are treated like any other key, and other columns are ignored. Rules
    without a host or verdict are ignored, and a rule without a path matches every path. URL length
    is unlimited. Empty input returns no rows.
    """
    rules = stored(_with_hash_prefix(_build_rule_expressions(rules), prefix_bytes))
    url = F.coalesce(F.col("url"), F.lit(""))
    urls = pages.select(
        F.col(key).alias("key"),
        "url",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    expressions = _with_hash_prefix(_build_url_expressions(urls, rules), prefix_bytes)
    rule_lookup = rules.select(
        "hash_prefix", F.col("digest").alias("rule_digest"), "precedence"
    )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    return (
        expressions.join(rule_lookup, "hash_prefix", "left")
        .groupBy(*urls.columns)
        .agg(F.max(match_precedence).alias("winner"))
        .select(
            F.col("key").alias(key),
            "host",
            "path",
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
            "url",
        )
    )


def _build_rule_expressions(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    expression = F.concat(host, path)
    precedence = F.struct(
        F.length(expression).alias("length"),
        (F.col("verdict") == "block").alias("blocks"),
        expression.alias("rule"),
        "verdict",
    )
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            expression.alias("expression"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max(precedence).alias("precedence"))
    )


def _build_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row per expression, or a single null expression if it has none.

    Only host label counts and path lengths that occur in the rules are used. The number of each is
    bounded by the length of the longest rule, not by the number of rules.
    """
    labels, lengths = rules.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    labels, lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in (labels, lengths)
    )
    dot = F.lit(".")
    suffixes = F.transform(
        labels, lambda n: F.call_function("substring_index", "host", dot, -n)
    )
    valid_lengths = F.filter(lengths, lambda n: n <= F.length("path"))
    return (
        urls.withColumn("suffix", F.explode_outer(F.array_distinct(suffixes)))
        .withColumn("path_length", F.explode_outer(valid_lengths))
        .selectExpr(*urls.columns, "suffix || left(path, path_length) AS expression")
    )


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    return df.withColumn("digest", F.sha2("expression", 256)).withColumn(
        "hash_prefix", prefix
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
