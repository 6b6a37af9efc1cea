"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Testing every URL against every rule would require a cross join. Instead, as in browser blocklists,
each URL is expanded into the few host-suffix/path-prefix expressions that could match a rule.
These are joined to the rules on a four-byte hash prefix, and the few candidate matches are
verified against the full digest.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatehouse.llm.joins import prepare_join_side
from slatehouse.operators.keyed import skew_join
from slatehouse.operators.shape import literal_dataframe

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (``verdict``, ``host``, ``path``) tuples."""
    schema = StructType.fromDDL("verdict string, host string, path string")
    return literal_dataframe(
        spark, schema, [dict(zip(schema.names, rule)) for rule in rules]
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return (``page_id``, ``host``, ``path``, ``rule``, ``verdict``) for each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path continues up to the next ``?`` or ``#``. Both are empty if the URL is null
    or has no ``://``.

    A rule in ``rules`` (``verdict``, ``host``, ``path``) matches its host and all subdomains when
    the URL's path starts with the rule's path. The longest rule wins; ties go to the longer host,
    then to the blocking rule. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A null rule path is treated as empty. Rules without a host or verdict are ignored, as are other
    columns.

    Rules are applied with a join, so the rule set can be large. Duplicate URLs are expanded once.
    """
    rules = prepare_join_side(_hash_rules(rules, prefix_bytes))
    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    parsed = parsed.fillna("", ["host", "path"])

    expressions = _expand_url_expressions(
        parsed.select("host", "path").distinct(), rules
    )
    expressions = expressions.withColumn(
        "prefix", F.substring("digest", 1, prefix_bytes)
    )
    # Compare digests after the join; in the join condition they would become part of the join key.
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    candidates = skew_join(expressions, rules, ["prefix"])
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(match_precedence).alias("winner")
    )
    return skew_join(parsed, best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    precedence = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )
    return (
        rules.select("verdict", "host", "path")
        .filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .groupBy(
            _url_digest(host, path).alias("rule_digest"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max(precedence).alias("precedence"))
        .withColumn("prefix", F.substring("rule_digest", 1, prefix_bytes))
    )


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``digest`` of each host-suffix/path-prefix pair, for the sizes used by rules."""
    # Safe to collect: the number of distinct sizes is bounded by the length of the longest rule.
    sizes = rules.agg(F.collect_set("labels"), F.collect_set("path_length")).first()
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in sizes
    )
    host = F.col("host")
    path = F.col("path")
    dot = F.lit(".")
    suffixes = F.transform(
        label_counts, lambda n: F.call_function("substring_index", host, dot, -n)
    )
    prefixes = F.transform(path_lengths, lambda n: F.left(path, n))
    return (
        urls.withColumn("host_suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("path_prefix", F.explode(F.array_distinct(prefixes)))
        .select(
            host,
            path,
            _url_digest(F.col("host_suffix"), F.col("path_prefix")).alias("digest"),
        )
    )


def _url_digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of host and path, separated by a character that neither can contain."""
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
