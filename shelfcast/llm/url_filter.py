"""Filter URLs by allow and block rules, using equi-joins instead of pattern matching.

A rule has a host and a path. It matches that host and all its subdomains when the URL's path starts
with the rule's path. Each URL is expanded into candidate host suffixes and path prefixes. These are
first joined to the rules on a 32-bit SHA-256 prefix, since the prefix list stays small enough to
broadcast long after the rules are too large. The few matches are then verified on the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let
from shelfcast.scaling.joins import look_up
from shelfcast.scaling.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, the `host` and `path` of its `url`, the matched `rule` and the `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A to Z lower-cased, and the
    path from there to `?`, `#` or the end. Both are empty for a null URL or one without `://`.

    `rules` follows `RULE_SCHEMA`. The longest matching rule takes precedence, with ties broken by
    the longer host and then by `block`. If none matches, `rule` is null and the verdict is
    `default`. Rules with no host or a verdict other than `allow` or `block` are ignored, and a null
    path matches every path.

    Returns one row per input row, including duplicates and null ids. Other columns are ignored.
    Empty input gives empty output, and if there are no rules every page gets `default`.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lower_case(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = materialize(_deduplicate_rules(rules))
    candidates = parsed_urls.select(
        "host", "path", F.explode(_candidate_digests(rules)).alias("digest")
    )

    prefix = F.conv(F.substring("digest", 1, 8), 16, 10).cast("long").alias("prefix")
    rule_prefixes = rules.select(prefix, F.lit(True).alias("listed")).distinct()
    prefix_hits = look_up(
        candidates.select("*", prefix), rule_prefixes, "prefix"
    ).filter("listed")
    matches = look_up(prefix_hits, rules, "digest").filter(F.col("rule").isNotNull())

    precedence = F.struct(F.length("rule"), F.length("rule_host"), "rule", "verdict")
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    # Checkpoint first: Spark cannot split a skewed URL key in a join that follows an aggregation.
    joined = parsed_urls.join(materialize(best_matches), ["host", "path"], "left")
    return joined.select("page_id", "host", "path", "winner.rule", verdict)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, deduplicated by host and path."""
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    )
    host = _lower_case(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return (
        valid_rules.groupBy(host.alias("rule_host"), path.alias("rule_path"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
    )


def _candidate_digests(rules: DataFrame) -> Column:
    """Hash a URL's host suffix and path prefix pairs, at the depths and lengths used by the rules.

    Only three sets of small integers are collected, each bounded by the longest rule's length.
    """
    length = F.length("rule_path")
    is_dir = F.col("rule_path").endswith("/")
    rule_sizes = rules.agg(
        F.collect_set(F.size(F.split("rule_host", r"\."))),
        F.collect_set(F.when(is_dir, length)),
        F.collect_set(F.when(~is_dir, length)),
    )
    depths, dir_lengths, other_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes.first()
    )

    def path_prefixes(lengths: Column) -> Column:
        return F.transform(lengths, lambda n: F.left("path", n))

    def host_suffix(depth: Column) -> Column:
        return F.call_function("substring_index", "host", F.lit("."), -depth)

    hosts = F.transform(depths, host_suffix)
    paths = F.array_union(
        F.filter(path_prefixes(dir_lengths), lambda path: path.endswith("/")),
        path_prefixes(other_lengths),
    )

    def hash_with_hosts(prefixes: Column) -> Column:
        return F.transform(
            F.array_distinct(hosts),
            lambda host: F.transform(prefixes, lambda path: _digest(host, path)),
        )

    return F.flatten(let(paths, hash_with_hosts))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _lower_case(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
