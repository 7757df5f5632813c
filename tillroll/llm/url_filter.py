"""Filter URLs by host and path rules, using a sort-merge range join built on the DataFrame API.

Reversing a host's labels turns subdomain matching into prefix matching: `net.example.` matches
`net.example.www.`. Each prefix is an interval in sort order, and these intervals are either nested or disjoint.
Rules and keys are therefore sorted together, and a sweep line tracks the stack of open, nested rules.

The first sweep finds the rule hosts that match each URL. The second finds the longest matching path under each of
those hosts, so a host with millions of path rules never produces a deep stack. Both inputs can be large.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    last,
    left,
    length,
    lit,
    max_by,
    overlay,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize_and_clean_shuffles

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a `host`, `path`, `verdict` DataFrame from a small mapping such as `{"example.org/ads/": "block"}`."""
    rules = spark.range(0, 1, numPartitions=1).select(
        inline(
            arrays_zip(
                _string_array(verdicts.keys()).alias("rule"),
                _string_array(verdicts.values()).alias("verdict"),
            )
        )
    )
    host, path = (regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2))
    return rules.select(host.alias("host"), path.alias("path"), "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's `page_id`, the `host` and `path` of its `url`, and the matching `rule` and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path continues to `?` or
    `#`. Both are empty if the URL is null or has no `://`. A rule matches its `host` and all subdomains when the path
    starts with the rule's `path`. The longest rule takes precedence, with ties broken by longer host, then block
    over allow. If no rule matches, `rule` is null and the verdict is `default`.

    Rules without a host or verdict are ignored, and a null path is treated as empty. Duplicate rows and null ids are
    processed normally, no other columns are read, and either input may be empty.
    """
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = (
        rules.filter(col("host").rlike("^[^/]+$") & col("verdict").isNotNull())
        .groupBy(
            _ascii_lower(col("host")).alias("rule_host"),
            coalesce("path", lit("")).alias("rule_path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .select("rule_host", concat("rule_host", "rule_path").alias("rule"), "verdict")
    )

    distinct_urls = (
        urls.select("host", "path").distinct().withColumn("key", _host_key("host"))
    )
    host_matches = with_matching_prefixes(
        distinct_urls, rules.select(_host_key("rule_host"))
    )
    host_matches = host_matches.select(
        "host", "path", explode("prefixes").alias("rule_host")
    )
    rule_host = _reverse_labels(left("rule_host", length("rule_host") - 1))
    path_matches = with_matching_prefixes(
        host_matches.withColumn("key", concat(rule_host, lit("/"), "path")),
        _build_path_keys(rules),
    )

    rule = regexp_replace(try_element_at("prefixes", lit(-1)), "^([^/]*)/", "$1")
    precedence = struct(length(rule), length("rule_host"), rule.alias("rule"))
    best_matches = (
        path_matches.filter(size("prefixes") > 0)
        .groupBy("host", "path")
        .agg(F.max(precedence)["rule"].alias("rule"))
    )
    url_verdicts = lookup(best_matches, rules.drop("rule_host"), "rule")
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return lookup(urls, url_verdicts, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", verdict
    )


def with_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a column to the distinct `points` listing the `prefixes` that match each `key`, shortest first.

    Each prefix has a stack of its enclosing prefixes with itself on top. A point inherits the last stack before it
    in sort order and pops the intervals that have ended. Rows are range-partitioned on all columns to split hot
    keys, and each partition starts from the last stack of the preceding partitions.
    """
    passthrough_columns = [name for name in points.columns if name != "key"]
    events = _build_prefix_stacks(prefixes).withColumn("is_point", lit(False))
    events = events.unionByName(
        points.withColumn("is_point", lit(True)), allowMissingColumns=True
    )
    # Range boundaries are sampled, so materialize the partition ids before using them twice.
    events = materialize_and_clean_shuffles(
        events.repartitionByRange("key", "is_point", *passthrough_columns).withColumn(
            "range", spark_partition_id()
        )
    )

    last_stacks = events.groupBy("range").agg(
        max_by("stack", when(~col("is_point"), col("key"))).alias("stack")
    )
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Small enough to broadcast: one row per shuffle partition.
    inherited_stacks = broadcast(
        last_stacks.select(
            "range", last("stack", True).over(preceding_partitions).alias("inherited")
        )
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy("key", "is_point")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    points_with_stacks = (
        events.withColumn("stack", last("stack", True).over(running_window))
        .filter("is_point")
        .join(inherited_stacks, "range")
    )
    matching_prefixes = F.filter(
        coalesce("stack", "inherited", _string_array([])),
        lambda prefix: col("key").startswith(prefix),
    )
    return points_with_stacks.select(
        *points.columns, matching_prefixes.alias("prefixes")
    )


def _build_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    keys = prefixes.toDF("key").distinct()
    prefix_lengths = keys.select(
        "key", explode(sequence(lit(0), length("key"))).alias("length")
    )
    candidates = prefix_lengths.select("key", left("key", "length").alias("outer"))
    enclosing_prefixes = lookup(candidates, keys.toDF("outer"), "outer", "left_semi")
    return enclosing_prefixes.groupBy("key").agg(
        sort_array(collect_list("outer")).alias("stack")
    )


def _build_path_keys(rules: DataFrame) -> DataFrame:
    """Insert a slash after each rule's host so that a rule without a path cannot match longer hosts."""
    return rules.select(overlay("rule", lit("/"), length("rule_host") + 1, 0))


def _host_key(host_column: str) -> Column:
    return concat(_reverse_labels(col(host_column)), lit("."))


def _reverse_labels(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ".")


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)


def _string_array(values) -> Column:
    return lit(list(values)).cast("array<string>")
