"""Allow or block URLs by host and path rules, using a sort-merge range join.

The join key is the host with its labels reversed, followed by the path: ``net.example./en/``. The keys prefixed
by a rule's key form an interval, and any two such intervals are either nested or disjoint. Rules and URLs are
sorted together, and a single sweep tracks the open rules on a stack. Neither side is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    spark_partition_id,
    split,
    struct,
    translate,
    xxhash64,
)

from lagline.llm.frames import left_join_lookup, text_or_empty, with_struct_fields
from lagline.llm.tasks import ddl_to_arrow_schema, rows_to_batches, batches_to_rows
from lagline.session import materialize, get_task_count

RULES_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_OPEN_RULES_SCHEMA = "range int, key string, rule string, verdict string"
_MATCHES_SCHEMA = "host string, path string, lot bigint, rule string, verdict string"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return _lowered(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` (host plus path), and the ``verdict``.

    ``rules`` follows ``RULES_SCHEMA`` and may be of any size. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule wins; ties go to ``block``, then to the last rule in
    alphabetical order. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and null ids are allowed, since
    the id is only used to salt frequent URLs. A rule with a null or empty path matches every path. Rules with no
    host, an unknown verdict, or a path that does not start with ``/`` are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    url = text_or_empty(url_column)
    url_parts = [extract_host(url).alias("host"), extract_path(url).alias("path")]
    salt = xxhash64(id_column).alias("lot")
    rules = rules.select(
        "verdict",
        _lowered(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    rules = rules.where(
        col("verdict").isin(*VERDICTS)
        & (col("host") != "")
        & ~col("path").rlike("^[^/]")
    )

    intervals = rules.select(
        _key(_reversed_host_labels(), "path"),
        concat("host", "path").alias("rule"),
        "verdict",
    )
    intervals = intervals.groupBy("key", "rule").agg(F.max("verdict").alias("verdict"))
    matches = _range_join(
        _build_probes(pages.select(*url_parts, salt), rules), intervals
    )
    best_rule = F.max(struct(length("rule"), "verdict", "rule")).alias("best")
    best_matches = matches.groupBy(struct("host", "path", "lot").alias("key")).agg(
        best_rule
    )

    joined = left_join_lookup(
        pages,
        struct(*url_parts, salt),
        best_matches.select("key", "best.rule", "best.verdict"),
    )
    return with_struct_fields(joined, struct(*url_parts)).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def _lowered(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _key(labels: Column, path_column: str) -> Column:
    return concat(array_join(labels, "."), lit("."), path_column).alias("key")


def _build_probes(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a probe row for each URL's own host, and for each parent domain at a depth where some rule has a path."""
    depths = (
        rules.where("path != ''")
        .agg(collect_set(size(_reversed_host_labels())))
        .first()[0]
    )
    depths = array_union(lit(depths).cast("array<int>"), array(size("labels")))
    probes = urls.withColumn("labels", _reversed_host_labels()).withColumn(
        "depth", explode(depths)
    )
    return probes.where("depth <= size(labels)").select(
        _key(F.slice("labels", 1, "depth"), "path"), *urls.columns
    )


def _range_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the innermost interval that contains it, dropping unmatched probes.

    The entries are range-partitioned evenly, which also spreads a skewed host across partitions. A first pass over
    the rules alone finds those still open at the end of each partition. They are nested, so a partition has at
    most one per character of a key. These rules determine the initial stack of each partition.
    """
    spark = probes.sparkSession
    open_rules_schema = ddl_to_arrow_schema(_OPEN_RULES_SCHEMA)
    matches_schema = ddl_to_arrow_schema(_MATCHES_SCHEMA)
    # Rules have a null salt ("lot"), so they sort before probes with the same key.
    entries = probes.unionByName(intervals, allowMissingColumns=True)
    entries = entries.repartitionByRange(
        get_task_count(spark), "key", "lot"
    ).sortWithinPartitions("key", "lot")
    entries = materialize(entries.withColumn("range", spark_partition_id()))

    def find_open_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack, partition_id = [], None
        for partition_id, *rule in batches_to_rows(batches):
            _pop_closed_rules(stack, rule[0]).append(rule)
        return rows_to_batches(
            ((partition_id, *rule) for rule in stack), open_rules_schema
        )

    open_rules = (
        entries.where("rule IS NOT NULL")
        .select(*open_rules_schema.names)
        .mapInArrow(find_open_rules, _OPEN_RULES_SCHEMA)
    )
    stack, stack_after_partition = [], {-1: []}
    for partition_id, *rule in sorted(open_rules.collect()):
        _pop_closed_rules(stack, rule[0]).append(rule)
        stack_after_partition[partition_id] = list(stack)

    def match_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        stack = None
        for partition_id, key, rule, verdict, *url_fields in batches_to_rows(batches):
            if stack is None:
                stack = list(
                    stack_after_partition[
                        max(
                            prev_id
                            for prev_id in stack_after_partition
                            if prev_id < partition_id
                        )
                    ]
                )
            _pop_closed_rules(stack, key)
            if rule is not None:
                stack.append((key, rule, verdict))
            elif stack:
                yield *url_fields, *stack[-1][1:]

    entries = entries.select(*open_rules_schema.names, "host", "path", "lot")
    return entries.mapInArrow(
        lambda batches: rows_to_batches(match_probes(batches), matches_schema),
        _MATCHES_SCHEMA,
    )


def _pop_closed_rules(stack: list, key: str) -> list:
    """Pop the rules whose intervals end before ``key``."""
    while stack and not key.startswith(stack[-1][0]):
        stack.pop()
    return stack
