"""Connected components, and edge generation that connects group members without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
)

from lagline.llm.tasks import ddl_to_arrow_schema, rows_to_batches, batches_to_rows
from lagline.operators import joins
from lagline.session import resolve_output_dir, repartition_for_compute
from lagline.sources.tables import write_table

# Takes a list of item payloads and returns a predicate that compares one item against several others, by index.
Matcher = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = "group", "block", "party"
# Upper bound on the row size of the lookup tables in this module.
_ROW_BYTES = 128


def connected_components(links: DataFrame) -> DataFrame:
    """Label every ``item`` linked to another with the smallest item it can reach, as ``component``.

    ``links`` is an edge list with two columns of fixed-width items. In each iteration, every item takes its
    smallest neighbour as its parent, edges to parents are shortcut to grandparents, and all other edges move to
    the parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows, and the graph converges to
    stars in roughly logarithmically many iterations. No task collects an item's adjacency list, and every
    iteration is written to shared storage.
    """
    work_dir = resolve_output_dir(links.sparkSession, None, "components")
    item = col("item")
    other = col("other")
    parent = col("parent")
    for iteration in count():
        edges = links.select(
            greatest(*links.columns).alias("item"), least(*links.columns).alias("other")
        )
        edges = write_table(edges.where(item != other), work_dir, f"links-{iteration}")
        # In a star graph, an item with a smaller neighbour has no other neighbours.
        is_unconverged = (F.min(other) < item) & (F.min(other) != F.max(other))
        parents = edges.union(edges.select(other, item)).groupBy(item)
        parents = parents.agg(
            least(item, F.min(other)).alias("parent"), is_unconverged.alias("unsettled")
        )
        parents = write_table(parents, work_dir, f"parents-{iteration}")
        n_items, n_unconverged = parents.agg(
            F.count("*"), count_if("unsettled")
        ).first()
        if not n_unconverged:
            return parents.select(item, parent.alias("component"))
        edges = _lookup_join(edges, parents.select(item, parent), n_items)
        edges = _lookup_join(
            edges, parents.select(item.alias("other"), parent.alias("above")), n_items
        )
        links = edges.select(
            when(other == parent, item).otherwise(parent).alias("below"), "above"
        )


def link_within_groups(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges ``(item, root)`` with the same connected components as all matching pairs within groups.

    ``members`` has the columns ``group``, ``item``, ``weight``, ``payload`` and ``is_anchor``, which is true for
    one member per group. It is scanned several times. Groups are split into blocks of about ``block_weight``, and
    a task holds at most two blocks at a time. The first pass finds the components of each block plus its group's
    anchor. All members that reach the anchor are connected to each other, so a group of duplicates takes linear
    time. Only the unanchored members are then split into batches (``party``) and compared against every block
    of their group.
    """
    work_dir = resolve_output_dir(members.sparkSession, None, "links")

    def compute_split_bounds(
        df: DataFrame, output_column: str
    ) -> tuple[DataFrame, int]:
        """Return the index of each group's last block or batch, and the number of groups."""
        bounds = df.groupBy("group").agg(
            floor((F.sum("weight") - 1) / block_weight).alias(output_column)
        )
        return (
            persisted := write_table(bounds, work_dir, output_column)
        ), persisted.count()

    block_members = _lookup_join(members, *compute_split_bounds(members, "last_block"))
    block_members = block_members.withColumn(
        "block", expr("pmod(xxhash64(item), last_block + 1)")
    )
    assigned_blocks = explode(
        expr("if(is_anchor, sequence(0L, last_block), array(block))")
    )
    roots = _find_tile_components(
        block_members.withColumn("block", assigned_blocks).withColumn("party", lit(0)),
        matcher,
    )
    roots = write_table(roots, work_dir, "roots")
    unanchored = roots.where("payload IS NOT NULL").withColumn("is_anchor", lit(False))
    if not unanchored.isEmpty():
        batch_bounds = compute_split_bounds(unanchored, "last_party")
        block_members = _lookup_join(block_members, *batch_bounds).withColumn(
            "party", explode(expr("sequence(0L, last_party)"))
        )
        probes = _lookup_join(unanchored, *batch_bounds).withColumn(
            "party", expr("pmod(xxhash64(item), last_party + 1)")
        )
        probes = probes.withColumn("block", explode(expr("sequence(0L, last_block)")))
        roots = roots.union(
            _find_tile_components(
                block_members.unionByName(probes.select(*block_members.columns)),
                matcher,
            )
        )
    return roots.where("item != root").select("item", "root")


def _lookup_join(df: DataFrame, lookup_df: DataFrame, n_lookup_rows: int) -> DataFrame:
    """Join on the first column of ``lookup_df``, with a broadcast join if it is small enough, else a skew-aware join."""
    if n_lookup_rows * _ROW_BYTES <= joins.BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), lookup_df.columns[0])
    return joins.join_group_stats(df, lookup_df, lookup_df.columns[:1])


def _find_tile_components(tile_members: DataFrame, matcher: Matcher) -> DataFrame:
    """Label each item with the first item of its component within the tile. Unanchored items keep their payload."""
    dtypes = dict(tile_members.dtypes)
    passthrough_columns = "group", "last_block", "item", "weight", "payload"
    ddl = ", ".join(
        [
            *(f"`{name}` {dtypes[name]}" for name in passthrough_columns),
            f"root {dtypes['item']}",
        ]
    )
    schema = ddl_to_arrow_schema(ddl)

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (group, _, _, last_block), rows in groupby(
            batches_to_rows(batches), itemgetter(0, 1, 2, 3)
        ):
            items, weights, payloads = zip(*(row[4:] for row in rows))
            for index, root in enumerate(
                _flood_fill(len(items), matcher(list(payloads))).tolist()
            ):
                payload = payloads[index] if root and last_block else None
                yield group, last_block, items[index], weights[index], payload, items[
                    root
                ]

    sorted_df = (
        repartition_for_compute(tile_members, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, desc("is_anchor"), "item")
        .select(*_TILE_KEYS, *passthrough_columns[1:])
    )
    return sorted_df.mapInArrow(
        lambda batches: rows_to_batches(label_components(batches), schema), ddl
    )


def _flood_fill(
    size: int, match_fn: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest index reachable from each index. Visited indices are not tested again."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = match_fn(frontier.pop(), unvisited)
            roots[unvisited[is_match]] = root
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots
