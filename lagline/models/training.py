"""Distributed training of one network over all series, or of one network per series.

Pooled training partitions segments into shards of bounded size and groups the shards into waves. All shards
in a wave run mini-batch Adam from the same weights, and the results are averaged, weighted by sample count
(federated averaging, McMahan et al. 2017). An epoch runs all waves in sequence. Shard and wave counts depend
only on the data and the settings, so results do not depend on the cluster.

Each wave is one Spark job regardless of the number of learners. Folds and small networks share a single read
of each shard, while each expensive network configuration gets its own tasks. Shards are written once and tasks
are deterministic, so losing an executor only reruns its active tasks and never changes the result.
"""

from __future__ import annotations

import math
import time
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import groupby, islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagline.models.settings import Settings
from lagline.models.shard import MAX_LANES, Learner, ShardPass, Score, Shard, train_all
from lagline.operators.joins import batch_by_broadcast_limit
from lagline.operators.splits import ROLES, TRAIN, VALIDATION
from lagline.schemas import LAYERS_TYPE
from lagline.session import (
    materialize_partitioned,
    scanning_in,
    repartition_for_compute,
    get_task_count,
)

# Round the shard count up to a multiple of this so shards spread evenly over typical core counts.
SHARD_MULTIPLE = 8
# Segments are long relative to their overlap, but short enough that every shard mixes many series.
TRAINING_SEGMENT_SIZE = 192

_FAN_IN = 16
# Enough shards for a task to vectorize training, but few enough to fit Spark's per-task byte limit.
_SHARDS_PER_TASK = 16
# Maximum number of shards, and of series, that a task buffers for vectorized training.
_HELD_SHARDS = 2 * MAX_LANES
_HELD_SERIES = 8 * MAX_LANES
_SUMS_SCHEMA = "learner int, shard bigint, sums binary"


class ShardedDataset(NamedTuple):
    """Materialized training segments: ``waves`` partition directories, each with ``width`` files, one per shard."""

    stored: DataFrame
    waves: int
    width: int

    def where(self, condition: str) -> ShardedDataset:
        """Filter the segments, preserving the shard layout."""
        return self._replace(stored=self.stored.where(condition))

    def segments(self) -> DataFrame:
        """Return all segments as one DataFrame."""
        return self.stored.drop("wave")


class EpochResult(NamedTuple):
    """A learner after an epoch, with its training score in ``batches`` and its evaluation ``scores`` by role."""

    name: Hashable
    learner: Learner
    batches: Score
    scores: Mapping[str, Score]


def encode_roles(*roles: Column) -> Column:
    """Encode a sample's role name in each fold as the ``roles`` array. Null or unknown roles become -1."""
    codes = []
    for role in roles:
        code = when(role == ROLES[0], 0)
        for index, name in enumerate(ROLES[1:], 1):
            code = code.when(role == name, index)
        codes.append(code.otherwise(-1))
    return array(*codes).cast("array<tinyint>")


def write_shards(
    segments: DataFrame,
    keys: Sequence[str],
    n_samples: int,
    settings: Settings,
    min_shard_samples: int,
) -> ShardedDataset:
    """Assign each series' segments to shards round-robin, starting from a hash of its ``keys``, and write them.

    Within a shard, segments are sorted by ``segment_no`` and ``keys``. Small inputs are not split into shards
    of fewer than about ``min_shard_samples`` samples, except that there are always at least two shards.
    """
    n_shards = SHARD_MULTIPLE * math.ceil(
        n_samples / (SHARD_MULTIPLE * settings.shard_samples)
    )
    n_shards = max(
        2,
        min(
            n_shards,
            math.ceil(n_samples / min(min_shard_samples, settings.shard_samples)),
        ),
    )
    n_waves = math.ceil(n_shards / settings.shards_per_wave)
    wave_width = math.ceil(n_shards / n_waves)
    shard = (pmod(xxhash64(*keys), n_shards) + col("segment_no")) % n_shards
    sharded_df = segments.withColumn("shard", shard.cast("int")).withColumn(
        "wave", expr(f"shard div {wave_width}")
    )
    partitioned_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "wave", "segment_no", *keys
    )
    return ShardedDataset(
        materialize_partitioned(partitioned_df, "wave"), n_waves, wave_width
    )


def fit(
    shards: ShardedDataset,
    learners: Mapping[Hashable, Learner],
    measure: Sequence[str] = (),
    measure_last: Sequence[str] = (),
) -> Iterator[EpochResult]:
    """Train learners concurrently until each is finished, yielding a result per learner and epoch.

    A learner's first result is its initial state. Roles in ``measure`` are evaluated for every result, in the
    same pass that trains the next epoch, and roles in ``measure_last`` for a learner's final result.
    A learner without training samples is yielded once. Stop iterating to stop training.
    """
    pending = [
        EpochResult(name, learner, Score(), {}) for name, learner in learners.items()
    ]
    should_evaluate = bool(measure or measure_last)
    while pending:
        if not should_evaluate:
            yield from pending
            pending = [epoch for epoch in pending if not epoch.learner.finished]
        next_pending = []
        for group in batch_by_broadcast_limit(
            pending, lambda epoch: 2 * epoch.learner.state.nbytes
        ):
            may_be_final = any(
                epoch.learner.finished or not epoch.batches.n for epoch in group
            )
            roles = [*measure, *measure_last] if may_be_final else measure
            results = _run_epoch(
                shards,
                [epoch.learner for epoch in group],
                list(map(ROLES.index, roles)),
            )
            for epoch, (trained, (train_score, *scores)) in zip(group, results):
                if should_evaluate:
                    yield epoch._replace(scores=dict(zip(roles, scores)))
                if train_score.n:
                    next_pending.append(
                        EpochResult(
                            epoch.name,
                            trained.after_epoch(train_score),
                            train_score,
                            {},
                        )
                    )
        pending = next_pending


def _run_epoch(
    shards: ShardedDataset, learners: list[Learner], roles: list[int]
) -> list[tuple[Learner, list[Score]]]:
    """Return each learner after one epoch, with its training score and the per-role scores of its previous weights."""
    n_metrics = len(Score._fields) * (1 + len(roles))
    updated = list(learners)
    scores = np.zeros((len(learners), n_metrics))
    spark = shards.stored.sparkSession
    sc = spark.sparkContext
    # Tasks are long and similar in duration, so a final round that uses only some cores takes as long as a full one.
    n_tasks = sc.defaultParallelism * math.ceil(
        shards.width / (sc.defaultParallelism * _SHARDS_PER_TASK)
    )
    if any(learner.costly for learner in learners):
        # Spark would pack the largest shards into one task. One task per shard lets idle cores pick up the next.
        n_tasks = shards.width
    for wave_no in range(shards.waves):
        wave_df = shards.stored.where(f"wave = {wave_no}").select(
            "shard", "x", "samples"
        )
        if any(learner.lanes > 1 for learner in learners):
            wave_df = wave_df.coalesce(n_tasks)
        broadcast = sc.broadcast(cloudpickle.dumps((learners, updated)))
        sums = [
            wave_df.mapInArrow(
                partial(_run_shard, broadcast, team, roles), _SUMS_SCHEMA
            )
            for team in _group_learners(learners)
        ]
        with scanning_in(spark, n_tasks):
            totals = _tree_aggregate(reduce(DataFrame.union, sums), shards.width)
        for index, total in totals.items():
            scores[index] += total[:n_metrics]
            if n_trained := total[0]:
                steps = total[n_metrics] / n_trained
                state = (total[n_metrics + 1 :] / n_trained).astype(np.float32)
                updated[index] = replace(
                    updated[index], steps=math.ceil(steps), state=state.reshape(3, -1)
                )
        broadcast.destroy()
    scores_by_role = scores.reshape(len(learners), 1 + len(roles), -1).tolist()
    return [
        (learner, [Score(*row) for row in rows])
        for learner, rows in zip(updated, scores_by_role)
    ]


def _group_learners(learners: list[Learner]) -> list[list[int]]:
    """Group the indexes of learners that share tasks, most expensive first so that a wave ends with short tasks."""
    groups = {}
    for index, learner in sorted(
        enumerate(learners), key=lambda entry: -entry[1].costly * entry[1].state.size
    ):
        groups.setdefault(learner.settings if learner.costly else None, []).append(
            index
        )
    return list(groups.values())


def _run_shard(
    learners: Broadcast,
    team: list[int],
    roles: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one vector per shard and learner in ``team``: training score, role scores, sample-weighted steps and state."""
    eval_learners, train_learners = cloudpickle.loads(learners.value)
    active_indexes = [index for index in team if not eval_learners[index].finished]
    shards = (
        (shard_no, Shard(rows))
        for (shard_no,), rows in _iter_groups(batches, ["shard"])
    )
    while buffered := dict(
        islice(
            shards,
            _HELD_SHARDS if any(learner.lanes > 1 for learner in train_learners) else 1,
        )
    ):
        pass_keys = list(product(buffered, active_indexes))
        passes = [
            ShardPass(buffered[shard_no], train_learners[index], shard_no)
            for shard_no, index in pass_keys
        ]
        results = dict(zip(pass_keys, train_all(passes, ROLES.index(TRAIN))))
        for shard_no, index in product(buffered, team):
            parts = [
                Score(),
                *(
                    buffered[shard_no].measure(eval_learners[index], role)
                    for role in roles
                ),
            ]
            if index in active_indexes:
                trained, parts[0] = results.pop((shard_no, index))
                parts.append(
                    np.append(float(trained.steps), trained.state) * parts[0].n
                )
            yield _build_sums_row(
                index, shard_no, np.concatenate(parts, dtype=np.float64)
            )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield each run of consecutive rows with equal keys, since a task reads several shards or series in sequence."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for key, rows in groupby(zip(*(batch[name].to_pylist() for name in keys))):
                size = len(list(rows))
                yield key, batch.slice(start, size)
                start += size

    for _, run in groupby(
        iter_slices(),
        lambda entry: [value if value == value else "NaN" for value in entry[0]],
    ):
        run_keys, slices = zip(*run)
        yield run_keys[0], pa.Table.from_batches(slices)


def _tree_aggregate(sums: DataFrame, n_shards: int) -> dict[int, np.ndarray]:
    """Sum each learner's vectors across shards in a deterministic order, using a tree with bounded fan-in."""
    while n_shards > _FAN_IN:
        sums = sums.groupBy("learner", expr(f"shard div {_FAN_IN}")).applyInArrow(
            _sum_shard_group, _SUMS_SCHEMA
        )
        n_shards = math.ceil(n_shards / _FAN_IN)
    totals = {}
    for row in sorted(sums.collect()):
        totals[row.learner] = totals.get(row.learner, 0) + np.frombuffer(row.sums)
    return totals


def _sum_shard_group(group: pa.Table) -> pa.Table:
    rows = group.sort_by("shard").to_pylist()
    total = sum(np.frombuffer(row["sums"]) for row in rows)
    return pa.Table.from_batches(
        [_build_sums_row(rows[0]["learner"], rows[0]["shard"] // _FAN_IN, total)]
    )


def _build_sums_row(learner: int, shard: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "learner": pa.array([learner], pa.int32()),
            "shard": [shard],
            "sums": [sums.tobytes()],
        }
    )


def fit_per_series(
    segments: DataFrame, keys: Sequence[str], settings: Settings, n_features: int
) -> DataFrame:
    """Train a separate network on each series. A series is processed by one task, so its length must be bounded.

    Returns one row per series with training samples: the keys, ``n_train``, ``n_validation``, ``n_weights``, the
    ``epochs`` run, ``val_rmse`` in scaled units, the ``layers``, and a new, unique ``model_id``.
    """
    result_ddl = f"n_train bigint, n_validation bigint, n_weights int, epochs int, val_rmse double, layers {LAYERS_TYPE}"
    schema = StructType(
        [*segments.select(*keys).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_learner = Learner.fresh(settings, n_features)
        role = ROLES.index(TRAIN)
        series = ((key, Shard(rows)) for key, rows in _iter_groups(batches, keys))
        trainable = (
            (key, shard)
            for key, shard in series
            if len(shard.chosen(initial_learner, role))
        )
        while buffered := list(
            islice(trainable, _HELD_SERIES if initial_learner.lanes > 1 else 1)
        ):
            passes = [ShardPass(shard, initial_learner) for _, shard in buffered]
            for _ in range(settings.epochs):
                results = zip(passes, train_all(passes, role))
                passes = [
                    ShardPass(previous.shard, learner.after_epoch(score))
                    for previous, (learner, score) in results
                ]
            for (key, _), (shard, learner, _) in zip(buffered, passes):
                val_score = shard.measure(learner, ROLES.index(VALIDATION))
                counts = (
                    learner.history[-1].n,
                    val_score.n,
                    learner.state.shape[1],
                    learner.epoch,
                )
                row = *key, *counts, val_score.rmse, learner.network().stored_layers()
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(arrow_schema.names, row))], arrow_schema
                )

    models_df = (
        repartition_for_compute(segments, *keys)
        .sortWithinPartitions(*keys, "segment_no")
        .mapInArrow(fit_series, schema)
    )
    row_in_partition = monotonically_increasing_id() % (1 << 33)
    id_offset = (
        row_in_partition * get_task_count(segments.sparkSession) + spark_partition_id()
    )
    return models_df.withColumn("model_id", new_model_id() + id_offset)


def new_model_id() -> int:
    """Return the current time in nanoseconds as a model id, so models from later runs supersede earlier ones."""
    return time.time_ns()
