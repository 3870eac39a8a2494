"""Batch inference on segments, in double precision."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    arrow_udf,
    col,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    reverse,
    size,
    transform,
)

from lagline.models.networks import SLAB_SIZE, Network, forward
from lagline.models.shard import Learner, unpack_steps
from lagline.models.training import new_model_id
from lagline.operators.joins import BROADCAST_BYTES, batch_by_broadcast_limit
from lagline.operators.splits import ROLES
from lagline.schemas import RUN_SETTING_COLUMNS, TABLE_SCHEMAS
from lagline.session import materialize, create_small_df

_OUTPUTS_TYPE = "array<array<double>>"
_NUM_LANES = 16
_WEIGHT_BYTES_EXPR = """aggregate(layers, 0L, (total, layer) ->
    total + 8L * size(layer.b) * (size(layer.w) + coalesce(array_size(layer.u), 0) + 1))"""


def build_model_row(spark: SparkSession, learner: Learner) -> DataFrame:
    """Return a newly trained network as a single-row DataFrame with the ``saved_models`` schema."""
    settings = asdict(learner.settings)
    values = (settings[name] for name in ("family", *RUN_SETTING_COLUMNS))
    return create_small_df(
        spark,
        [(new_model_id(), *values, learner.network().stored_layers())],
        TABLE_SCHEMAS["saved_models"],
    )


def evaluate_all_networks(
    models_df: DataFrame, evaluate: Callable[[dict[int, Network]], DataFrame]
) -> DataFrame:
    """Call ``evaluate`` on all networks in a model table, keyed by ``model_id``, and union the results.

    Networks are loaded in batches that fit the broadcast limit. Each batch's result is materialized before the
    next batch is loaded, so the table can be of any size.
    """
    model_sizes = sorted(
        models_df.selectExpr("model_id", f"{_WEIGHT_BYTES_EXPR} AS size").collect()
    )
    results = []
    for batch in batch_by_broadcast_limit(model_sizes, lambda model: model.size):
        batch_df = models_df.where(
            col("model_id").between(batch[0].model_id, batch[-1].model_id)
        )
        results.append(materialize(evaluate(_collect_networks(batch_df))))
    return reduce(DataFrame.union, results) if results else evaluate({})


def load_latest_network(models_df: DataFrame, **filters: object) -> dict[int, Network]:
    """Load the network with the highest ``model_id`` that matches the column filters. The result is empty if none do."""
    for name, value in filters.items():
        models_df = models_df.where(col(name) == value)
    return _collect_networks(models_df.orderBy(desc("model_id")).limit(1))


def _collect_networks(models_df: DataFrame) -> dict[int, Network]:
    layers_expr = f"if({_WEIGHT_BYTES_EXPR} <= {BROADCAST_BYTES}, layers, raise_error('a network is too large to broadcast'))"
    table = models_df.selectExpr(
        "model_id", "family", "obs", f"{layers_expr} AS layers"
    ).toArrow()
    return {
        model_id.as_py(): Network.from_arrow(family.as_py(), obs.as_py(), layers)
        for model_id, family, obs, layers in zip(*table.columns)
    }


def predict(
    segments_df: DataFrame, networks: Mapping[int, Network], horizon: int = 1
) -> DataFrame:
    """Return one row per sample and network, with the segment-level columns, labels, ``model_id`` and ``outputs``.

    Segments that have a ``model_id`` are scored by that network only. ``outputs`` holds ``horizon`` recursive
    forecasts: after each one, the window drops its oldest step and appends a copy of its latest step, with the
    forecast as its first feature. A network with ``horizon`` outputs produces them in a single pass.
    """
    if "model_id" not in segments_df.columns:
        segments_df = segments_df.withColumn(
            "model_id", explode(lit(list(networks)).cast("array<bigint>"))
        )
    networks_bc = segments_df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(dict(networks))
    )

    def predict_batch(model_ids: pa.Array, x: pa.Array, counts: pa.Array) -> pa.Array:
        return _apply(
            cloudpickle.loads(networks_bc.value),
            model_ids.to_numpy(),
            x,
            counts.to_numpy(),
            horizon,
        )

    return _explode_samples(
        segments_df,
        arrow_udf(predict_batch, _OUTPUTS_TYPE)("model_id", "x", size("samples")),
    )


def predict_for_role(
    segments_df: DataFrame, networks: Mapping[int, Network], role: str, fold: Column
) -> DataFrame:
    """Run :func:`predict` on the samples of training segments that have the given ``role`` in ``fold``.

    Only the range from the first to the last matching sample of each segment is scored.
    """
    role_code = ROLES.index(role)
    role_mask = transform("samples.roles", lambda roles: roles[fold] == role_code)
    first_match = array_position(role_mask, True).cast("int")
    num_trimmed = first_match + array_position(reverse(role_mask), True).cast("int") - 2
    sliced_cols = {
        name: F.slice(name, first_match, size(name) - num_trimmed)
        for name in ("x", "samples")
    }
    scored_df = predict(
        segments_df.where(first_match > 0).withColumns(sliced_cols), networks
    )
    return scored_df.where(col("roles")[fold] == role_code)


def predict_with_inline_weights(
    segments_df: DataFrame, family: str, obs: int
) -> DataFrame:
    """Like :func:`predict`, but read each segment's network weights from its ``layers`` column.

    Nothing is broadcast, so there can be any number of models.
    """

    def predict_batch(layers: pa.Array, x: pa.Array, counts: pa.Array) -> pa.Array:
        networks = {
            row: Network.from_arrow(family, obs, row_layers)
            for row, row_layers in enumerate(layers)
        }
        return _apply(networks, np.arange(len(layers)), x, counts.to_numpy(), 1)

    outputs = arrow_udf(predict_batch, _OUTPUTS_TYPE)("layers", "x", size("samples"))
    return _explode_samples(segments_df, outputs).drop("layers")


def explode_forecast_steps(scored_df: DataFrame) -> DataFrame:
    """Explode :func:`predict` results into one row per forecast, with 1-based ``steps_ahead`` and scaled ``output``."""
    exploded_df = scored_df.select(
        "*", posexplode("outputs").alias("steps_ahead", "output")
    )
    return exploded_df.withColumn("steps_ahead", col("steps_ahead") + 1).drop("outputs")


def _explode_samples(segments_df: DataFrame, outputs: Column) -> DataFrame:
    segment_cols = [
        name
        for name in segments_df.columns
        if name not in ("segment_no", "x", "samples")
    ]
    exploded_df = segments_df.withColumn("outputs", outputs).select(
        *segment_cols, inline(arrays_zip("samples", "outputs"))
    )
    return exploded_df.select(*segment_cols, "samples.*", "outputs")


def _apply(
    networks: Mapping[int, Network],
    model_ids: np.ndarray,
    x: pa.Array,
    counts: np.ndarray,
    horizon: int,
) -> pa.Array:
    """Score each segment's samples with its network, preserving the segment order."""
    sort_order = np.argsort(model_ids, kind="stable")
    parts = []
    for rows in np.split(
        sort_order, np.flatnonzero(np.diff(model_ids[sort_order])) + 1
    ):
        outputs = _compute_outputs(
            networks[model_ids[rows[0]]],
            *unpack_steps(x.take(rows), counts[rows]),
            horizon,
        )
        samples = pa.ListArray.from_arrays(
            np.arange(len(outputs) + 1) * outputs.shape[1], outputs.ravel()
        )
        parts.append(
            pa.ListArray.from_arrays(np.append(0, np.cumsum(counts[rows])), samples)
        )
    return pa.concat_arrays(parts).take(np.argsort(sort_order))


def _compute_outputs(
    network: Network, steps: np.ndarray, end_indices: np.ndarray, horizon: int
) -> np.ndarray:
    steps = network.inputs(steps)
    stages = network.stages(steps.shape[1])
    # Matrix products round the columns in a partially filled SIMD register differently. Pad to full registers
    # so that a sample's result does not depend on the other samples in its batch.
    padded_indices = np.pad(
        end_indices, (0, -len(end_indices) % _NUM_LANES), mode="edge"
    )
    results = []
    for start in range(0, len(padded_indices), SLAB_SIZE):
        windows = network.windows(steps, padded_indices[start : start + SLAB_SIZE])
        forecasts = [forward(stages, windows)]
        while sum(map(len, forecasts)) < horizon:
            windows = np.concatenate([windows[1:], windows[-1:]])
            windows[-1, 0] = forecasts[-1][0]
            forecasts.append(forward(stages, windows))
        results.append(np.concatenate(forecasts).T)
    return np.concatenate(results)[: len(end_indices)]
