"""Learning curves, checkpoint selection and run names for logged training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnan,
    posexplode,
    sqrt,
    struct,
    when,
)

from lagline.functions.numbers import nan_to_null
from lagline.functions.text import run_name
from lagline.models.checkpoints import CHECKPOINT_EVERY
from lagline.operators.joins import join_group_stats
from lagline.operators.metrics import weighted_mean
from lagline.operators.ordering import (
    PRECEDING_ROWS,
    CUMULATIVE_ROWS,
    SeriesSpec,
    WindowAggregate,
    with_window_aggregates,
)
from lagline.operators.splits import TRAIN, VALIDATION
from lagline.plans import job
from lagline.session import resolve_output_dir
from lagline.sources.model_store import ModelStore
from lagline.sources.tables import read_distinct, read_table

EPOCH_KEYS = ("run_id", "fold", "epoch_no")
BATCH_SERIES = SeriesSpec(
    EPOCH_KEYS, ("batch_no",), chunk="shiftright(batch_no, 12)", null_keys=False
)
EPOCH_SERIES = SeriesSpec(
    ("run_id", "fold"), ("epoch_no",), chunk="shiftright(epoch_no, 12)", null_keys=False
)
# Validation losses within this tolerance are treated as equal.
LOSS_TOLERANCE = 1e-12


@job
def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation metrics per run, fold and epoch, and flag epochs that diverged (NaN loss)."""
    metric_columns = []
    for prefix, phase in (("train", TRAIN), ("val", VALIDATION)):
        loss = _weighted_phase_mean("loss", phase)
        phase_metrics = {
            "loss": loss,
            "mae": _weighted_phase_mean("mae", phase),
            "rmse": sqrt(loss),
        }
        metric_columns += [
            metric.alias(f"{prefix}_{name}") for name, metric in phase_metrics.items()
        ]
    batches = read_table(spark, data_dir, "training_log").distinct()
    return batches.groupBy(*EPOCH_KEYS).agg(
        *metric_columns, bool_or(isnan("loss")).alias("diverged")
    )


@job
def running_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training batch's loss and the running mean loss within its epoch."""
    batches = read_distinct(spark, data_dir, "training_log", "loss").where(
        col("phase") == TRAIN
    )
    aggregates = {
        "total": WindowAggregate("sum", col("loss"), CUMULATIVE_ROWS),
        "n": WindowAggregate("sum", expr("nvl2(loss, 1, 0)"), CUMULATIVE_ROWS),
    }
    running_totals = with_window_aggregates(batches, BATCH_SERIES, **aggregates)
    return running_totals.selectExpr(
        *EPOCH_KEYS, "batch_no", "loss", "try_divide(total, n) AS mean_loss"
    )


@job
def select_checkpoints(
    spark: SparkSession, data_dir: str, every: int = CHECKPOINT_EVERY
) -> DataFrame:
    """List checkpoint epochs (multiples of ``every``) and flag those that improve on the best validation loss so far."""
    batches = read_distinct(spark, data_dir, "training_log", "n_samples", "loss").where(
        f"epoch_no % {every} = 0"
    )
    epochs = batches.groupBy(*EPOCH_KEYS).agg(
        _weighted_phase_mean("loss", VALIDATION).alias("val_loss")
    )
    with_previous_best = with_window_aggregates(
        epochs,
        EPOCH_SERIES,
        best=WindowAggregate("min", col("val_loss"), PRECEDING_ROWS),
    )
    is_best = f"val_loss IS NOT NULL AND (best IS NULL OR best - val_loss > {LOSS_TOLERANCE}D)"
    return with_previous_best.selectExpr(
        *EPOCH_KEYS, "val_loss", f"{is_best} AS is_best"
    )


@job
def run_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's name from its model family and hyperparameters, and flag the latest run per name.

    A later run replaces the model of an earlier run with the same name.
    """
    runs = read_table(spark, data_dir, "training_runs").select(
        "run_id",
        run_name().alias("run_name"),
        struct("started_at", "run_id").alias("start"),
    )
    name_stats = runs.groupBy("run_name").agg(
        count("*").alias("n"), F.max("start").alias("last_start")
    )
    return join_group_stats(runs, name_stats, ["run_name"]).selectExpr(
        "run_id",
        "run_name",
        "nvl2(run_name, n, NULL) AS n_same_name",
        "nvl2(run_name, start = last_start, NULL) AS is_current",
    )


@job
def model_store_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``saved_models`` to a model store under ``store``, read it back, and summarise each layer's weights."""
    store = ModelStore(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'model_store_round_trip')}/store",
    )
    store.save(read_table(spark, data_dir, "saved_models"))
    layers = store.load().select(
        "run_name",
        "model_id",
        "family",
        posexplode("layers").alias("layer_no", "layer"),
    )
    weights = expr(
        "concat(flatten(layer.w), coalesce(flatten(layer.u), array()), layer.b)"
    )
    return layers.withColumn("weights", weights).selectExpr(
        "run_name",
        "layer_no",
        "model_id",
        "family",
        "layer.kind",
        "bigint(size(weights)) AS n_weights",
        "aggregate(weights, 0D, (total, weight) -> total + abs(weight)) AS abs_sum",
    )


def _weighted_phase_mean(column: str, phase: str) -> Column:
    """Return the mean of a batch metric for one phase, weighted by batch size and ignoring null and NaN."""
    return weighted_mean(
        when(col("phase") == phase, nan_to_null(column)), col("n_samples")
    )
