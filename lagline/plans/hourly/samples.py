"""Train/test splitting, scaling and windowing of hourly series for the forecasting models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from lagline.functions.arrays import split_into_subsequences
from lagline.functions.times import TimeGranularity
from lagline.operators.joins import join_group_stats, null_safe_join
from lagline.operators.ordering import (
    SeriesSpec,
    WindowAggregate,
    tail_rows,
    with_positions,
    with_window_aggregates,
)
from lagline.operators.resample import build_calendar, join_to_calendar, get_time_bounds
from lagline.operators.scaling import (
    bound_aggregates,
    minmax_apply,
    minmax_fit,
    scaled,
    extract_scaler_table,
    with_scaler_bounds,
)
from lagline.operators.splits import (
    TEST,
    TRAIN,
    union_train_test,
    holdout_split,
    explode_folds,
)
from lagline.operators.windows import build_sliding_windows
from lagline.plans import job
from lagline.schemas import INCIDENT_MEASURES, TABLE_SCHEMAS
from lagline.session import run_concurrently, materialize, resolve_output_dir
from lagline.sources.csv_files import write_csv, read_exported_csv
from lagline.sources.tables import read_table, write_table

HOLDOUT_HOURS = 50
WINDOW_HOURS = 80
COUNT, LENGTH = "n_incidents", "length_in_meters"

# A series has at most one row per hour, so a 128-day chunk has at most 3,072 rows.
HOURLY_SERIES = SeriesSpec(
    ("series_id",),
    ("hour_start",),
    chunk="shiftright(unix_date(to_date(hour_start)), 7)",
    null_keys=False,
)


def read_hourly_counts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the key columns and the given columns of ``hourly_counts``."""
    return read_table(spark, data_dir, "hourly_counts").select(
        "series_id", "hour_start", *columns
    )


def with_holdout_split(
    hourly_df: DataFrame, series_spec: SeriesSpec = HOURLY_SERIES
) -> DataFrame:
    """Add ``pos``, ``length`` and a ``split`` column that assigns each series' last hours to the test set."""
    return with_positions(hourly_df, series_spec).withColumn(
        "split", holdout_split(HOLDOUT_HOURS)
    )


def select_recent_hours(
    hourly_df: DataFrame, lookback: int, series_spec: SeriesSpec = HOURLY_SERIES
) -> DataFrame:
    """Select each series' holdout hours and up to ``lookback`` preceding hours, filtering before the shuffle.

    ``pos`` is relative to the first selected row, and the holdout rows start at position ``first_test``.
    """
    recent_df = with_holdout_split(
        tail_rows(hourly_df, series_spec, lookback + HOLDOUT_HOURS),
        replace(series_spec, bounded=True),
    )
    return recent_df.withColumn("first_test", col("length") - HOLDOUT_HOURS)


@dataclass(frozen=True)
class HourlyDatasets:
    """Forecasting inputs: all ``training`` hours and the ``recent`` rows (see :func:`select_recent_hours`)."""

    training: DataFrame
    recent: DataFrame
    series: SeriesSpec

    @classmethod
    def hold_out(
        cls,
        hourly_df: DataFrame,
        lookback: int,
        series_spec: SeriesSpec = HOURLY_SERIES,
    ) -> HourlyDatasets:
        """Hold out each series' last hours. Training rows are selected with a filter and are not sorted."""
        recent_df = materialize(select_recent_hours(hourly_df, lookback, series_spec))
        cutoffs_df = (
            recent_df.where(col("split") == TEST)
            .groupBy(*series_spec.keys)
            .agg(F.min("hour_start").alias("cut"))
        )
        return cls(
            join_group_stats(hourly_df, cutoffs_df, series_spec.keys)
            .where("hour_start < cut")
            .drop("cut"),
            recent_df,
            series_spec,
        )

    @classmethod
    def given(
        cls,
        train_df: DataFrame,
        test_df: DataFrame,
        lookback: int,
        series_spec: SeriesSpec = HOURLY_SERIES,
    ) -> HourlyDatasets:
        """Build from an existing train/test split. The test set must follow the training set and can be any size."""
        recent_df = with_positions(
            union_train_test(
                materialize(tail_rows(train_df, series_spec, lookback)), test_df
            ),
            series_spec,
        )
        first_test = WindowAggregate("sum", when(col("split") == TRAIN, 1))
        return cls(
            train_df,
            with_window_aggregates(
                materialize(recent_df), series_spec, first_test=first_test
            ),
            series_spec,
        )

    def fitted(self, columns: Sequence[str]) -> DataFrame:
        """Compute ``n_train``, ``mean_count`` and the scaler bounds of ``columns`` for each series with training rows."""
        summary_aggs = count("*").alias("n_train"), avg(COUNT).alias("mean_count")
        return self.training.groupBy(*self.series.keys).agg(
            *summary_aggs, *bound_aggregates(*columns)
        )

    def recent_with(self, stats_df: DataFrame) -> DataFrame:
        """Join the recent rows to the per-series statistics in ``stats_df``."""
        return null_safe_join(
            self.recent, stats_df, self.series.keys, null_keys=self.series.null_keys
        )


def write_train_test_csv(df: DataFrame, key_column: str, output_path: str) -> list[str]:
    """Write the ``training_set`` and ``test_set`` CSV directories, overwriting existing ones, and return their paths."""

    def write_split(split: str, name: str) -> str:
        split_df = df.where(col("split") == split).drop("split")
        return write_csv(
            split_df,
            output_path,
            name,
            [key_column, "hour_start"],
            TimeGranularity.HOUR,
        )

    return run_concurrently(
        df.sparkSession,
        lambda: write_split(TRAIN, "training_set"),
        lambda: write_split(TEST, "test_set"),
    )


@job
def series_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training and test sets to CSV, then read them back as one ordered series."""
    output_path = resolve_output_dir(spark, output_dir, "series_csv_export")
    df = materialize(
        with_holdout_split(read_table(spark, data_dir, "hourly_counts")).drop(
            "pos", "length"
        )
    )
    paths = write_train_test_csv(df, "series_id", output_path)
    combined_df = union_train_test(
        *(
            read_exported_csv(
                spark, path, TABLE_SCHEMAS["hourly_counts"], TimeGranularity.HOUR
            )
            for path in paths
        )
    )
    return with_positions(combined_df, HOURLY_SERIES).selectExpr(
        "series_id",
        "hour_start",
        "pos",
        "split",
        f"bigint({COUNT}) AS {COUNT}",
        *INCIDENT_MEASURES,
    )


@job
def filled_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps within each series' time range. Missing hours are zero-filled and flagged with ``was_missing``."""
    hourly_df = read_table(spark, data_dir, "hourly_counts")
    calendar_df = build_calendar(
        get_time_bounds(
            hourly_df, HOURLY_SERIES.keys, "hour_start", TimeGranularity.HOUR
        ),
        TimeGranularity.HOUR,
        "hour_start",
    )
    fill_values = dict.fromkeys((COUNT, *INCIDENT_MEASURES), 0.0) | {
        "was_missing": True
    }
    return join_to_calendar(
        calendar_df, hourly_df.withColumn("was_missing", lit(False)), fill_values
    )


@job
def minmax_scale_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale counts and lengths, fitting on each series' training hours. Writes the fitted ``scalers``."""
    output_path = resolve_output_dir(spark, output_dir, "minmax_scale_series")
    df = with_holdout_split(read_hourly_counts(spark, data_dir, COUNT, LENGTH)).where(
        f"length > {HOLDOUT_HOURS}"
    )
    df = with_scaler_bounds(
        materialize(df), HOURLY_SERIES, [COUNT, LENGTH], fit_on=col("split") == TRAIN
    )
    write_table(
        extract_scaler_table(df, HOURLY_SERIES.keys, [COUNT, LENGTH]),
        output_path,
        "scalers",
    )
    output_columns = []
    for prefix, column in (("count", COUNT), ("length", LENGTH)):
        output_columns += [
            col(f"{column}_{bound}").alias(f"{prefix}_{bound}")
            for bound in ("min", "max")
        ]
        output_columns.append(scaled(column).alias(f"{prefix}_scaled"))
    return df.select("series_id", "hour_start", "split", *output_columns)


@job
def scaler_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each series' holdout counts fall outside [0, 1] under the scaler fitted on its training hours."""
    datasets = HourlyDatasets.hold_out(read_hourly_counts(spark, data_dir, COUNT), 0)
    scalers_df = minmax_fit(datasets.training, HOURLY_SERIES.keys, [COUNT])
    holdout_df = minmax_apply(
        datasets.recent.where(col("split") == TEST),
        scalers_df,
        HOURLY_SERIES.keys,
        COUNT,
    )
    return holdout_df.groupBy("series_id").agg(
        count_if(col(COUNT) < 0).alias("n_below"),
        count_if(col(COUNT) > 1).alias("n_above"),
        F.min(COUNT).alias("scaled_min"),
        F.max(COUNT).alias("scaled_max"),
    )


@job
def lag_windows(
    spark: SparkSession, data_dir: str, steps: int = WINDOW_HOURS
) -> DataFrame:
    """Build scaled sliding-window samples from each training series: lagged counts ``x`` and the next count ``y``."""
    df = (
        with_holdout_split(read_hourly_counts(spark, data_dir, COUNT))
        .where(col("split") == TRAIN)
        .drop("split", "length")
    )
    train_df = with_scaler_bounds(materialize(df), HOURLY_SERIES, [COUNT]).withColumn(
        "y", scaled(COUNT)
    )
    windows_df = build_sliding_windows(
        train_df, HOURLY_SERIES.keys, col("y"), steps, labels=["hour_start", "y"]
    )
    return windows_df.select("series_id", "hour_start", "pos", "x", "y")


@job
def subsequence_windows(
    spark: SparkSession, data_dir: str, steps: int = WINDOW_HOURS, pieces: int = 2
) -> DataFrame:
    """Split each training window into consecutive subsequences (two by default) for the convolutional LSTM."""
    return (
        lag_windows(spark, data_dir, steps)
        .withColumn("x", split_into_subsequences("x", steps, pieces))
        .drop("pos")
    )


@job
def holdout_windows(
    spark: SparkSession, data_dir: str, steps: int = WINDOW_HOURS
) -> DataFrame:
    """Build the input window for each holdout hour, using the last training rows as lookback."""
    datasets = HourlyDatasets.hold_out(
        read_hourly_counts(spark, data_dir, COUNT), steps
    )
    test_start = col("first_test")
    df = datasets.recent_with(datasets.fitted([COUNT])).where(test_start >= steps)
    df = df.withColumns(
        {"test_pos": (col("pos") - test_start).cast("int"), "actual": col(COUNT)}
    )
    labels = ["hour_start", "test_pos", "actual"]
    windows_df = build_sliding_windows(
        df, HOURLY_SERIES.keys, scaled(COUNT), steps, start=test_start, labels=labels
    )
    return windows_df.select("series_id", "hour_start", "test_pos", "x", "actual")


@job
def expanding_folds(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign each series' rows to expanding-window folds with training, validation and test splits."""
    folds_df = explode_folds(
        with_positions(read_hourly_counts(spark, data_dir), HOURLY_SERIES), folds
    )
    return folds_df.select("series_id", "fold", "pos", "hour_start", "split")
