"""Compare every job expressible in SQL with its reference query on the provided, edge-case and empty datasets."""

import pytest

from lagline.plans.classifier import samples as images
from lagline.plans.classifier import sql as image_sql
from lagline.plans.hourly import samples as hourly
from lagline.plans.hourly import sql as hourly_sql
from lagline.plans.hourly import stationarity
from lagline.plans.incidents import exploration, loads, quality, series
from lagline.plans.incidents import files as incident_files
from lagline.plans.incidents import sql as incident_sql
from lagline.plans.runs import forecasts, history
from lagline.plans.runs import sql as run_sql
from lagline.plans.temperatures import files as temperature_files
from lagline.plans.temperatures import reports
from lagline.plans.temperatures import samples as months
from lagline.plans.temperatures import sql as temperature_sql
from tests.support import assert_matches_sql, check_cases_concurrently

EXPECTED_SQL_BY_JOB = {
    incident_files.incident_csv_load: incident_sql.INCIDENT_CSV_LOAD,
    incident_files.infer_csv_types: incident_sql.INFER_CSV_TYPES,
    incident_files.incident_etl: incident_sql.INCIDENT_ETL,
    quality.incident_preview: incident_sql.INCIDENT_PREVIEW,
    quality.dedupe_incidents: incident_sql.DEDUPE_INCIDENTS,
    quality.incident_quality_report: incident_sql.INCIDENT_QUALITY_REPORT,
    quality.recover_affected_roads: incident_sql.RECOVER_AFFECTED_ROADS,
    quality.missing_roads_by_category: incident_sql.MISSING_ROADS_BY_CATEGORY,
    quality.city_time_coverage: incident_sql.CITY_TIME_COVERAGE,
    exploration.magnitude_shares: incident_sql.MAGNITUDE_SHARES,
    exploration.city_quartiles: incident_sql.CITY_QUARTILES,
    exploration.length_outlier_filter: incident_sql.LENGTH_OUTLIER_FILTER,
    exploration.box_stats_by_magnitude: incident_sql.BOX_STATS_BY_MAGNITUDE,
    exploration.incident_exploration_report: incident_sql.INCIDENT_EXPLORATION_REPORT,
    series.regular_hourly_series: incident_sql.REGULAR_HOURLY_SERIES,
    series.event_hourly_series: incident_sql.EVENT_HOURLY_SERIES,
    series.road_daily_series: incident_sql.ROAD_DAILY_SERIES,
    series.incident_positions: incident_sql.INCIDENT_POSITIONS,
    series.long_series_windows: incident_sql.LONG_SERIES_WINDOWS,
    loads.hourly_series_upsert: incident_sql.HOURLY_SERIES_UPSERT,
    hourly.series_csv_export: hourly_sql.SERIES_CSV_EXPORT,
    hourly.minmax_scale_series: hourly_sql.MINMAX_SCALE_SERIES,
    hourly.filled_hourly_counts: hourly_sql.FILLED_HOURLY_COUNTS,
    hourly.scaler_drift_report: hourly_sql.SCALER_DRIFT_REPORT,
    hourly.lag_windows: hourly_sql.LAG_WINDOWS,
    hourly.subsequence_windows: hourly_sql.SUBSEQUENCE_WINDOWS,
    hourly.holdout_windows: hourly_sql.HOLDOUT_WINDOWS,
    hourly.expanding_folds: hourly_sql.EXPANDING_FOLDS,
    stationarity.split_half_moments: hourly_sql.SPLIT_HALF_MOMENTS,
    stationarity.hourly_traces: hourly_sql.HOURLY_TRACES,
    stationarity.count_histogram: hourly_sql.COUNT_HISTOGRAM,
    temperature_files.temperature_csv_load: temperature_sql.TEMPERATURE_CSV_LOAD,
    temperature_files.temperature_revision_merge: temperature_sql.TEMPERATURE_REVISION_MERGE,
    reports.temperature_quality_report: temperature_sql.TEMPERATURE_QUALITY_REPORT,
    reports.temperature_trend_report: temperature_sql.TEMPERATURE_TREND_REPORT,
    reports.temperature_seasonality_report: temperature_sql.TEMPERATURE_SEASONALITY_REPORT,
    reports.repeated_temperature_rows: temperature_sql.REPEATED_TEMPERATURE_ROWS,
    reports.temperature_box_stats: temperature_sql.TEMPERATURE_BOX_STATS,
    reports.temperature_traces: temperature_sql.TEMPERATURE_TRACES,
    reports.temperature_slices: temperature_sql.TEMPERATURE_SLICES,
    reports.temperature_table_profile: temperature_sql.TEMPERATURE_TABLE_PROFILE,
    reports.temperature_summary: temperature_sql.TEMPERATURE_SUMMARY,
    months.temperature_validation_split: temperature_sql.TEMPERATURE_VALIDATION_SPLIT,
    months.temperature_model_input: temperature_sql.TEMPERATURE_MODEL_INPUT,
    months.multivariate_windows: temperature_sql.MULTIVARIATE_WINDOWS,
    images.flatten_rescale: image_sql.FLATTEN_RESCALE,
    forecasts.align_forecasts: run_sql.ALIGN_FORECASTS,
    forecasts.forecast_errors: run_sql.FORECAST_ERRORS,
    forecasts.forecast_skill: run_sql.FORECAST_SKILL,
    forecasts.compare_runs: run_sql.COMPARE_RUNS,
    forecasts.family_leaderboard: run_sql.FAMILY_LEADERBOARD,
    history.learning_curves: run_sql.LEARNING_CURVES,
    history.running_batch_loss: run_sql.RUNNING_BATCH_LOSS,
    history.select_checkpoints: run_sql.SELECT_CHECKPOINTS,
    history.run_names: run_sql.RUN_NAMES,
    history.model_store_round_trip: run_sql.MODEL_STORE_ROUND_TRIP,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, job, given_dir, awkward_dir, empty_dir):
    def check(data_dir):
        assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED_SQL_BY_JOB[job])

    check_cases_concurrently(spark, check, [given_dir, awkward_dir, empty_dir])
