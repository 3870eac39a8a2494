"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from lagline.plans.incidents.sql import HOURLY_SERIES_UPSERT
from lagline.plans.runs.sql import (
    LATEST_FORECASTS,
    LEARNING_CURVES,
    FORECASTS_WITH_ACTUALS,
)
from lagline.plans.sql import WELL_FORMED_INCIDENT_LINES

STREAM_CSV_INGEST = f"""
    WITH good AS {WELL_FORMED_INCIDENT_LINES},
    reports AS (SELECT * EXCLUDE (file_id, line_no), count(*) AS n_copies FROM good GROUP BY ALL),
    arrived AS (SELECT city_name, count(*) AS n_lines FROM incident_lines WHERE line_no > 1 GROUP BY city_name)
    SELECT city_name, n_lines, (n_lines - coalesce(sum(n_copies), 0))::BIGINT AS n_rejected,
        count(n_copies) AS n_stored, min(incident_date) AS first_report, max(incident_date) AS last_report
    FROM arrived LEFT JOIN reports USING (city_name) GROUP BY city_name, n_lines"""

STREAM_HOURLY_ROLLUP = (
    f"SELECT * EXCLUDE (first_load, last_load) FROM ({HOURLY_SERIES_UPSERT})"
)

STREAM_LAG_WINDOWS = """
    SELECT series_id, hour_start,
        list(n_incidents) OVER (PARTITION BY series_id ORDER BY hour_start
            RANGE BETWEEN INTERVAL 80 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS x,
        n_incidents AS y
    FROM hourly_counts QUALIFY len(x) = 80"""

STREAM_FORECAST_UPSERT = LATEST_FORECASTS

STREAM_FORECAST_ERRORS = f"""
    SELECT run_id, target_hour::DATE AS target_day, count(*) AS n_pairs,
        sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM {FORECASTS_WITH_ACTUALS} WHERE error IS NOT NULL GROUP BY ALL"""

STREAM_TRAINING_MONITOR = f"""
    WITH epochs AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id, fold) AS best FROM ({LEARNING_CURVES})),
    sizes AS (SELECT run_id, fold, count(*) AS n_batches FROM (SELECT DISTINCT * FROM training_log) GROUP BY ALL)
    SELECT run_id, fold, n_batches, max(epoch_no) AS last_epoch,
        min(epoch_no) FILTER (val_loss <= best + 1e-12) AS best_epoch, min(val_loss) AS best_val_loss,
        bool_or(diverged) AS diverged
    FROM epochs JOIN sizes USING (run_id, fold) GROUP BY run_id, fold, n_batches"""
