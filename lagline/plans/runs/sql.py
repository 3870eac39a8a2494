"""DuckDB reference queries that define the expected output of the run log jobs."""

from lagline.plans.hourly.sql import HOURS_WITH_SPLIT

LATEST_FORECASTS = """
    SELECT * REPLACE (if(isnan(predicted), NULL, predicted) AS predicted) FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY run_id, series_id, target_hour, steps_ahead ORDER BY logged_at DESC) = 1"""

FORECASTS_WITH_ACTUALS = f"""(
    SELECT f.*, split, n_incidents, predicted - n_incidents AS error
    FROM ({LATEST_FORECASTS}) f LEFT JOIN {HOURS_WITH_SPLIT} h ON f.series_id = h.series_id AND target_hour = hour_start)"""

_HOLDOUT_ERRORS = f"""(
    SELECT series_id, run_id, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM {FORECASTS_WITH_ACTUALS} WHERE steps_ahead = 1 AND split = 'test' GROUP BY ALL HAVING count(error) = 50)"""

_RUN_NAME_EXPR = """family || '/obs_' || obs || '_ml_' || middle_layers || '_n_' || neurons || '_f_' || f_activation
    || '_am_' || regexp_replace(try_cast(amnesia::VARCHAR AS DECIMAL(38, 25))::VARCHAR, '([.].+?)0*$', '\\1')
    || '_opt_' || optm || '_ep_' || epochs || '_bs_' || batch_size"""

ALIGN_FORECASTS = f"""
    WITH nearest AS (
        FROM ({LATEST_FORECASTS})
        QUALIFY row_number() OVER (PARTITION BY run_id, series_id, target_hour ORDER BY steps_ahead) = 1),
    wanted AS (
        SELECT run_id, series_id, target_hour FROM nearest
        UNION
        SELECT run_id, series_id, hour_start
        FROM (SELECT DISTINCT run_id, series_id FROM forecast_log) JOIN {HOURS_WITH_SPLIT} USING (series_id)
        WHERE split = 'test')
    SELECT run_id, wanted.series_id, target_hour AS hour_start, n_incidents AS actual, steps_ahead, predicted
    FROM wanted LEFT JOIN nearest USING (run_id, series_id, target_hour)
    LEFT JOIN hourly_counts h ON h.series_id = wanted.series_id AND h.hour_start = target_hour"""

FORECAST_ERRORS = f"""
    SELECT run_id, series_id, steps_ahead, count(*) AS n_forecasts, count(error) AS n_pairs,
        avg(error * error) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae
    FROM {FORECASTS_WITH_ACTUALS} GROUP BY run_id, series_id, steps_ahead"""

FORECAST_SKILL = f"""
    SELECT run_id, count(*) AS n, sqrt(avg(error * error)) AS rmse,
        sqrt(avg((h.n_incidents - p.n_incidents) ** 2)) AS rmse_last_hour,
        sqrt(avg((d.n_incidents - p.n_incidents) ** 2)) AS rmse_last_day,
        rmse < rmse_last_hour - 1e-9 AND rmse < rmse_last_day - 1e-9 AS beats_both
    FROM {FORECASTS_WITH_ACTUALS} p
    JOIN hourly_counts h ON h.series_id = p.series_id AND h.hour_start = target_hour - INTERVAL 1 HOUR
    JOIN hourly_counts d ON d.series_id = p.series_id AND d.hour_start = target_hour - INTERVAL 24 HOUR
    WHERE steps_ahead = 1 AND error IS NOT NULL GROUP BY run_id"""

COMPARE_RUNS = f"""
    SELECT series_id, run_id, family, rmse, mae,
        (rank() OVER (PARTITION BY series_id ORDER BY round(rmse, 9)))::INT AS run_rank
    FROM {_HOLDOUT_ERRORS} LEFT JOIN training_runs USING (run_id)"""

FAMILY_LEADERBOARD = f"""
    SELECT family, obs, count(DISTINCT run_id) AS n_runs, count(*) AS n_entries,
        count(*) FILTER (rmse <= best + 1e-9) AS n_wins, avg(rmse) AS mean_rmse
    FROM (SELECT *, min(rmse) OVER (PARTITION BY series_id) AS best
          FROM {_HOLDOUT_ERRORS} JOIN training_runs USING (run_id))
    GROUP BY family, obs"""


def _weighted_mean_sql(column: str, phase: str) -> str:
    filter_clause = f"FILTER (phase = '{phase}' AND NOT isnan({column}))"
    return f"sum({column} * n_samples) {filter_clause} / sum(n_samples) {filter_clause}"


LEARNING_CURVES = f"""
    SELECT run_id, fold, epoch_no,
        {_weighted_mean_sql("loss", "train")} AS train_loss, {_weighted_mean_sql("mae", "train")} AS train_mae,
        sqrt(train_loss) AS train_rmse,
        {_weighted_mean_sql("loss", "validation")} AS val_loss, {_weighted_mean_sql("mae", "validation")} AS val_mae,
        sqrt(val_loss) AS val_rmse, count(*) FILTER (isnan(loss)) > 0 AS diverged
    FROM (SELECT DISTINCT * FROM training_log) GROUP BY run_id, fold, epoch_no"""

RUNNING_BATCH_LOSS = """
    SELECT *, avg(loss) OVER (PARTITION BY run_id, fold, epoch_no ORDER BY batch_no) AS mean_loss
    FROM (SELECT DISTINCT run_id, fold, epoch_no, batch_no, if(isnan(loss), NULL, loss) AS loss
          FROM training_log WHERE phase = 'train')"""

SELECT_CHECKPOINTS = f"""
    SELECT run_id, fold, epoch_no, val_loss,
        coalesce(val_loss < coalesce(min(val_loss) OVER earlier, 'inf'::DOUBLE) - 1e-12, false) AS is_best
    FROM ({LEARNING_CURVES}) WHERE epoch_no % 5 = 0
    WINDOW earlier AS (PARTITION BY run_id, fold ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

RUN_NAMES = f"""
    SELECT run_id, run_name,
        if(run_name IS NULL, NULL, count(*) OVER (PARTITION BY run_name)) AS n_same_name,
        if(run_name IS NULL, NULL,
            row_number() OVER (PARTITION BY run_name ORDER BY started_at DESC, run_id DESC) = 1) AS is_current
    FROM (SELECT *, {_RUN_NAME_EXPR} AS run_name FROM training_runs)"""

MODEL_STORE_ROUND_TRIP = f"""
    WITH winners AS (
        SELECT *, {_RUN_NAME_EXPR} AS run_name FROM saved_models
        QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY model_id DESC) = 1),
    stored AS (
        SELECT run_name, model_id, family, unnest(range(len(layers))) AS layer_no, unnest(layers) AS layer
        FROM winners)
    SELECT run_name, layer_no::INT AS layer_no, model_id, family, layer.kind AS kind,
        len(weights) AS n_weights, list_sum([abs(weight) FOR weight IN weights]) AS abs_sum
    FROM (SELECT *, flatten(layer.w) || coalesce(flatten(layer.u), []) || layer.b AS weights FROM stored)"""
