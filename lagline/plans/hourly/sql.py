"""DuckDB reference queries for the expected output of the hourly series jobs."""

HOURS_WITH_SPLIT = """(
    SELECT *, if(pos >= n - 50, 'test', 'train') AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY hour_start) - 1 AS pos,
            count(*) OVER (PARTITION BY series_id) AS n
          FROM hourly_counts))"""

_SCALED_HOURS = f"""(
    SELECT *, (n_incidents - count_min) / coalesce(nullif(count_max - count_min, 0), 1) AS count_scaled,
        (length_in_meters - length_min) / coalesce(nullif(length_max - length_min, 0), 1) AS length_scaled
    FROM {HOURS_WITH_SPLIT} JOIN (
        SELECT series_id, min(n_incidents) AS count_min, max(n_incidents) AS count_max,
            min(length_in_meters) AS length_min, max(length_in_meters) AS length_max
        FROM {HOURS_WITH_SPLIT} WHERE split = 'train' GROUP BY series_id) USING (series_id))"""

_WINDOWS = f"""(
    SELECT *, list(count_scaled) OVER (
        PARTITION BY series_id ORDER BY pos ROWS BETWEEN 80 PRECEDING AND 1 PRECEDING) AS x
    FROM {_SCALED_HOURS} QUALIFY pos >= 80)"""

SERIES_CSV_EXPORT = f"""
    SELECT series_id, hour_start, pos, split, n_incidents::BIGINT AS n_incidents,
        length_in_meters, delay_in_seconds, latitude, longitude
    FROM {HOURS_WITH_SPLIT}"""

MINMAX_SCALE_SERIES = f"""
    SELECT series_id, hour_start, split, count_min, count_max, count_scaled, length_min, length_max, length_scaled
    FROM {_SCALED_HOURS}"""

LAG_WINDOWS = f"SELECT series_id, hour_start, pos, x, count_scaled AS y FROM {_WINDOWS} WHERE split = 'train'"

SUBSEQUENCE_WINDOWS = (
    f"SELECT series_id, hour_start, [x[1:40], x[41:80]] AS x, y FROM ({LAG_WINDOWS})"
)

HOLDOUT_WINDOWS = f"""
    SELECT series_id, hour_start, (pos - n + 50)::INT AS test_pos, x, n_incidents AS actual
    FROM {_WINDOWS} WHERE split = 'test' AND n >= 130"""

EXPANDING_FOLDS = f"""
    SELECT series_id, fold, pos, hour_start,
        CASE WHEN pos < c THEN 'train' WHEN pos < s THEN 'validation' ELSE 'test' END AS split
    FROM (SELECT *, n // 4 AS t, n - (3 - fold) * t AS s, 9 * s // 10 AS c
          FROM {HOURS_WITH_SPLIT}, (VALUES (0), (1), (2)) folds(fold))
    WHERE n >= 4 AND pos != c AND pos < s + t"""

SPLIT_HALF_MOMENTS = f"""
    SELECT series_id, m AS n, cut,
        avg(n_incidents) FILTER (pos < cut) AS mean_1, var_pop(n_incidents) FILTER (pos < cut) AS variance_1,
        avg(n_incidents) FILTER (pos >= cut) AS mean_2, var_pop(n_incidents) FILTER (pos >= cut) AS variance_2
    FROM (SELECT *, n - 50 AS m, m // 2 + (m % 4 = 3)::INT AS cut FROM {HOURS_WITH_SPLIT} WHERE split = 'train')
    GROUP BY series_id, m, cut"""

COUNT_HISTOGRAM = f"""
    WITH transformed AS (
        SELECT series_id, unnest(['raw', 'log2']) AS transform, unnest([n_incidents, log2(n_incidents + 1)]) AS v
        FROM {HOURS_WITH_SPLIT} WHERE split = 'train'),
    ranges AS (
        SELECT series_id, transform, if(min(v) = max(v), min(v) - 0.5, min(v)) AS lo,
            if(min(v) = max(v), max(v) + 0.5, max(v)) AS hi
        FROM transformed GROUP BY series_id, transform),
    bins AS (
        SELECT series_id, transform, i::INT AS bin_no,
            lo + i * (hi - lo) / 10 AS bin_low, lo + (i + 1) * (hi - lo) / 10 AS bin_high
        FROM ranges, range(10) numbers(i))
    SELECT series_id, transform, bin_no, bin_low, bin_high,
        count(*) FILTER (v >= bin_low - 1e-9 AND (v < bin_high - 1e-9 OR bin_no = 9)) AS n_hours
    FROM bins JOIN transformed USING (series_id, transform) GROUP BY ALL"""

FILLED_HOURLY_COUNTS = """
    SELECT series_id, hour_start, coalesce(n_incidents, 0) AS n_incidents,
        coalesce(length_in_meters, 0) AS length_in_meters, coalesce(delay_in_seconds, 0) AS delay_in_seconds,
        coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude, h.n_incidents IS NULL AS was_missing
    FROM (SELECT series_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
          FROM hourly_counts GROUP BY series_id)
    LEFT JOIN hourly_counts h USING (series_id, hour_start)"""

SCALER_DRIFT_REPORT = f"""
    SELECT series_id, count(*) FILTER (count_scaled < 0) AS n_below, count(*) FILTER (count_scaled > 1) AS n_above,
        min(count_scaled) AS scaled_min, max(count_scaled) AS scaled_max
    FROM {_SCALED_HOURS} WHERE split = 'test' GROUP BY series_id"""

HOURLY_TRACES = f"""
    SELECT series_id, hour_start, unnest(['raw', 'log2']) AS transform, pos,
        unnest([n_incidents, log2(n_incidents + 1)]) AS reading
    FROM {HOURS_WITH_SPLIT} WHERE split = 'train'"""
