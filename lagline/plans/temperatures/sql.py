"""DuckDB reference queries for the expected output of the temperature jobs."""

from lagline.plans.sql import (
    WELL_FORMED_TEMPERATURE_LINES,
    describe_sql,
    format_each,
    profile_sql,
    unpivot_sql,
    nan_to_null_sql,
)
from lagline.schemas import LAND_MEASURES, TEMPERATURE_MEASURES

_MEASURE_COLUMNS = ", ".join(TEMPERATURE_MEASURES)
_ROWS = (
    f"(SELECT zone_id, dt, {nan_to_null_sql(TEMPERATURE_MEASURES)} FROM temperatures)"
)
_POSITION_EXPR = "row_number() OVER (PARTITION BY zone_id ORDER BY dt) - 1 AS pos"
_MONTHS = f"(SELECT *, {_POSITION_EXPR}, count(*) OVER (PARTITION BY zone_id) AS n FROM (SELECT DISTINCT * FROM {_ROWS}))"
_SUMMARY_STATS = describe_sql(
    unpivot_sql(_MONTHS, "zone_id", TEMPERATURE_MEASURES), "zone_id, measure"
)

TEMPERATURE_CSV_LOAD = f"""
    SELECT file_id, line_no, zone_id, dt,
        row_number() OVER (PARTITION BY file_id ORDER BY dt, line_no) - 1 AS pos, {_MEASURE_COLUMNS}
    FROM {WELL_FORMED_TEMPERATURE_LINES}"""

TEMPERATURE_REVISION_MERGE = f"""
    WITH winners AS (
        FROM {WELL_FORMED_TEMPERATURE_LINES} QUALIFY row_number() OVER (
            PARTITION BY zone_id, dt ORDER BY published_on DESC, file_id DESC, line_no DESC) = 1)
    SELECT zone_id, dt, {format_each("if(file_id IS NULL, m.{}, w.{}) AS {}", TEMPERATURE_MEASURES)},
        CASE WHEN file_id IS NULL THEN 'kept' WHEN m.pos IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
        file_id
    FROM {_MONTHS} m FULL JOIN winners w USING (zone_id, dt)"""

TEMPERATURE_QUALITY_REPORT = f"""
    SELECT zone_id, measure, n_rows, n_rows - n AS n_missing, mean, std, min_value, q1, median, q3, max_value
    FROM {_SUMMARY_STATS}"""

TEMPERATURE_BOX_STATS = f"""
    SELECT zone_id, measure, n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM {_SUMMARY_STATS}"""

TEMPERATURE_TREND_REPORT = f"""
    SELECT zone_id, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt,
        coalesce(sum(v) FILTER (pos < 120), 0) / 120 AS head_mean, count(v) FILTER (pos < 120) AS head_n,
        coalesce(sum(v) FILTER (pos >= n - 120), 0) / 120 AS tail_mean, count(v) FILTER (pos >= n - 120) AS tail_n
    FROM (SELECT *, land_average_temperature AS v FROM {_MONTHS}) GROUP BY zone_id"""

REPEATED_TEMPERATURE_ROWS = f"""
    SELECT zone_id, dt, row_number() OVER w AS copy_no, min(dt) OVER w AS first_dt, land_average_temperature
    FROM {_ROWS} WINDOW w AS (PARTITION BY zone_id, {_MEASURE_COLUMNS} ORDER BY dt) QUALIFY copy_no > 1"""

TEMPERATURE_TRACES = f"""
    SELECT zone_id, dt, measure, pos, v AS reading
    FROM {unpivot_sql(_MONTHS, "zone_id, dt, pos", TEMPERATURE_MEASURES)}"""

TEMPERATURE_SLICES = f"""
    SELECT zone_id, slice_name, pos, dt, land_average_temperature
    FROM {_MONTHS}, (VALUES ('head'), ('tail'), ('middle')) slices(slice_name)
    WHERE CASE slice_name WHEN 'head' THEN pos < 1000 WHEN 'tail' THEN pos >= n - 1000
        ELSE pos BETWEEN 2000 AND 2999 END"""

TEMPERATURE_MODEL_INPUT = f"""
    SELECT zone_id, dt, {_POSITION_EXPR},
        2 * (v - min(v) OVER w) / coalesce(nullif(max(v) OVER w - min(v) OVER w, 0), 1) - 1 AS target_scaled,
        {", ".join(LAND_MEASURES)}
    FROM (SELECT DISTINCT *, land_average_temperature AS v FROM {_ROWS})
    WHERE {format_each("{} IS NOT NULL", LAND_MEASURES, " AND ")}
    WINDOW w AS (PARTITION BY zone_id)"""

MULTIVARIATE_WINDOWS = f"""
    SELECT zone_id, dt, pos, (pos - 12) // 12 AS batch_no,
        list([target_scaled, {", ".join(LAND_MEASURES[1:])}]) OVER (
            PARTITION BY zone_id ORDER BY pos ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS x,
        target_scaled AS y
    FROM ({TEMPERATURE_MODEL_INPUT}) QUALIFY pos >= 12"""

TEMPERATURE_VALIDATION_SPLIT = f"""
    SELECT zone_id, dt, pos, CASE WHEN pos < cut THEN 'train' WHEN pos = cut THEN 'gap' ELSE 'validation' END AS split
    FROM (SELECT *, 9 * count(*) OVER (PARTITION BY zone_id) // 10 AS cut FROM ({TEMPERATURE_MODEL_INPUT}))"""

TEMPERATURE_TABLE_PROFILE = profile_sql(
    _ROWS,
    {"zone_id": "bigint", "dt": "date"} | dict.fromkeys(TEMPERATURE_MEASURES, "double"),
)

TEMPERATURE_SUMMARY = f"""
    SELECT measure, n, n_rows - n AS n_missing, mean, std, min_value, q1, median, q3, max_value,
        whisker_low, whisker_high, n_outliers
    FROM {describe_sql(unpivot_sql(_MONTHS, "zone_id", TEMPERATURE_MEASURES), "measure")}"""

TEMPERATURE_SEASONALITY_REPORT = f"""
    WITH years AS (
        SELECT zone_id, year(dt)::INT AS year, avg(land_average_temperature) AS level,
            max(land_average_temperature) - min(land_average_temperature) AS swing
        FROM {_MONTHS} GROUP BY ALL HAVING count(land_average_temperature) = 12)
    SELECT zone_id, count(year) AS n_years, min(year) AS first_year, max(year) AS last_year, avg(swing) AS mean_swing,
        if(count(year) > 1, 10 * regr_slope(level, year), NULL) AS level_per_decade,
        if(count(year) > 1, 10 * regr_slope(swing, year), NULL) AS swing_per_decade
    FROM (SELECT DISTINCT zone_id FROM temperatures) LEFT JOIN years USING (zone_id) GROUP BY zone_id"""
