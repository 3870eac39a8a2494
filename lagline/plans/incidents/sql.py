"""DuckDB reference queries that define the expected output of the incident jobs."""

from lagline.plans.sql import (
    DECIMAL_PATTERN,
    QUARTILE_AGGREGATES,
    TIMESTAMP_PATTERN,
    WELL_FORMED_INCIDENT_LINES,
    WITHIN_FENCES,
    describe_sql,
    format_each,
    profile_sql,
    split_lines_sql,
    unpivot_sql,
    nan_to_null_sql,
)
from lagline.schemas import INCIDENT_MEASURES, INCIDENT_TEXT_COLUMNS

_CSV_COLUMNS = ("incident_date", *INCIDENT_TEXT_COLUMNS, *INCIDENT_MEASURES)
_COLUMN_TYPES = (
    {
        "incident_id": "bigint",
        "city_name": "string",
        "incident_date": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    }
    | dict.fromkeys(INCIDENT_TEXT_COLUMNS, "string")
    | dict.fromkeys(INCIDENT_MEASURES, "double")
)
_ROWS = f"(SELECT * REPLACE ({nan_to_null_sql(INCIDENT_MEASURES)}) FROM incidents)"
_DISTINCT_REPORTS = f"(SELECT DISTINCT * FROM {_ROWS})"
_MEAN_AGGREGATES = format_each("coalesce(avg({}), 0) AS {}", INCIDENT_MEASURES)
_ROAD_CODE_EXPR = "nullif(regexp_extract(to_road, 'N[0-9]+'), '')"

INCIDENT_CSV_LOAD = f"""
    SELECT l.file_id, l.line_no, l.city_name,
        CASE WHEN ok.file_id IS NOT NULL THEN 'ok'
             WHEN s.f IS NULL THEN 'bad_fields'
             WHEN regexp_full_match(f[1], '{TIMESTAMP_PATTERN}') AND year(try_cast(f[1] AS TIMESTAMP)) > 0
                THEN 'bad_number'
             ELSE 'bad_time' END AS status,
        {", ".join(_CSV_COLUMNS)}
    FROM incident_lines l
    LEFT JOIN {split_lines_sql("incident_lines", 10)} s USING (file_id, line_no)
    LEFT JOIN {WELL_FORMED_INCIDENT_LINES} ok USING (file_id, line_no)
    WHERE l.line_no > 1"""

INFER_CSV_TYPES = f"""
    SELECT file_id, column_name,
        CASE WHEN count(*) FILTER (regexp_full_match(v, '-?[0-9]{{1,18}}')) = count(*) THEN 'bigint'
             WHEN count(*) FILTER (regexp_full_match(v, '{DECIMAL_PATTERN}')) = count(v) THEN 'double'
             ELSE 'string' END AS inferred_type,
        count(v) AS n_values, count(*) - count(v) AS n_empty
    FROM (SELECT file_id, unnest({list(_CSV_COLUMNS)}) AS column_name, unnest(f) AS v
          FROM {split_lines_sql("incident_lines", 10)})
    GROUP BY file_id, column_name"""

INCIDENT_ETL = f"""
    WITH reports AS (SELECT DISTINCT * EXCLUDE (file_id, line_no) FROM {WELL_FORMED_INCIDENT_LINES}),
    calendar AS (
        SELECT unnest(generate_series(
            min(incident_date)::DATE + INTERVAL 19 HOUR, TIMESTAMP '2019-12-31 23:00:00', INTERVAL 1 HOUR
        )) AS hour_start FROM reports),
    grid AS (FROM (SELECT DISTINCT city_name FROM reports), calendar)
    SELECT g.city_name, hour_start, count(incident_date) AS n_incidents, {_MEAN_AGGREGATES},
        if(hour_start >= TIMESTAMP '2019-12-29 22:00:00', 'test', 'train') AS split
    FROM grid g LEFT JOIN reports r ON g.city_name = r.city_name AND hour_start = date_trunc('hour', incident_date)
    GROUP BY g.city_name, hour_start"""

DEDUPE_INCIDENTS = f"SELECT *, count(*) AS n_copies FROM {_ROWS} GROUP BY ALL"

INCIDENT_QUALITY_REPORT = profile_sql(_ROWS, _COLUMN_TYPES)

INCIDENT_PREVIEW = " UNION ALL ".join(
    f"""SELECT *, '{edge}' AS edge FROM {_DISTINCT_REPORTS}
    QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY incident_date {direction}, incident_id {direction}) <= 5"""
    for edge, direction in (("head", "ASC"), ("tail", "DESC"))
)

RECOVER_AFFECTED_ROADS = f"""
    SELECT incident_id, incident_date, to_road, coalesce(r.affected_roads, {_ROAD_CODE_EXPR}) AS affected_roads,
        CASE WHEN r.affected_roads IS NOT NULL THEN 'given'
             WHEN {_ROAD_CODE_EXPR} IS NOT NULL THEN 'recovered' ELSE 'missing' END AS road_source
    FROM {_DISTINCT_REPORTS} r"""

MISSING_ROADS_BY_CATEGORY = f"""
    WITH taken AS (FROM {_DISTINCT_REPORTS} WHERE affected_roads IS NULL AND incident_category_desc IS NOT NULL)
    """ + format_each(
    """SELECT incident_category_desc, '{}' AS column_name, count(*) AS n_reports, count({}) AS n_non_null
    FROM taken GROUP BY incident_category_desc""",
    [name for name in _COLUMN_TYPES if name != "incident_category_desc"],
    " UNION ALL ",
)

CITY_TIME_COVERAGE = f"""
    SELECT city_name, count(*) AS n_reports,
        min(incident_date)::DATE AS first_day, max(incident_date)::DATE AS last_day,
        count(DISTINCT date_trunc('hour', incident_date)) AS n_active_hours,
        24 * (last_day - first_day + 1) - n_active_hours AS n_empty_hours
    FROM {_DISTINCT_REPORTS} GROUP BY city_name"""

MAGNITUDE_SHARES = f"""
    WITH listed(magnitude, list_pos) AS (
        VALUES ('Moderate', 0), ('Major', 1), ('Minor', 2), ('Undefined', 3), ('Unknown Delay', 4)),
    counts AS (
        SELECT city_name, magnitude, list_pos, count(*) FILTER (magnitude_of_delay_desc = magnitude) AS n_reports
        FROM {_DISTINCT_REPORTS}, listed GROUP BY ALL),
    totals AS (SELECT *, nullif(sum(n_reports) OVER (PARTITION BY city_name), 0) AS total FROM counts),
    divided AS (SELECT *, 10000 * n_reports // total AS whole, 10000 * n_reports % total AS rest FROM totals)
    SELECT city_name, magnitude, list_pos, n_reports,
        (whole + (2 * rest > total OR 2 * rest = total AND whole % 2 = 1)::INT) / 100 AS share_percent
    FROM divided"""

CITY_QUARTILES = f"""
    SELECT city_name, measure, count(v) AS n, {QUARTILE_AGGREGATES}
    FROM {unpivot_sql(_DISTINCT_REPORTS, "city_name", INCIDENT_MEASURES)} GROUP BY ALL"""

LENGTH_OUTLIER_FILTER = f"""
    SELECT incident_id, incident_date, city_name, length_in_meters,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM (SELECT *, quantile_cont(length_in_meters, 0.25) OVER w AS q1,
            quantile_cont(length_in_meters, 0.75) OVER w AS q3
          FROM {_DISTINCT_REPORTS} WINDOW w AS (PARTITION BY city_name))
    WHERE length_in_meters {WITHIN_FENCES}"""


def _inliers_sql(column: str) -> str:
    return f"""(
        FROM {_DISTINCT_REPORTS}, (SELECT {QUARTILE_AGGREGATES} FROM (SELECT {column} AS v FROM {_DISTINCT_REPORTS}))
        WHERE {column} {WITHIN_FENCES})"""


_COMPARISON_VALUES = " UNION ALL ".join(
    f"""SELECT '{filter_column}' AS filtered_on, '{measure}' AS measure, magnitude_of_delay_desc AS magnitude,
        {measure} AS v
    FROM {_inliers_sql(filter_column)} WHERE v IS NOT NULL AND magnitude IS NOT NULL"""
    for filter_column, measure in (
        ("length_in_meters", "length_in_meters"),
        ("length_in_meters", "delay_in_seconds"),
        ("delay_in_seconds", "delay_in_seconds"),
    )
)
BOX_STATS_BY_MAGNITUDE = f"""
    SELECT filtered_on, measure, magnitude, n, q1, median, q3, whisker_low, whisker_high, n_outliers
    FROM {describe_sql(f"({_COMPARISON_VALUES})", "filtered_on, measure, magnitude")}"""

_VALUES_BY_SCOPE = " UNION ALL ".join(
    f"SELECT '{name}' AS measure, '{scope}' AS scope, v FROM (SELECT {name} AS v FROM {relation} UNION ALL SELECT NULL)"
    for name, scope, relation in (
        *((name, "all", _DISTINCT_REPORTS) for name in INCIDENT_MEASURES),
        *((name, "inliers", _inliers_sql(name)) for name in INCIDENT_MEASURES[:2]),
    )
)
INCIDENT_EXPLORATION_REPORT = f"SELECT * EXCLUDE (n_rows) FROM {describe_sql(f'({_VALUES_BY_SCOPE})', 'measure, scope')}"

REGULAR_HOURLY_SERIES = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(date_trunc('hour', min(incident_date)), max(incident_date), INTERVAL 1 HOUR))
            AS hour_start
        FROM incidents),
    grid AS (FROM (SELECT DISTINCT city_name FROM incidents), calendar)
    SELECT g.city_name, hour_start, count(incident_id) AS n_incidents, {_MEAN_AGGREGATES}
    FROM grid g LEFT JOIN {_DISTINCT_REPORTS} r
        ON g.city_name IS NOT DISTINCT FROM r.city_name AND hour_start = date_trunc('hour', incident_date)
    GROUP BY g.city_name, hour_start"""

EVENT_HOURLY_SERIES = """
    WITH calendar AS (
        SELECT unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS hour_start
        FROM events)
    SELECT hour_start, row_number() OVER (ORDER BY hour_start) - 1 AS pos, count(ts) AS n_events,
        coalesce(avg(value) FILTER (isfinite(value)), 0) AS mean_value
    FROM calendar LEFT JOIN events ON hour_start = date_trunc('hour', ts)
    GROUP BY hour_start"""

ROAD_DAILY_SERIES = f"""
    WITH reports AS (
        SELECT *, coalesce(affected_roads, {_ROAD_CODE_EXPR}) AS road, incident_date::DATE AS day
        FROM {_DISTINCT_REPORTS} WHERE road != ''),
    grid AS (
        SELECT city_name, road, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_day
        FROM reports GROUP BY city_name, road)
    SELECT g.city_name, g.road, report_day, count(incident_id) AS n_incidents,
        {format_each("coalesce(avg({}), 0) AS {}", INCIDENT_MEASURES[:2])}
    FROM grid g LEFT JOIN reports r
        ON g.city_name IS NOT DISTINCT FROM r.city_name AND g.road = r.road AND report_day = day
    GROUP BY g.city_name, g.road, report_day"""

INCIDENT_POSITIONS = f"""
    SELECT incident_id, incident_date, city_name,
        row_number() OVER (ORDER BY incident_date, incident_id) - 1 AS pos,
        row_number() OVER (PARTITION BY city_name ORDER BY incident_date, incident_id) - 1 AS city_pos,
        count(*) OVER (PARTITION BY city_name) AS city_length
    FROM {_DISTINCT_REPORTS}"""

LONG_SERIES_WINDOWS = f"""
    SELECT row_number() OVER w - 1 AS pos, incident_id, incident_date,
        list(delay_in_seconds) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS x, delay_in_seconds AS y
    FROM {_DISTINCT_REPORTS} WHERE delay_in_seconds IS NOT NULL
    WINDOW w AS (ORDER BY incident_date, incident_id) QUALIFY pos >= 12"""

HOURLY_SERIES_UPSERT = f"""
    SELECT city_name, date_trunc('hour', incident_date) AS hour_start, count(*) AS n_incidents, {_MEAN_AGGREGATES},
        date_trunc('week', min(received_at))::DATE AS first_load,
        date_trunc('week', max(received_at))::DATE AS last_load
    FROM {_DISTINCT_REPORTS} GROUP BY city_name, hour_start"""
