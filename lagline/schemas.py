"""Schemas and row keys of the input tables."""

INCIDENT_MEASURES = ("length_in_meters", "delay_in_seconds", "latitude", "longitude")
INCIDENT_TEXT_COLUMNS = (
    "to_road",
    "affected_roads",
    "cause_of_incident",
    "incident_category_desc",
    "magnitude_of_delay_desc",
)
LAND_MEASURES = (
    "land_average_temperature",
    "land_average_temperature_uncertainty",
    "land_max_temperature",
    "land_max_temperature_uncertainty",
    "land_min_temperature",
    "land_min_temperature_uncertainty",
)
TEMPERATURE_MEASURES = (
    *LAND_MEASURES,
    "land_and_ocean_average_temperature",
    "land_and_ocean_average_temperature_uncertainty",
)
RUN_SETTING_COLUMNS = (
    "obs",
    "middle_layers",
    "neurons",
    "f_activation",
    "amnesia",
    "optm",
    "epochs",
    "batch_size",
)


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_REPORT_VALUES_DDL = f"{_columns_ddl(INCIDENT_TEXT_COLUMNS, 'string')}, {_columns_ddl(INCIDENT_MEASURES, 'double')}"
_RUN_SETTINGS_DDL = (
    "obs int, middle_layers int, neurons int, f_activation string, amnesia double, optm string, "
    "epochs int, batch_size int"
)
LAYERS_TYPE = "array<struct<kind:string, w:array<array<double>>, u:array<array<double>>, b:array<double>>>"

# Schemas of the two CSV export formats, with columns in file order.
INCIDENT_CSV_SCHEMA = f"incident_date timestamp_ntz, {_REPORT_VALUES_DDL}"
TEMPERATURE_CSV_SCHEMA = f"dt date, {_columns_ddl(TEMPERATURE_MEASURES, 'double')}"

TABLE_SCHEMAS = {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "incidents": (
        "incident_id bigint, city_name string, incident_date timestamp_ntz, received_at timestamp_ntz, "
        + _REPORT_VALUES_DDL
    ),
    "incident_lines": "file_id bigint, line_no int, city_name string, raw_line string",
    "hourly_counts": (
        "series_id bigint, hour_start timestamp_ntz, n_incidents double, "
        + _columns_ddl(INCIDENT_MEASURES, "double")
    ),
    "temperatures": f"zone_id bigint, {TEMPERATURE_CSV_SCHEMA}",
    "temperature_lines": "file_id bigint, line_no int, zone_id bigint, published_on date, raw_line string",
    "labeled_grids": "sample_id bigint, pixels array<array<int>>, class_label int",
    "training_runs": f"run_id bigint, family string, {_RUN_SETTINGS_DDL}, started_at timestamp_ntz",
    "training_log": (
        "run_id bigint, fold int, epoch_no int, phase string, batch_no int, n_samples int, "
        "loss double, mae double"
    ),
    "forecast_log": (
        "run_id bigint, series_id bigint, target_hour timestamp_ntz, steps_ahead int, predicted double, "
        "logged_at timestamp_ntz"
    ),
    "zone_models": f"model_id bigint, zone_id bigint, data_min double, data_max double, layers {LAYERS_TYPE}",
    "saved_models": f"model_id bigint, family string, {_RUN_SETTINGS_DDL}, layers {LAYERS_TYPE}",
}

# Deduplication keys. Feeds deliver some rows more than once; rows that match on these columns are duplicates.
ROW_KEYS = {
    "incidents": ("incident_id", "incident_date"),
    "temperatures": ("zone_id", "dt"),
    "training_log": ("run_id", "fold", "epoch_no", "phase", "batch_no"),
}
