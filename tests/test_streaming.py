"""Test that streaming jobs and incremental loads match batch results regardless of input order or restarts."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lagline.plans.incidents.loads import hourly_series_upsert
from lagline.plans.incidents.sql import HOURLY_SERIES_UPSERT
from lagline.plans.temperatures.files import temperature_revision_merge
from lagline.plans.temperatures.sql import TEMPERATURE_REVISION_MERGE
from lagline.sources import versioned
from lagline.streaming import hourly, incidents, runs, sql
from tests import awkward, plain
from tests.support import assert_matches_sql, assert_same_rows, run_sql, write_tables

EXPECTED_SQL_BY_JOB = {
    incidents.stream_csv_ingest: sql.STREAM_CSV_INGEST,
    incidents.stream_hourly_rollup: sql.STREAM_HOURLY_ROLLUP,
    hourly.stream_lag_windows: sql.STREAM_LAG_WINDOWS,
    runs.stream_forecast_upsert: sql.STREAM_FORECAST_UPSERT,
    runs.stream_forecast_errors: sql.STREAM_FORECAST_ERRORS,
    runs.stream_training_monitor: sql.STREAM_TRAINING_MONITOR,
}
parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", [*EXPECTED_SQL_BY_JOB, hourly.stream_next_hour_forecast]
)


class Stopped(Exception):
    pass


def assert_result_up_to_date(job, result, data_dir):
    if job in EXPECTED_SQL_BY_JOB:
        return assert_matches_sql(result, data_dir, EXPECTED_SQL_BY_JOB[job])
    expected = []
    for model in plain.read_stored_models(data_dir, family="lstm_model")[-1:]:
        for series_id, group in (
            plain.table(data_dir, "hourly_counts")
            .sort_values("hour_start")
            .groupby("series_id")
        ):
            if len(group) >= model["obs"]:
                min_value = group.n_incidents.min()
                value_range = np.ptp(group.n_incidents) or 1
                window = (
                    group[["n_incidents"]][-model["obs"] :] - min_value
                ) / value_range
                predicted = (
                    plain.outputs("lstm_model", model["layers"], [window]).item()
                    * value_range
                    + min_value
                )
                expected.append(
                    (
                        series_id,
                        len(group),
                        group.hour_start.max() + awkward.HOUR,
                        predicted,
                    )
                )
    return assert_same_rows(result, expected)


def inject_failure_at_commit(monkeypatch, commit_number: int, published: bool):
    """Raise ``Stopped`` at the given table commit (1-based), after publishing it if ``published``, otherwise before."""
    original_publish = versioned.publish_text
    calls = []

    def failing_publish(*args):
        calls.append(args)
        if published or len(calls) != commit_number:
            original_publish(*args)
        if len(calls) == commit_number:
            raise Stopped

    monkeypatch.setattr(versioned, "publish_text", failing_publish)


@parametrize_streaming_jobs
@pytest.mark.parametrize("tables", ["given_dir", "empty_dir"])
def test_stream_over_full_table_matches_batch_result(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_result_up_to_date(job, job(spark, data_dir), data_dir)


@parametrize_streaming_jobs
def test_stream_handles_out_of_order_input_failures_and_replays(
    spark, tmp_path, monkeypatch, job
):
    tables = awkward.tables()
    output_dir = tmp_path / "output"
    data_dir = write_tables(tmp_path / "input", saved_models=tables.pop("saved_models"))

    def write_input_batch(batch_index):
        write_tables(
            data_dir, **{name: rows[batch_index::3] for name, rows in tables.items()}
        )

    write_input_batch(0)
    assert_result_up_to_date(job, job(spark, data_dir, str(output_dir)), data_dir)

    monkeypatch.setattr("lagline.sources.tables.BYTES_PER_BATCH", 1)
    write_input_batch(1)
    write_input_batch(2)
    if job is hourly.stream_lag_windows:
        # This job uses Spark's file sink, so delete a batch's checkpoint commit file to force a replay.
        job(spark, data_dir, str(output_dir))
        for commit_file in (output_dir / "progress" / "commits").glob("*2*"):
            commit_file.unlink()
    else:
        for published in (False, True):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                inject_failure_at_commit(patch, 1, published)
                job(spark, data_dir, str(output_dir))
    assert_result_up_to_date(job, job(spark, data_dir, str(output_dir)), data_dir)
    assert (
        max(
            len(list(commits_dir.glob("[0-9]")))
            for commits_dir in output_dir.glob("**/progress/commits")
        )
        == 3
    )


@pytest.mark.parametrize(
    "job", [incidents.stream_hourly_rollup, runs.stream_forecast_upsert]
)
def test_micro_batch_writes_only_its_own_rows_regardless_of_partition_size(
    spark, tmp_path, monkeypatch, job
):
    hour = awkward.LAST_HOUR
    incident_template = awkward.tables()["incidents"][0]
    for start_id in range(0, 200, 10):
        ids = range(start_id, start_id + 10)
        forecast_rows = [(n, 1, hour, 1, 1.0, hour) for n in ids]
        incident_rows = [(n, f"city {n}", *incident_template[2:]) for n in ids]
        data_dir = write_tables(
            tmp_path / "input", forecast_log=forecast_rows, incidents=incident_rows
        )
    monkeypatch.setattr("lagline.sources.tables.BYTES_PER_BATCH", 1)
    assert_result_up_to_date(job, job(spark, data_dir, f"{tmp_path}/output"), data_dir)
    written_row_counts = [
        pq.read_table(path).num_rows for path in tmp_path.glob("output/*/data/*")
    ]
    assert (
        sorted(written_row_counts) == [10] * 20 + [10 * versioned.COMPACTION_FAN_IN] * 2
    )


def test_newer_model_refreshes_forecasts_for_series_without_new_rows(spark, tmp_path):
    tables = awkward.tables()
    output_dir = str(tmp_path / "output")
    job = hourly.stream_next_hour_forecast
    older_model, newer_model, *_ = sorted(
        tables["saved_models"], key=lambda model: model[0]
    )
    data_dir = write_tables(
        tmp_path, hourly_counts=tables["hourly_counts"], saved_models=[older_model]
    )
    initial_rows = sorted(job(spark, data_dir, output_dir).collect())
    refreshed_df = job(
        spark, write_tables(tmp_path, saved_models=[newer_model]), output_dir
    )
    assert_result_up_to_date(job, refreshed_df, data_dir)
    assert sorted(refreshed_df.collect()) != initial_rows


def test_forecast_updated_to_null_is_removed_from_error_metrics(spark, tmp_path):
    hour = awkward.LAST_HOUR
    output_dir = str(tmp_path / "output")
    data_dir = write_tables(
        tmp_path,
        forecast_log=[(1, 2, hour, 1, 5.0, hour)],
        hourly_counts=[(2, hour, *[3.0] * 5)],
    )
    assert_same_rows(
        runs.stream_forecast_errors(spark, data_dir, output_dir),
        [(1, hour.date(), 1, 2.0, 2.0)],
    )
    write_tables(tmp_path, forecast_log=[(1, 2, hour, 1, None, hour + awkward.HOUR)])
    assert runs.stream_forecast_errors(spark, data_dir, output_dir).collect() == []


def test_weekly_upsert_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    versions_dir = tmp_path / "hourly_incidents" / "versions"
    first_week_df = hourly_series_upsert(
        spark, awkward_dir, output_dir, until="2019-04-07"
    )
    assert {row.last_load for row in first_week_df.collect()} == {date(2019, 3, 25)}

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_at_commit(patch, 2, published=False)
        hourly_series_upsert(spark, awkward_dir, output_dir)
    assert len(list(versions_dir.glob("[0-9]*"))) == 2

    for _ in range(2):
        assert_matches_sql(
            hourly_series_upsert(spark, awkward_dir, output_dir),
            awkward_dir,
            HOURLY_SERIES_UPSERT,
        )
    weeks = run_sql(
        awkward_dir, "SELECT DISTINCT date_trunc('week', received_at) FROM incidents"
    )
    assert len(list(versions_dir.glob("[0-9]*"))) == len(weeks)


def test_weekly_upsert_handles_partial_weeks_without_data_loss(spark, tmp_path):
    incident_rows = awkward.tables()["incidents"]
    output_dir = str(tmp_path / "output")
    rows_before_cutoff = [
        row for row in incident_rows if row[3] < datetime(2019, 4, 3, 12)
    ]
    for batch in (rows_before_cutoff, incident_rows[::2], incident_rows[1::2]):
        data_dir = write_tables(tmp_path, incidents=batch)
        assert_matches_sql(
            hourly_series_upsert(spark, data_dir, output_dir),
            data_dir,
            HOURLY_SERIES_UPSERT,
        )


def test_revision_merge_includes_months_added_after_previous_run(spark, tmp_path):
    tables = awkward.tables()
    output_dir = str(tmp_path / "output")
    data_dir = write_tables(tmp_path, temperature_lines=tables["temperature_lines"])
    for batch_index in (0, 1):
        write_tables(data_dir, temperatures=tables["temperatures"][batch_index::2])
        assert_matches_sql(
            temperature_revision_merge(spark, data_dir, output_dir),
            data_dir,
            TEMPERATURE_REVISION_MERGE,
        )


def test_revision_merge_is_order_independent_and_idempotent(spark, tmp_path):
    tables = awkward.tables()
    output_dir = str(tmp_path / "output")
    for batch_name, file_ids in (
        ("newest", (1, 3)),
        ("older", (0, 2)),
        ("again", (0, 1, 2, 3)),
    ):
        lines = [line for line in tables["temperature_lines"] if line[0] in file_ids]
        data_dir = write_tables(
            tmp_path / batch_name,
            temperatures=tables["temperatures"],
            temperature_lines=lines,
        )
        merged_df = temperature_revision_merge(spark, data_dir, output_dir)
        if batch_name == "older":
            incremental_df = merged_df
    assert_matches_sql(incremental_df, data_dir, TEMPERATURE_REVISION_MERGE)
    assert_matches_sql(merged_df, data_dir, TEMPERATURE_REVISION_MERGE)
