"""Tests for jobs with no exact expected output: error bounds of sketches and invariants of random sampling."""

import math

import numpy as np
import pytest

from lagline.plans.classifier.samples import random_split, shuffled_batches
from lagline.plans.incidents.exploration import (
    approx_city_quartiles,
    approx_outlier_fences,
)
from lagline.schemas import INCIDENT_MEASURES
from tests import awkward, plain
from tests.support import assert_same_rows, to_pandas, write_tables


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reports_by_city(data_dir):
    reports_pdf = plain.table(data_dir, "incidents").drop_duplicates(
        ["incident_id", "incident_date"]
    )
    return {
        city_pdf.city_name.iloc[0]: city_pdf
        for _, city_pdf in reports_pdf.groupby("city_name", dropna=False)
    }


def assert_approx_quantile(estimate, values, probability):
    if values.empty:
        assert estimate is None
    else:
        assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    city_reports = reports_by_city(data_dir)
    rows = approx_city_quartiles(spark, data_dir).collect()
    assert len(rows) == len(city_reports) * len(INCIDENT_MEASURES)
    for row in rows:
        values = city_reports[row.city_name][row.measure].dropna()
        assert row.n == len(values)
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_approx_quantile(estimate, values, probability)


def test_outlier_counts_are_exact_for_approx_fences(spark, data_dir):
    city_reports = reports_by_city(data_dir)
    rows = approx_outlier_fences(spark, data_dir).collect()
    assert (
        len(rows) == len(city_reports) and len({(row.q1, row.q3) for row in rows}) <= 1
    )
    all_delays = (
        plain.table(data_dir, "incidents").drop_duplicates().delay_in_seconds.dropna()
    )
    for row in rows:
        assert_approx_quantile(row.q1, all_delays, 0.25)
        assert_approx_quantile(row.q3, all_delays, 0.75)
        delays = city_reports[row.city_name].delay_in_seconds.dropna()
        iqr_margin = 1.5 * (row.q3 - row.q1)
        n_low = (delays < row.q1 - iqr_margin).sum()
        n_high = (delays > row.q3 + iqr_margin).sum()
        assert (row.n_values, row.n_low, row.n_high, row.n_kept) == (
            len(delays),
            n_low,
            n_high,
            len(delays) - n_low - n_high,
        )


def test_random_split_has_exact_sizes_and_no_id_bias(spark, data_dir):
    samples_pdf = to_pandas(random_split(spark, data_dir)).sort_values(
        "sample_id", ignore_index=True
    )
    is_test = samples_pdf.split == "test"
    assert len(samples_pdf) == len(plain.table(data_dir, "labeled_grids"))
    assert is_test.sum() == math.ceil(33 * len(samples_pdf) / 100)
    assert is_test.rolling(2000).mean().dropna().between(0.28, 0.38).all()


def test_every_epoch_reshuffles_all_samples(spark, data_dir):
    batches_pdf = to_pandas(shuffled_batches(spark, data_dir))
    positions = batches_pdf.pivot(index="sample_id", columns="epoch_no", values="pos")
    assert list(positions.index) == sorted(
        plain.table(data_dir, "labeled_grids").dropna().sample_id
    )
    assert (
        len(batches_pdf) == 6 * len(positions)
        and (batches_pdf.batch_no == batches_pdf.pos // 32).all()
    )
    assert all(
        sorted(positions[epoch]) == list(range(len(positions))) for epoch in positions
    )
    if len(positions) >= 2000:
        assert (
            np.abs(positions.reset_index().rank().corr() - np.eye(7)).max(axis=None)
            < 0.05
        )


@pytest.mark.parametrize("job", [random_split, shuffled_batches])
def test_randomness_depends_only_on_seed_and_ids(spark, awkward_dir, tmp_path, job):
    rows = awkward.tables()["labeled_grids"][::-1]
    for part in range(3):
        write_tables(tmp_path, labeled_grids=rows[part::3])
    assert_same_rows(job(spark, str(tmp_path)), job(spark, awkward_dir))
    assert set(job(spark, awkward_dir, seed=7).collect()) != set(
        job(spark, awkward_dir).collect()
    )
