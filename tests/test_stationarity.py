import numpy as np
import pandas as pd
import pytest

from lagline.operators import stationarity
from lagline.operators.ordering import SeriesSpec, with_positions
from lagline.plans.hourly.stationarity import stationarity_report
from lagline.plans.incidents.series import long_series_adf
from lagline.plans.temperatures.reports import temperature_stationarity
from tests import plain
from tests.support import assert_same_rows, to_pandas

ADF_RESULT_COLUMNS = ["n", "used_lag", "n_obs", "adf_stat"]


def make_positioned_df(spark, series_by_key: dict):
    frames = [
        pd.DataFrame({"key": key, "t": range(len(y)), "y": np.array(y, float)})
        for key, y in series_by_key.items()
    ]
    return with_positions(
        spark.createDataFrame(pd.concat(frames)),
        SeriesSpec(("key",), ("t",), chunk="t div 100"),
    )


@pytest.mark.parametrize("tables", ["given_dir", "awkward_dir", "empty_dir"])
def test_hourly_report_matches_reference_adf(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    counts_by_series = (
        plain.table(data_dir, "hourly_counts")
        .sort_values("hour_start")
        .groupby("series_id")
        .n_incidents
    )
    expected = [
        (series_id, transform, *plain.reference_adf_test(y.to_numpy()[:-50]))
        for series_id, raw in counts_by_series
        for transform, y in (("raw", raw), ("log2", np.log2(raw + 1)))
    ]
    report_df = stationarity_report(spark, data_dir, str(tmp_path))
    assert_same_rows(
        report_df.select("series_id", "transform", *ADF_RESULT_COLUMNS),
        expected,
        tolerance=1e-8,
    )
    assert len(to_pandas(tmp_path / "histograms")) == 20 * len(
        to_pandas(tmp_path / "half_moments")
    )


@pytest.mark.parametrize("tables", ["given_dir", "awkward_dir", "empty_dir"])
def test_long_series_matches_reference_adf(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    key_columns = ["incident_date", "incident_id"]
    delays = (
        plain.table(data_dir, "incidents")
        .drop_duplicates(key_columns)
        .sort_values(key_columns)
        .delay_in_seconds.dropna()
    )
    assert_same_rows(
        long_series_adf(spark, data_dir).select(*ADF_RESULT_COLUMNS),
        [plain.reference_adf_test(delays)],
    )


def test_zone_temperatures_match_reference_adf(spark, awkward_dir):
    zones = plain.complete_months(awkward_dir).items()
    expected = [
        (zone, *plain.reference_adf_test(months.land_average_temperature))
        for zone, months in zones
    ]
    assert_same_rows(
        temperature_stationarity(spark, awkward_dir).select(
            "zone_id", *ADF_RESULT_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("lags", [(None, True), (0, True), (3, True), (3, False)])
def test_adf_is_independent_of_segment_boundaries(spark, monkeypatch, lags):
    monkeypatch.setattr(stationarity, "_SEGMENT_ROWS", 7)
    rng = np.random.default_rng(5)
    series = {n: rng.normal(size=n).cumsum() for n in (19, 20, 21, 100, 101, 333)}
    series |= {1000 + n: rng.poisson(0.04, 60) for n in range(60)}
    series |= {2000: [*series[100], np.nan], 2001: [-np.inf, *series[100]]}
    result = stationarity.adf_test(
        make_positioned_df(spark, series), ["key"], "y", *lags
    )
    expected = [(key, *plain.reference_adf_test(y, *lags)) for key, y in series.items()]
    assert_same_rows(
        result.select("key", *ADF_RESULT_COLUMNS), expected, tolerance=1e-7
    )


def test_adf_distinguishes_white_noise_from_random_walk_at_any_offset(spark):
    noise = np.random.default_rng(0).normal(size=501)
    random_walk = noise.cumsum()
    series = {
        "noise": noise,
        "walk": random_walk,
        "high walk": random_walk + 1e8,
        "growth": 1.02 ** np.arange(501) + noise,
    }
    result = to_pandas(
        stationarity.adf_test(
            make_positioned_df(spark, series), ["key"], "y", max_lag=0
        )
    ).set_index("key")
    assert result.stationary.to_dict() == {
        "noise": True,
        "walk": False,
        "high walk": False,
        "growth": False,
    }
    assert (result.p_value["noise"], result.p_value["growth"]) == (0, 1)
    assert result.adf_stat["high walk"] == pytest.approx(
        result.adf_stat["walk"], rel=1e-6
    )
    critical_values = result.loc["walk", ["crit_1", "crit_5", "crit_10"]].tolist()
    assert critical_values == pytest.approx([-3.44, -2.87, -2.57], abs=0.005)


@pytest.mark.parametrize(
    ("statistic", "p_value"),
    [(-3.43035, 0.01), (-2.86154, 0.05), (-2.56677, 0.1), (-0.44, 0.9)],
)
def test_p_values_match_published_critical_values(statistic, p_value):
    assert stationarity._compute_p_value(statistic) == pytest.approx(p_value, rel=0.01)
