"""Test operators against hand-computed results and against pandas on generated data with a skewed key."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from lagline.functions.numbers import SIGNED_RANGE
from lagline.functions.times import TimeGranularity
from lagline.operators import (
    cleaning,
    joins,
    ordering,
    profiling,
    quantiles,
    resample,
    scaling,
    splits,
    windows,
)
from lagline.operators.ordering import (
    PRECEDING_ROWS,
    CUMULATIVE_ROWS,
    SeriesSpec,
    WindowAggregate,
)
from lagline.session import create_small_df
from tests.support import assert_same_rows, to_pandas

SERIES_BY_STRATEGY = {
    "ranges": SeriesSpec(("key",), ("t",)),
    "chunks": SeriesSpec(("key",), ("t",), chunk="floor(t / 16)"),
    "bounded": SeriesSpec(("key",), ("t",), bounded=True),
}
parametrize_strategies = pytest.mark.parametrize(
    "series", SERIES_BY_STRATEGY.values(), ids=SERIES_BY_STRATEGY
)
fast_hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", autouse=True)
def keep_small_partitions_apart(spark):
    """Disable AQE partition coalescing so that small inputs still cross range partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(0)
    keys = ["hot"] * 6 + ["a", "b", "", None]
    rows = [
        (
            keys[rng.integers(10)],
            int(t) - 100,
            None if t % 7 == 0 else float(rng.integers(30) ** 2),
        )
        for t in rng.permutation(300)
    ]
    return create_small_df(
        spark, [*rows, ("void", 1000, None)], "key string, t int, v double"
    ).repartition(3)


def split_by_key(df):
    return [
        group
        for _, group in to_pandas(df).sort_values("t").groupby("key", dropna=False)
    ]


def plain(value):
    return None if pd.isna(value) else value


def make_positioned_df(spark, values):
    rows = [(pos, len(values), value) for pos, value in enumerate(values)]
    return create_small_df(spark, rows, "pos bigint, length bigint, v double")


@parametrize_strategies
def test_positions_and_window_aggregates_match_pandas(skewed, series):
    v = col("v")
    aggregates = {
        "a": WindowAggregate("sum", v, CUMULATIVE_ROWS),
        "b": WindowAggregate("min", v, PRECEDING_ROWS),
        "c": WindowAggregate("max", v),
    }
    result = ordering.with_window_aggregates(
        ordering.with_positions(skewed, series), series, **aggregates
    ).drop("v")
    expected = []
    for group in split_by_key(skewed):
        for pos, row in enumerate(group.itertuples()):
            aggregate_values = (
                group.v[: pos + 1].sum(min_count=1),
                group.v[:pos].min(),
                group.v.max(),
            )
            expected.append(
                (row.key, row.t, pos, len(group), *map(plain, aggregate_values))
            )
    assert_same_rows(result, expected)


def test_unkeyed_series_has_contiguous_positions(skewed):
    result = ordering.with_positions(skewed, SeriesSpec((), ("t",))).select(
        "t", "pos", "length"
    )
    assert_same_rows(
        result, [(t, pos, 301) for pos, t in enumerate(sorted(to_pandas(skewed).t))]
    )


def test_ties_share_a_rank(skewed):
    non_null_df = skewed.where("v IS NOT NULL")
    expected = [
        pair
        for group in split_by_key(non_null_df)
        for pair in zip(group.t, group.v.rank(method="min").astype(int))
    ]
    assert_same_rows(
        ordering.with_rank(non_null_df, ["key"], col("v"), "place").select(
            "t", "place"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("operator", "arguments", "kept"),
    [
        (ordering.head_rows, [3], slice(3)),
        (ordering.tail_rows, [40], slice(-40, None)),
        (ordering.tail_rows, [5000], slice(None)),
        (ordering.slice_rows, [19, -1], slice(19, -1)),
    ],
)
def test_head_tail_and_slice_select_rows_by_position(skewed, operator, arguments, kept):
    per_key_df = operator(skewed, SERIES_BY_STRATEGY["chunks"], *arguments)
    assert sorted(to_pandas(per_key_df).t) == sorted(
        t for group in split_by_key(skewed) for t in group.t[kept]
    )
    assert (
        sorted(to_pandas(operator(skewed, SeriesSpec((), ("t",)), *arguments)).t)
        == sorted(to_pandas(skewed).t)[kept]
    )


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 100, 0])
def test_join_group_stats_is_independent_of_broadcast_threshold(
    skewed, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "HEAVY_GROUPS", 2)
    stats_df = (
        skewed.where("NOT key <=> 'a'").groupBy("key").agg(F.max("t").alias("last"))
    )
    expected = [
        (t, group.t.max())
        for group in split_by_key(skewed)
        if group.key.iloc[0] != "a"
        for t in group.t
    ]
    assert_same_rows(
        joins.join_group_stats(skewed, stats_df, ["key"]).select("t", "last"), expected
    )


def test_size_estimate_accounts_for_long_strings_and_arrays(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('é', 1000) AS text", "sequence(1L, 1000L) AS numbers"
    )
    assert (
        joins.materialize_with_size(wide_df.select("text"))[1] > 20_000
        and joins.materialize_with_size(wide_df.select("numbers"))[1] > 80_000
    )


@pytest.mark.parametrize(
    "series", [SERIES_BY_STRATEGY["ranges"], SERIES_BY_STRATEGY["bounded"]]
)
def test_summary_statistics_match_pandas(skewed, series):
    expected = []
    for group in split_by_key(skewed):
        v = group.v.dropna()
        q1, median, q3 = v.quantile([0.25, 0.5, 0.75])
        inliers = v[v.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        stats = (
            v.mean(),
            v.std(),
            v.min(),
            q1,
            median,
            q3,
            v.max(),
            inliers.min(),
            inliers.max(),
        )
        expected.append(
            (
                group.key.iloc[0],
                len(v),
                len(group) - len(v),
                len(v) - len(inliers),
                *map(plain, stats),
            )
        )
    columns = (
        "key",
        "n",
        "n_missing",
        "n_outliers",
        *quantiles.SUMMARY_COLUMNS,
        "whisker_low",
        "whisker_high",
    )
    assert_same_rows(
        quantiles.describe_columns(skewed, series, ["v"]).select(*columns), expected
    )


@fast_hypothesis_settings
@given(
    st.lists(st.integers(-50, 50).map(lambda n: n / 4), min_size=1, max_size=60),
    st.floats(0, 1),
)
def test_quantiles_match_numpy(spark, values, probability):
    counts_df = quantiles.value_counts_by_measure(
        make_positioned_df(spark, values), [], ["v"]
    )
    assert quantiles.compute_quantiles(
        counts_df, ["measure"], {"q": probability}
    ).first().q == pytest.approx(np.quantile(values, probability))


def test_iqr_filter_bounds_are_inclusive(spark):
    filtered_df = quantiles.iqr_filter(
        make_positioned_df(spark, [-1.0, 2.0, 3.0, 4.0, 100.0, None]), [], "v"
    )
    assert_same_rows(
        filtered_df.drop("pos", "length"),
        [(v, -1.0, 7.0) for v in (-1.0, 2.0, 3.0, 4.0)],
    )


def test_last_histogram_bin_includes_upper_bound(spark):
    df = make_positioned_df(spark, [float(n) for n in range(11)])
    histogram = to_pandas(
        profiling.compute_histogram(df, SeriesSpec((), ("pos",)), "v")
    ).sort_values("bin_no")
    assert list(histogram.n) == [1] * 9 + [2] and list(histogram.bin_low) == list(
        range(10)
    )


def test_resampling_fills_missing_buckets(spark):
    events = [(0, 10, 2.0), (0, 10, 2.0), (0, 50, 4.0), (2, 5, 9.0)]
    events_df = create_small_df(
        spark,
        [(datetime(2020, 1, 1, h, m), v) for h, m, v in events],
        "ts timestamp_ntz, v double",
    )
    args = cleaning.deduplicate_with_counts(events_df), [], "ts", TimeGranularity.HOUR
    expected = [
        (datetime(2020, 1, 1, hour), *values)
        for hour, values in enumerate([(2, 3.0), (0, 0.0), (1, 9.0)])
    ]
    assert_same_rows(resample.resample_series(*args, ["v"]), expected)
    assert sorted(
        to_pandas(resample.resample_series(*args, ["v"], fill={"v": -1})).v
    ) == [-1, 3, 9]

    calendar_df = resample.build_calendar(
        resample.get_time_bounds(*args), TimeGranularity.HOUR, "bucket"
    )
    assert_same_rows(
        resample.join_to_calendar(
            calendar_df, resample.aggregate_by_bucket(*args, ["v"])
        ),
        expected,
    )


def test_explode_spans_distributes_long_spans_across_partitions(spark):
    spans_df = create_small_df(
        spark, [(-5, 99_994), (3, 2), (None, None)], "first int, last int"
    )
    exploded = to_pandas(
        resample.explode_spans(spans_df, "n").withColumn("task", spark_partition_id())
    )
    assert (
        sorted(exploded.n) == list(range(-5, 99_995))
        and exploded.task.value_counts().max() < 33_000
    )


def test_fitted_scalers_transform_and_inverse_transform_new_rows(spark):
    schema = "key string, v double"
    train_df = create_small_df(
        spark, [(None, 10.0), (None, 20.0), ("flat", 4.0)], schema
    )
    scalers_df = scaling.minmax_fit(train_df, ["key"], ["v"], SIGNED_RANGE)
    new_rows = [(None, 25.0), ("flat", 4.0), ("flat", 6.0)]
    scaled_df = scaling.minmax_apply(
        create_small_df(spark, [*new_rows, ("unknown", 1.0)], schema),
        scalers_df,
        ["key"],
        "v",
    )
    assert_same_rows(scaled_df, [(None, 2.0), ("flat", -1.0), ("flat", 3.0)])
    with_bounds_df = scaling.join_scaler_bounds(scaled_df, scalers_df, ["key"], ["v"])
    assert_same_rows(
        with_bounds_df.select(
            "key", scaling.inverse_scale(col("v"), "v", SIGNED_RANGE)
        ),
        new_rows,
    )


@fast_hypothesis_settings
@given(
    n=st.integers(20, 40),
    lookback=st.integers(1, 12),
    size=st.integers(1, 9),
    start=st.integers(0, 15),
)
def test_segments_contain_every_window_exactly_once(spark, n, lookback, size, start):
    values = [None if pos == 11 else float(pos) for pos in range(n)]
    segment_rows = windows.segments(
        make_positioned_df(spark, values),
        [],
        col("v"),
        lookback,
        start=start,
        size=size,
    ).collect()
    actual = [
        (sample.pos, row.x[i : i + lookback])
        for row in segment_rows
        for i, sample in enumerate(row.samples)
    ]
    assert_same_rows(
        actual,
        [(pos, values[pos - lookback : pos]) for pos in range(max(start, lookback), n)],
    )
    assert all(
        len(row.x) == lookback + len(row.samples) - 1 and len(row.samples) <= size
        for row in segment_rows
    )


def test_sliding_windows_reject_non_contiguous_positions(spark):
    df = make_positioned_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    windows_df = windows.build_sliding_windows(df, [], col("v"), 2, labels=["v"])
    assert_same_rows(
        windows_df, [(2, 3.0, [1.0, 2.0]), (3, 4.0, [2.0, 3.0]), (4, 5.0, [3.0, 4.0])]
    )
    with pytest.raises(PySparkException, match="gap-free"):
        windows.build_sliding_windows(df.where("pos != 2"), [], col("v"), 2).collect()


def test_validation_split_leaves_one_row_gap_after_training(spark):
    assignments = to_pandas(
        spark.range(100).select(
            splits.validation_split(col("id"), lit(100)).alias("role")
        )
    )
    assert list(assignments.role) == ["train"] * 90 + [None] + ["validation"] * 9


@pytest.mark.parametrize("k", [0, 1, 2, 5000, 5001, 5003, 5004])
def test_bottom_k_handles_clustered_keys(spark, k):
    keys = [-(2**63), *range(10**15, 10**15 + 5000), 2**62, 2**63 - 1]
    df = create_small_df(spark, [(key,) for key in keys], "key bigint")
    assert (
        sorted(to_pandas(df.where(splits.bottom_k_condition(df, col("key"), k))).key)
        == keys[:k]
    )
