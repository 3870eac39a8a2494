"""Exploratory analysis of incident length, delay and magnitude distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from lagline.operators import quantiles
from lagline.operators.joins import join_group_stats
from lagline.operators.profiling import compute_category_shares
from lagline.plans import job
from lagline.plans.incidents.quality import fill_missing_roads
from lagline.schemas import INCIDENT_MEASURES, ROW_KEYS
from lagline.session import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    create_small_df,
)
from lagline.sources.tables import read_distinct, write_table

# The delay magnitudes that the feed defines, in reporting order.
MAGNITUDES = ("Moderate", "Major", "Minor", "Undefined", "Unknown Delay")

LENGTH = "length_in_meters"
DELAY = "delay_in_seconds"
MAGNITUDE = "magnitude_of_delay_desc"
# Each pair is (column to filter outliers on, column to summarize) for one comparison across magnitudes.
FILTER_MEASURE_PAIRS = ((LENGTH, LENGTH), (LENGTH, DELAY), (DELAY, DELAY))


@job
def magnitude_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's reports by delay magnitude, with percentages of the total across the five magnitudes."""
    return _compute_magnitude_shares(
        read_distinct(spark, data_dir, "incidents", "city_name", MAGNITUDE),
        ["city_name"],
    )


@job
def city_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of each measure per city, regardless of group size."""
    reports_df = read_distinct(
        spark, data_dir, "incidents", "city_name", *INCIDENT_MEASURES
    )
    counts_df = quantiles.value_counts_by_measure(
        reports_df, ["city_name"], INCIDENT_MEASURES
    )
    keys = ["city_name", "measure"]
    return quantiles.compute_quantiles(counts_df, keys).select(
        *keys, "n", *quantiles.QUARTILES
    )


@job
def approx_city_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure per city, using sketches to avoid a sort."""
    reports_df = read_distinct(
        spark, data_dir, "incidents", "city_name", *INCIDENT_MEASURES
    )
    return quantiles.compute_approx_quartiles(
        reports_df, ["city_name"], INCIDENT_MEASURES
    )


@job
def length_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the reports whose length is within their city's IQR fences."""
    reports_df = materialize(
        read_distinct(spark, data_dir, "incidents", "city_name", LENGTH)
    )
    return quantiles.iqr_filter(reports_df, ["city_name"], LENGTH)


@job
def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's delay outliers and inliers using approximate global IQR fences."""
    reports_df = materialize(
        read_distinct(spark, data_dir, "incidents", "city_name", DELAY).select(
            "city_name", DELAY
        )
    )
    # Sketch results depend on merge order, so materialize the estimate before using it.
    quartiles_df = materialize(
        quantiles.compute_approx_quartiles(reports_df, [], [DELAY]).select("q1", "q3")
    )
    delay, (lower_fence, upper_fence) = col(DELAY), quantiles.iqr_fences()
    counts_df = (
        join_group_stats(reports_df, quartiles_df, [])
        .groupBy("city_name", "q1", "q3")
        .agg(
            count(delay).alias("n_values"),
            count_if(delay < lower_fence).alias("n_low"),
            count_if(delay > upper_fence).alias("n_high"),
        )
    )
    return counts_df.selectExpr(
        "city_name",
        "n_values",
        "q1",
        "q3",
        "n_low",
        "n_high",
        "n_values - n_low - n_high AS n_kept",
    )


@job
def box_stats_by_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of length and delay per delay magnitude, after removing global outliers."""
    reports_df = materialize(
        read_distinct(spark, data_dir, "incidents", MAGNITUDE, LENGTH, DELAY)
    )
    counts_df = quantiles.value_counts_by_measure(reports_df, [], [LENGTH, DELAY])
    return _compute_box_stats_by_magnitude(
        reports_df, quantiles.compute_quantiles(counts_df, ["measure"])
    )


@job
def incident_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for the four incident measures, and for length and delay with outliers removed.

    Also writes ``summary`` (rounded to 2 decimals), ``magnitude_shares``, ``magnitude_boxes`` and
    ``recovered_roads``.
    """
    output_path = resolve_output_dir(spark, output_dir, "incident_exploration_report")
    columns = ("to_road", "affected_roads", MAGNITUDE, *INCIDENT_MEASURES)
    reports_df = materialize(read_distinct(spark, data_dir, "incidents", *columns))

    counts_df = quantiles.value_counts_by_measure(reports_df, [], INCIDENT_MEASURES)
    global_quartiles_df = materialize(
        quantiles.compute_quantiles(counts_df, ["measure"])
    )
    recovered_roads_df = fill_missing_roads(reports_df).where(
        "road_source = 'recovered'"
    )
    recovered_roads_df = recovered_roads_df.select(
        *ROW_KEYS["incidents"], "to_road", "affected_roads"
    )
    summary_df, *_ = run_concurrently(
        spark,
        lambda: materialize(_summarize_measures(counts_df, global_quartiles_df)),
        lambda: write_table(
            _compute_box_stats_by_magnitude(reports_df, global_quartiles_df),
            output_path,
            "magnitude_boxes",
        ),
        lambda: write_table(
            _compute_magnitude_shares(reports_df, []), output_path, "magnitude_shares"
        ),
        lambda: write_table(recovered_roads_df, output_path, "recovered_roads"),
    )
    write_table(quantiles.round_summary(summary_df), output_path, "summary")
    return summary_df


def _summarize_measures(
    counts_df: DataFrame, global_quartiles_df: DataFrame
) -> DataFrame:
    """Compute statistics for the ``all`` and ``inliers`` scopes from per-measure value counts and quartiles."""
    # The quartiles have only four rows, one per measure, so broadcast them without a size check.
    with_quartiles_df = counts_df.join(broadcast(global_quartiles_df), "measure")
    inliers_df = with_quartiles_df.where(
        col("measure").isin(LENGTH, DELAY) & quantiles.is_within_fences(col("value"))
    )
    inliers_df = quantiles.with_quartiles(
        inliers_df.select(*counts_df.columns), ["measure"]
    )
    scoped_df = with_quartiles_df.withColumn("scope", lit("all")).unionByName(
        inliers_df.withColumn("scope", lit("inliers"))
    )

    keys = ["measure", "scope"]
    expected_groups = [(measure, "all") for measure in INCIDENT_MEASURES] + [
        (LENGTH, "inliers"),
        (DELAY, "inliers"),
    ]
    return (
        create_small_df(
            counts_df.sparkSession, expected_groups, "measure string, scope string"
        )
        .join(quantiles.describe_value_counts(scoped_df, keys), keys, "left")
        .select(
            *keys,
            "n",
            "mean",
            "std",
            "min_value",
            "max_value",
            *quantiles.BOX_COLUMNS[1:],
        )
        .fillna(0, ["n", "n_outliers"])
    )


def _compute_magnitude_shares(reports_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    shares_df = compute_category_shares(reports_df, keys, MAGNITUDE, MAGNITUDES)
    return shares_df.withColumnsRenamed({"category": "magnitude", "n": "n_reports"})


def _compute_box_stats_by_magnitude(
    reports_df: DataFrame, global_quartiles_df: DataFrame
) -> DataFrame:
    """Compute box plot statistics per magnitude for each of ``FILTER_MEASURE_PAIRS``, given global quartiles by ``measure``."""
    quartile_map_df = global_quartiles_df.selectExpr(
        "map_from_entries(collect_list(struct(measure, struct(q1, q3)))) AS quartiles"
    )
    pair_structs_sql = ", ".join(
        f"struct('{filter_column}' AS filtered_on, '{measure}' AS measure, {filter_column} AS screened, {measure} AS value)"
        for filter_column, measure in FILTER_MEASURE_PAIRS
    )
    inliers_df = (
        join_group_stats(reports_df, quartile_map_df, [])
        .selectExpr(
            f"{MAGNITUDE} AS magnitude",
            "quartiles",
            f"inline(array({pair_structs_sql}))",
        )
        .selectExpr(
            "*", "quartiles[filtered_on].q1 AS q1", "quartiles[filtered_on].q3 AS q3"
        )
        .where("magnitude IS NOT NULL AND value IS NOT NULL")
        .where(quantiles.is_within_fences(col("screened")))
    )
    keys = ["filtered_on", "measure", "magnitude"]
    with_quartiles_df = quantiles.with_quartiles(
        quantiles.value_counts(inliers_df, keys), keys
    )
    return quantiles.describe_value_counts(with_quartiles_df, keys).select(
        *keys, *quantiles.BOX_COLUMNS
    )
