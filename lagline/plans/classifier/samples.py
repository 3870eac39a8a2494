"""Splitting, shuffling and flattening the labelled images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct, when

from lagline.functions import arrays
from lagline.models.settings import PERCEPTRON
from lagline.operators.splits import (
    TEST,
    TRAIN,
    bottom_k_condition,
    batch_number,
    random_sort_key,
    with_shuffled_positions,
)
from lagline.plans import job
from lagline.sources.tables import read_table

MAX_PIXEL_VALUE = 255
SPLIT_SEED = 42
TEST_PERCENT = 33


def read_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples that have both pixels and a label."""
    return read_table(spark, data_dir, "labeled_grids").where(
        "pixels IS NOT NULL AND class_label IS NOT NULL"
    )


def get_test_size(n_samples: int, percent: int = TEST_PERCENT) -> int:
    """Return the test set size: ``percent`` percent of ``n_samples``, rounded up."""
    return -(-n_samples * percent // 100)


def build_image_segments(images: DataFrame, *labels: Column | str) -> DataFrame:
    """Convert each image to a single-sample segment whose window is one step of 64 features."""
    x = array(arrays.flatten_and_rescale("pixels", MAX_PIXEL_VALUE, "double"))
    return images.withColumns({"x": x, "samples": array(struct(*labels))}).drop(
        "pixels"
    )


@job
def flatten_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each image into a single-precision vector with values between 0 and 1."""
    features = arrays.flatten_and_rescale("pixels", MAX_PIXEL_VALUE).alias("features")
    return read_table(spark, data_dir, "labeled_grids").select(
        "sample_id", features, "class_label"
    )


@job
def random_split(
    spark: SparkSession,
    data_dir: str,
    test_percent: int = TEST_PERCENT,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split all samples into training and test sets of exact sizes, determined only by the seed and sample ids."""
    samples = read_table(spark, data_dir, "labeled_grids").select(
        "sample_id", "class_label"
    )
    is_test = bottom_k_condition(
        samples,
        random_sort_key("sample_id", seed),
        get_test_size(samples.count(), test_percent),
    )
    return samples.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


@job
def shuffled_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = PERCEPTRON.epochs,
    batch_size: int = PERCEPTRON.batch_size,
    seed: int = PERCEPTRON.seed,
) -> DataFrame:
    """Assign the labelled samples to mini-batches, reshuffling for each epoch."""
    shuffled = with_shuffled_positions(
        read_labelled_images(spark, data_dir).select("sample_id"),
        "sample_id",
        seed,
        epochs,
    )
    return shuffled.select(
        "epoch_no",
        "sample_id",
        "pos",
        batch_number(col("pos"), batch_size).alias("batch_no"),
    )
