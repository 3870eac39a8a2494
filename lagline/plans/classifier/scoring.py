"""Classifying images with a saved perceptron."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lagline.functions.arrays import argmax, softmax
from lagline.models.networks import Network
from lagline.models.scoring import load_latest_network, predict
from lagline.operators.metrics import classification_scores
from lagline.plans import job
from lagline.plans.classifier.samples import build_image_segments, read_labelled_images
from lagline.sources.tables import read_table


def classify(segments: DataFrame, networks: Mapping[int, Network]) -> DataFrame:
    """Return one row per sample with its class ``probabilities`` and ``predicted_class``."""
    scored = predict(segments, networks).withColumn(
        "probabilities", softmax(col("outputs"))
    )
    return scored.withColumn("predicted_class", argmax(col("probabilities")))


@job
def classify_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every image with the latest saved perceptron, including the true label where available."""
    images = read_table(spark, data_dir, "labeled_grids").where("pixels IS NOT NULL")
    predictions = _classify_with_stored_models(spark, data_dir, images)
    return predictions.select(
        "sample_id", "class_label", "predicted_class", "probabilities"
    )


@job
def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved perceptron's accuracy and cross-entropy on the labelled images, per class and for ``all``."""
    predictions = _classify_with_stored_models(
        spark, data_dir, read_labelled_images(spark, data_dir)
    )
    scoped_predictions = predictions.withColumn(
        "scope", col("class_label").cast("string")
    )
    return (
        scoped_predictions.rollup("scope")
        .agg(*classification_scores())
        .fillna({"scope": "all"})
    )


@job
def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved perceptron's confusion matrix: labelled image counts by true and predicted class."""
    predictions = _classify_with_stored_models(
        spark, data_dir, read_labelled_images(spark, data_dir)
    )
    return predictions.groupBy("class_label", "predicted_class").agg(
        count("*").alias("n")
    )


def _classify_with_stored_models(
    spark: SparkSession, data_dir: str, images: DataFrame
) -> DataFrame:
    networks = load_latest_network(
        read_table(spark, data_dir, "saved_models"), family="mlp"
    )
    return classify(
        build_image_segments(images, col("class_label").alias("y")), networks
    )
