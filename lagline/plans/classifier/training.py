"""Training the ten-class perceptron."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lagline.models.checkpoints import CHECKPOINT_EVERY
from lagline.models.scoring import build_model_row
from lagline.models.settings import PERCEPTRON, Settings
from lagline.models.shard import Learner
from lagline.models.training import (
    EpochResult,
    ShardedDataset,
    write_shards,
    fit,
    encode_roles,
)
from lagline.operators.metrics import classification_scores
from lagline.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    bottom_k_condition,
    random_sort_key,
)
from lagline.plans import job
from lagline.plans.classifier.samples import (
    SPLIT_SEED,
    get_test_size,
    build_image_segments,
    read_labelled_images,
)
from lagline.plans.classifier.scoring import classify
from lagline.session import (
    materialize,
    materialize_with_sum,
    resolve_output_dir,
    create_small_df,
)
from lagline.sources.model_store import ModelStore
from lagline.sources.tables import write_tables

N_PIXELS = 64
MAX_VALIDATION_SAMPLES = 5000

# With six epochs at a fixed learning rate, training converges only if each shard takes enough gradient steps.
_MIN_SHARD_SAMPLES = 8000


@job
def train_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PERCEPTRON,
) -> DataFrame:
    """Randomly split the labelled images, train the perceptron, and classify all of them.

    Writes the per-epoch ``history`` and the ``test_scores``. Every fifth epoch, the model is checkpointed
    to the model ``store`` if its validation loss is lower than that of every earlier checkpoint.
    """
    output_path = resolve_output_dir(spark, output_dir, "train_classifier")
    images = read_labelled_images(spark, data_dir)
    ids, n_samples = materialize_with_sum(images.select("sample_id"), lit(1))
    sort_key = random_sort_key("sample_id", SPLIT_SEED)
    n_test = get_test_size(n_samples)
    is_holdout = bottom_k_condition(
        ids, sort_key, n_test + _get_validation_size(n_samples - n_test)
    )
    shards = _build_shards(
        images,
        when(bottom_k_condition(ids, sort_key, n_test), TEST).when(
            is_holdout, VALIDATION
        ),
        n_samples,
        settings,
    )

    store = ModelStore(spark, f"{output_path}/store")
    best_loss = math.inf
    epoch_results = []
    for result in _fit(shards, settings):
        epoch_results.append(result)
        epoch = result.learner.epoch
        loss = result.scores[VALIDATION].loss
        if (
            epoch
            and epoch % CHECKPOINT_EVERY == 0
            and loss is not None
            and loss < best_loss
        ):
            store.save(build_model_row(spark, result.learner))
            best_loss = loss

    predictions = classify(shards.segments(), {0: epoch_results[-1].learner.network()})
    predictions = materialize(
        predictions.select(
            "sample_id", "split", "class_label", "predicted_class", "probabilities"
        )
    )
    test_scores = predictions.where(col("split") == TEST).agg(*classification_scores())
    write_tables(
        spark,
        output_path,
        history=_build_history_df(spark, epoch_results),
        test_scores=test_scores,
    )
    return predictions


@job
def classifier_epoch_history(
    spark: SparkSession, data_dir: str, settings: Settings = PERCEPTRON
) -> DataFrame:
    """Train the perceptron and return loss and accuracy per epoch, using the highest sample ids for validation."""
    images = read_labelled_images(spark, data_dir)
    ids, n_samples = materialize_with_sum(images.select("sample_id"), lit(1))
    is_train = bottom_k_condition(
        ids, col("sample_id"), n_samples - _get_validation_size(n_samples)
    )
    return _build_history_df(
        spark,
        _fit(
            _build_shards(images, when(~is_train, VALIDATION), n_samples, settings),
            settings,
        ),
    )


def _get_validation_size(n_samples: int) -> int:
    return min(MAX_VALIDATION_SAMPLES, n_samples // 10)


def _build_shards(
    images: DataFrame, holdout_label: Column, n_samples: int, settings: Settings
) -> ShardedDataset:
    """Write all images to shards. Rows not matched by ``holdout_label`` are assigned to the training set."""
    split_df = images.withColumn("split", holdout_label.otherwise(TRAIN))
    segments_df = build_image_segments(
        split_df,
        col("class_label").alias("y"),
        encode_roles(col("split")).alias("roles"),
    )
    return write_shards(
        segments_df.withColumn("segment_no", lit(0)),
        ["sample_id"],
        n_samples,
        settings,
        _MIN_SHARD_SAMPLES,
    )


def _fit(shards: ShardedDataset, settings: Settings) -> Iterator[EpochResult]:
    return fit(
        shards,
        {settings.run_name: Learner.fresh(settings, N_PIXELS)},
        measure=[VALIDATION],
    )


def _build_history_df(
    spark: SparkSession, epoch_results: Iterable[EpochResult]
) -> DataFrame:
    rows = []
    for _, learner, train_scores, scores in epoch_results:
        val_scores = scores[VALIDATION]
        if learner.epoch:
            epoch_and_counts = learner.epoch, int(train_scores.n), int(val_scores.n)
            rows.append(
                (
                    *epoch_and_counts,
                    train_scores.loss,
                    train_scores.accuracy,
                    val_scores.loss,
                    val_scores.accuracy,
                )
            )
    scores = (
        "train_loss double, train_accuracy double, val_loss double, val_accuracy double"
    )
    return create_small_df(
        spark, rows, f"epoch_no int, n_train bigint, n_validation bigint, {scores}"
    )
