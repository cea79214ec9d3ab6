"""End-to-end jobs that train a grader on dataset A's feature vectors and save the best model.

Each job holds out a stratified 20% of the labels for validation and returns the best model's logits and
prediction for every valid label. It writes `predictions`, `epoch_log`, `quarantine`, one checkpoint per epoch
in `checkpoints`, and the best model so far as `best_model.json`. After training, that model is also written
to the `saved_models` table for the scoring jobs. Rerunning with the same output directory resumes training.
Feature vectors of length `feature_width` are read from the input directory or from `features_dir`. Only
`train_wide_head` returns the heads instead of their predictions.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_A, FEATURE_WIDTH, SEED
from gradeflow.operators import confusion
from gradeflow.operators.heads import Head, apply_heads, flag_has_vector
from gradeflow.operators.sampling import EXTERNAL, VAL
from gradeflow.plans.inputs import (
    read_validated_labels_a,
    read_labels,
    read_labels_a,
    reject_where,
    validate_labels,
)
from gradeflow.plans.vectors import (
    LABEL_COLUMNS,
    MIXUP_RECIPE,
    STAGE_WEIGHTED_RECIPE,
    LabelledVectors,
    read_features_a,
    get_most_common_width,
)
from gradeflow.sources.models import NEW_MODEL_ID, save_model
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table
from gradeflow.storage import materialize
from gradeflow.training.epochs import epoch_log, load_best_model
from gradeflow.training.graders import TrainingConfig, train_grader
from gradeflow.training.layers import ReluLayer


def _train_and_predict(
    validated_labels: DataFrame,
    features: DataFrame,
    config: TrainingConfig,
    output: OutputFolder,
) -> DataFrame:
    vectors = LabelledVectors.of(
        validated_labels, features, config.feature_width, config.seed
    )
    state = train_grader(
        vectors.examples.filter(confusion.in_dataset(DATASET_A)), config, output
    )
    best_head = Head(NEW_MODEL_ID, np.array(load_best_model(output)["coefficients"]))
    save_model(output, best_head, mixup=config.mixup)
    return output.save(
        "predictions",
        apply_heads(vectors.examples, [best_head], LABEL_COLUMNS).drop("model_id"),
        epoch_log=epoch_log(output.spark, state),
        quarantine=vectors.quarantine,
    )


def _reject_missing_vectors(
    validated_labels: DataFrame, features: DataFrame, width: int
) -> DataFrame:
    """Reject labels without a feature vector before splitting, so that 20% of the remaining labels are held out."""
    flagged_labels = flag_has_vector(validated_labels, features, width)
    return reject_where(flagged_labels, ~F.col("has_vector"), "no_vector").drop(
        "has_vector"
    )


def _write_split_reports(
    predictions: DataFrame, split: str, output: OutputFolder
) -> None:
    split_predictions = predictions.filter(F.col("split") == split).withColumnRenamed(
        "diagnosis", "true_grade"
    )
    cells = materialize(confusion.count_cells(split_predictions, ["split"]))
    output.save(
        "metrics",
        confusion.summarize_metrics(cells, ["split"]),
        by_grade=confusion.per_grade(cells, ["split"]).drop("accuracy", "qwk"),
        classification_report=confusion.classification_report(cells, ["split"]),
        confusion_matrix=confusion.build_full_matrix(cells, ["split"]),
        error_distances=confusion.count_error_distances(cells, ["split"]),
    )


def train_ordinal_grader(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 10,
    seed: int = SEED,
    feature_width: int = FEATURE_WIDTH,
    features_dir: str | None = None,
) -> DataFrame:
    """Train the stage-weighted ordinal grader on labels with an image file, selecting by lowest validation loss.

    Uses the same split as `prepare_training_set` and the evaluation jobs, so no evaluation rows leak into training.
    Writes predictions, the epoch log, checkpoints and the best model. Rerunning with the same output directory
    resumes training.
    """
    output = OutputFolder(spark, output_dir, "train_ordinal_grader")
    config = replace(
        STAGE_WEIGHTED_RECIPE, epochs=epochs, seed=seed, feature_width=feature_width
    )
    features = read_features_a(spark, features_dir or data_dir)
    return _train_and_predict(
        read_validated_labels_a(spark, data_dir), features, config, output
    ).drop("dataset")


def train_wide_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 10,
    seed: int = SEED,
    feature_width: int | None = None,
    features_dir: str | None = None,
    layer: ReluLayer | None = None,
) -> DataFrame:
    """Train the ordinal head on stored vectors of any width (e.g. 2,048 for a ResNet) and return each epoch's head.

    `feature_width` defaults to the most common vector length. The split and training loss match
    `train_ordinal_grader`, but validation rows are weighted equally. Writes `epochs`, `quarantine` and
    checkpoints, and overwrites the `saved_models` table whenever the validation loss strictly improves.
    Rerunning with the same output directory resumes training.
    If a frozen `layer` is given, the head is trained on its activations, which are never stored.
    """
    features = read_features_a(spark, features_dir or data_dir)
    width = feature_width or get_most_common_width(features)
    vectors = LabelledVectors.of(
        read_validated_labels_a(spark, data_dir), features, width, seed
    )
    return vectors.train_by_epoch(
        OutputFolder(spark, output_dir, "train_wide_head"), epochs, seed, layer
    )


def train_mixup_grader(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 15,
    seed: int = SEED,
    feature_width: int = FEATURE_WIDTH,
    features_dir: str | None = None,
) -> DataFrame:
    """Train the stage-weighted ordinal grader on balanced batches with mixup and report validation metrics.

    Uses the same split and writes the same outputs as `train_ordinal_grader`, plus `metrics`, `by_grade`,
    `classification_report`, `confusion_matrix` and `error_distances`.
    """
    output = OutputFolder(spark, output_dir, "train_mixup_grader")
    config = replace(
        MIXUP_RECIPE, epochs=epochs, seed=seed, feature_width=feature_width
    )
    features = read_features_a(spark, features_dir or data_dir)
    predictions = _train_and_predict(
        read_validated_labels_a(spark, data_dir), features, config, output
    ).drop("dataset")
    _write_split_reports(predictions, VAL, output)
    return predictions


def train_softmax_grader(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 15,
    seed: int = SEED,
    feature_width: int = FEATURE_WIDTH,
    features_dir: str | None = None,
) -> DataFrame:
    """Train the five-class grader with class balancing, selecting the epoch with the best validation accuracy.

    Writes the same outputs as `train_ordinal_grader`.
    """
    output = OutputFolder(spark, output_dir, "train_softmax_grader")
    config = TrainingConfig(
        epochs, "val_acc", ordinal=False, seed=seed, feature_width=feature_width
    )
    features = read_features_a(spark, features_dir or data_dir)
    validated_labels = _reject_missing_vectors(
        validate_labels(read_labels_a(spark, data_dir)), features, feature_width
    )
    return _train_and_predict(validated_labels, features, config, output).drop(
        "dataset"
    )


def train_and_test_across_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 15,
    seed: int = SEED,
    feature_width: int = FEATURE_WIDTH,
    features_dir: str | None = None,
) -> DataFrame:
    """Train an ordinal grader on A with unweighted loss, select by validation accuracy, and score all of B.

    Dataset B rows are assigned to the 'external' split, for which the job also writes `metrics`, `by_grade`,
    `classification_report`, `confusion_matrix` and `error_distances`.
    """
    output = OutputFolder(spark, output_dir, "train_and_test_across_domains")
    config = TrainingConfig(epochs, "val_acc", seed=seed, feature_width=feature_width)
    features = read_table(spark, features_dir or data_dir, "image_features")
    validated_labels = _reject_missing_vectors(
        validate_labels(read_labels(spark, data_dir)), features, feature_width
    )
    predictions = _train_and_predict(validated_labels, features, config, output)
    _write_split_reports(predictions, EXTERNAL, output)
    return predictions
