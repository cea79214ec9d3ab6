"""Jobs that evaluate saved ordinal heads on dataset A's validation split and on dataset B.

Heads are loaded from the input directory or from `models_dir`, such as a training job's output directory.
Some training jobs split A slightly differently, so given a training output directory, each job also writes
`training_overlap`: the number of dataset A labels scored and how many of those were in the head's training set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import FEATURE_WIDTH, IMAGE_KEY, SEED
from gradeflow.functions.numeric import sum_where
from gradeflow.operators import confusion
from gradeflow.operators.heads import attach_vectors, score_with_models
from gradeflow.operators.joins import prefilter_by_keys
from gradeflow.operators.labels import B_SPLITS
from gradeflow.operators.outputs import SLICE_KEY
from gradeflow.operators.sampling import TRAIN, VAL, stratified_split
from gradeflow.plans.inputs import (
    accepted,
    read_labels_a,
    read_labels_b,
    reject_where,
    validate_labels,
    get_rejected_labels,
)
from gradeflow.sources.models import read_ordinal_models
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table
from gradeflow.storage import HadoopFileClient, join_path, materialize

_LABEL_COLUMNS = ("dataset", "split", "row_no", "id_code", "diagnosis")


def _report_training_overlap(
    scored_labels: DataFrame, models_dir: str, output: OutputFolder
) -> None:
    path = join_path(models_dir, "predictions")
    if not HadoopFileClient(output.spark).exists(path):
        return
    split_assignments = output.spark.read.schema("row_no bigint, split string").parquet(
        path
    )
    train_rows = split_assignments.filter(F.col("split") == TRAIN)
    val_rows = (
        scored_labels.filter(F.col("split") == VAL)
        .select("row_no")
        .join(train_rows, "row_no", "left")
    )
    counts = F.count("*").alias("n_held_out"), F.count("split").alias("n_trained_on")
    output.save("training_overlap", val_rows.agg(*counts))


def _score_test_sets(
    data_dir: str,
    output: OutputFolder,
    models: DataFrame,
    models_dir: str | None,
    b_splits: Sequence[str],
    seed: int,
    feature_width: int,
) -> DataFrame:
    """Write `predictions` and `unscored_labels`, and return confusion matrix counts per model, dataset and split.

    Dataset A's validation split is rebuilt from the labels to match `prepare_training_set`. Labels
    without a feature vector are dropped after splitting so that they cannot change the split assignment.
    Most of A's vectors are not needed and are filtered out on read.
    """
    spark = output.spark
    validated_b = validate_labels(read_labels_b(spark, data_dir, b_splits))
    validated_a = materialize(
        validate_labels(
            read_labels_a(spark, data_dir), read_table(spark, data_dir, "file_listing")
        )
    )
    val_labels = stratified_split(accepted(validated_a), seed=seed).filter(
        F.col("split") == VAL
    )
    labels = val_labels.select(*_LABEL_COLUMNS).unionByName(
        accepted(validated_b).select(*_LABEL_COLUMNS)
    )
    features = prefilter_by_keys(
        read_table(spark, data_dir, "image_features"), labels, IMAGE_KEY
    )
    examples = attach_vectors(
        labels, features, feature_width, keys_like=validated_a.unionByName(validated_b)
    )
    examples = materialize(
        reject_where(examples, F.col("features").isNull(), "no_vector")
    )
    predictions = output.save(
        "predictions",
        score_with_models(accepted(examples), models, _LABEL_COLUMNS).withColumnRenamed(
            "diagnosis", "true_grade"
        ),
        "dataset",
        unscored_labels=get_rejected_labels(validated_a)
        .unionByName(get_rejected_labels(validated_b))
        .unionByName(get_rejected_labels(examples)),
    )
    if models_dir:
        _report_training_overlap(accepted(examples), models_dir, output)
    return materialize(confusion.count_cells(predictions, [*SLICE_KEY, "split"]))


def _pad_missing_models(cells: DataFrame, models: DataFrame) -> DataFrame:
    """Append a placeholder row per model so that models without predictions are still reported."""
    return cells.unionByName(models.select("model_id"), allowMissingColumns=True)


def evaluate_cross_domain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    seed: int = SEED,
    feature_width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Compare each ordinal head's sensitivity and precision per grade on A's validation split and B's test split.

    Writes `comparison`, `comparison_csv`, `metrics`, `kappa_retention`, `confusion_matrices`,
    `predictions` (partitioned by dataset) and `unscored_labels`.
    """
    output = OutputFolder(spark, output_dir, "evaluate_cross_domain")
    models = read_ordinal_models(spark, models_dir or data_dir, feature_width)
    cells = _score_test_sets(
        data_dir, output, models, models_dir, ["test"], seed, feature_width
    )
    comparison = output.save(
        "comparison",
        confusion.compare_grades(_pad_missing_models(cells, models)),
        metrics=confusion.summarize_metrics(cells, SLICE_KEY),
        kappa_retention=confusion.compare_kappa(cells),
        confusion_matrices=confusion.build_full_matrix(cells, SLICE_KEY),
    )
    output.save_csv("comparison_csv", comparison, ["model_id", "grade"])
    return comparison


def evaluate_full_external(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    seed: int = SEED,
    feature_width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Summarize each ordinal head's kappa retention from A's validation split to all of dataset B.

    Writes `summary`, `metrics`, `by_grade`, `confusion_matrices`, `error_distances`, `predictions`
    (partitioned by dataset) and `unscored_labels`.
    """
    output = OutputFolder(spark, output_dir, "evaluate_full_external")
    models = read_ordinal_models(spark, models_dir or data_dir, feature_width)
    cells_by_split = _score_test_sets(
        data_dir, output, models, models_dir, B_SPLITS, seed, feature_width
    )
    cells = confusion.count_cells(cells_by_split, SLICE_KEY, "n")
    split_sizes = [
        sum_where(F.col("split") == split, F.col("n")).alias(f"n_b_{split}")
        for split in B_SPLITS
    ]
    return output.save(
        "summary",
        confusion.compare_kappa(
            _pad_missing_models(cells_by_split, models), *split_sizes
        ).drop("n_b"),
        metrics=confusion.summarize_metrics(cells, SLICE_KEY),
        by_grade=confusion.compare_grades(cells),
        confusion_matrices=confusion.build_full_matrix(cells, SLICE_KEY),
        error_distances=confusion.count_error_distances(cells, SLICE_KEY),
    )
