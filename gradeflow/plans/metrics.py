"""Jobs that compute evaluation metrics from each model's logged outputs.

Unless noted otherwise, they use every output with a valid true grade and finite logits. Duplicate
log rows are counted once, but each rescoring of an image counts as a separate output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_B, SEED
from gradeflow.functions import logits
from gradeflow.functions.grades import grade_name, is_valid_grade
from gradeflow.functions.logits import CLASS_WIDTH, ORDINAL_WIDTH
from gradeflow.functions.times import to_utc_date
from gradeflow.operators import confusion, outputs
from gradeflow.operators.balance import count_grades, threshold_weights
from gradeflow.operators.distributions import roc_summary
from gradeflow.operators.outputs import SLICE_KEY
from gradeflow.plans.inputs import read_labels_b
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table
from gradeflow.storage import materialize

ALL_DATASETS = "all"


def _read_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.count_cells(
        outputs.predictions(read_table(spark, data_dir, "model_outputs")), SLICE_KEY
    )


def _read_graded_logits(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return outputs.get_graded_logits(
        read_table(spark, data_dir, "model_outputs"), width
    )


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, macro precision/recall/F1 and kappa, per dataset and pooled as 'all'."""
    cells = _read_confusion_cells(spark, data_dir).withColumn(
        "dataset", F.explode(F.array("dataset", F.lit(ALL_DATASETS)))
    )
    return confusion.summarize_metrics(cells, SLICE_KEY)


def grade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correct and total counts, sensitivity, precision and F1 per model, dataset and grade."""
    return confusion.per_grade(
        _read_confusion_cells(spark, data_dir), SLICE_KEY
    ).select(
        *SLICE_KEY,
        "grade",
        grade_name(F.col("grade")).alias("grade_name"),
        F.col("support").alias("n"),
        "n_correct",
        F.col("recall").alias("sensitivity"),
        "prec",
        "f1",
    )


def cross_domain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's per-grade sensitivity and precision on datasets A and B, including the sensitivity drop."""
    return confusion.compare_grades(_read_confusion_cells(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full 5x5 confusion matrix per model and dataset, as counts and normalized by true grade."""
    return confusion.build_full_matrix(
        _read_confusion_cells(spark, data_dir), SLICE_KEY
    )


def confusion_on_observed_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and kappa over observed grades only, per model, dataset and UTC date."""
    scored_on = to_utc_date(F.col("scored_at")).alias("scored_on")
    predictions = outputs.predictions(
        read_table(spark, data_dir, "model_outputs"), scored_on
    )
    group_cols = [*SLICE_KEY, "scored_on"]
    return confusion.build_observed_matrix(
        confusion.count_cells(predictions, group_cols), group_cols
    )


def ordinal_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by absolute grade error, with cumulative percentages."""
    return confusion.count_error_distances(
        _read_confusion_cells(spark, data_dir), SLICE_KEY
    )


def kappa_bootstrap_interval(
    spark: SparkSession, data_dir: str, *, resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each kappa, to distinguish cross-domain drops from noise."""
    return confusion.bootstrap_kappa(
        _read_confusion_cells(spark, data_dir),
        SLICE_KEY,
        resamples=resamples,
        seed=seed,
    )


def top_confusions(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Return each model's highest-rate misclassifications on dataset B, with their rates on dataset A."""
    return confusion.find_top_confusions(_read_confusion_cells(spark, data_dir), count)


def grade_mix_or_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each model's accuracy drop on dataset B into grade distribution and domain shift effects."""
    return confusion.decompose_accuracy_drop(_read_confusion_cells(spark, data_dir))


def ordinal_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an ordinal model passes a higher threshold but fails a lower one, and the accuracy impact."""
    is_consistent = logits.is_rank_consistent(F.col("logits"))
    is_correct = (
        logits.ordinal_prediction(F.col("logits")) == F.col("true_grade")
    ).cast("int")
    return (
        _read_graded_logits(spark, data_dir, ORDINAL_WIDTH)
        .groupBy(*SLICE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.count_if(~is_consistent).alias("n_violations"),
            (F.count_if(~is_consistent) / F.count("*")).alias("violation_share"),
            F.avg(F.when(~is_consistent, is_correct)).alias("accuracy_violating"),
            F.avg(F.when(is_consistent, is_correct)).alias("accuracy_in_order"),
        )
    )


def ordinal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary cross-entropy per ordinal model and dataset, unweighted and with dataset A's training weights."""
    grade_counts = dict(count_grades(read_table(spark, data_dir, "labels_a")).collect())
    loss_inputs = (F.col("logits"), F.col("true_grade"))
    weighted_loss = (
        logits.binary_cross_entropy(*loss_inputs, threshold_weights(grade_counts))
        if grade_counts
        else F.lit(None).cast("double")
    )
    return (
        _read_graded_logits(spark, data_dir, ORDINAL_WIDTH)
        .groupBy(*SLICE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.avg(logits.binary_cross_entropy(*loss_inputs)).alias("loss"),
            F.avg(weighted_loss).alias("weighted_loss"),
        )
    )


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and class-balanced cross-entropy per five-class model and dataset."""
    return (
        _read_graded_logits(spark, data_dir, CLASS_WIDTH)
        .groupBy(*SLICE_KEY, "true_grade")
        .agg(
            F.count("*").alias("n"),
            F.sum(logits.cross_entropy(F.col("logits"), F.col("true_grade"))).alias(
                "cost"
            ),
        )
        .groupBy(*SLICE_KEY)
        .agg(
            F.sum("n").alias("n"),
            (F.sum("cost") / F.sum("n")).alias("loss"),
            F.avg(F.col("cost") / F.col("n")).alias("balanced_loss"),
        )
    )


def threshold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each ordinal threshold as a screening test: sensitivity, specificity and exact ROC AUC."""
    scores = (
        _read_graded_logits(spark, data_dir, ORDINAL_WIDTH)
        .select(
            *SLICE_KEY, "true_grade", F.posexplode("logits").alias("place", "score")
        )
        .withColumn("threshold", F.col("place") + 1)
    )
    return roc_summary(
        scores,
        [*SLICE_KEY, "threshold"],
        "score",
        F.col("true_grade") >= F.col("threshold"),
    )


def external_classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each model's classification report on dataset B, taking ground truth from the label files, not the log.

    Each image's latest valid output is joined to every label row with the same `id_code`. Writes `report`,
    `confusion_matrix`, `metrics` (including kappa), `unlabelled_outputs` and `unscored_labels` (images
    that no model scored).
    """
    output = OutputFolder(spark, output_dir, "external_classification_report")
    model_outputs = read_table(spark, data_dir, "model_outputs").filter(
        confusion.in_dataset(DATASET_B)
    )
    predictions = outputs.get_latest_predictions(outputs.usable(model_outputs)).drop(
        "dataset", "true_grade"
    )
    label_counts = (
        read_labels_b(spark, data_dir)
        .filter(is_valid_grade(F.col("diagnosis")))
        .groupBy("id_code", F.col("diagnosis").alias("true_grade"))
        .agg(F.count("*").alias("n_labels"))
    )
    joined = materialize(predictions.join(label_counts, "id_code", "full"))
    has_output = F.col("model_id").isNotNull()
    has_label = F.col("true_grade").isNotNull()
    cells = materialize(
        confusion.count_cells(
            joined.filter(has_output & has_label), ["model_id"], "n_labels"
        )
    )
    return output.save(
        "report",
        confusion.classification_report(cells, ["model_id"]),
        confusion_matrix=confusion.build_full_matrix(cells, ["model_id"]),
        metrics=confusion.summarize_metrics(cells, ["model_id"]),
        unlabelled_outputs=joined.filter(~has_label).select(
            "model_id", "id_code", "output_id"
        ),
        unscored_labels=joined.filter(~has_output).select(
            "id_code", "true_grade", "n_labels"
        ),
    )
