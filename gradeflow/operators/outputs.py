"""Validation and deduplication of the model output log.

This is the largest table, so rows are always projected down to a few values before a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.constants import GRADES, IMAGE_KEY
from gradeflow.functions.grades import is_valid_grade
from gradeflow.functions.logits import (
    CLASS_WIDTH,
    LOGIT_WIDTHS,
    class_prediction,
    confidence,
    prediction,
)
from gradeflow.functions.numeric import (
    is_finite_vector,
    sum_where,
    total,
    vector_validation_error,
)
from gradeflow.operators.joins import estimate_salt_counts, salted_join
from gradeflow.operators.labels import has_id
from gradeflow.operators.ranking import top_n_per_group, latest_per_key

# Most reports have one slice per model and dataset. The scoring key identifies a (model, image) pair.
SLICE_KEY = ("model_id", "dataset")
SCORING_KEY = ("model_id", *IMAGE_KEY)

EXAMPLE_COLUMNS = (
    "model_id",
    "split",
    "correct",
    "pick_no",
    "row_no",
    "id_code",
    "truth",
    "prediction",
)


def usable(outputs: DataFrame, widths: Sequence[int] = LOGIT_WIDTHS) -> DataFrame:
    """Keep outputs whose logit vector has only finite values and a length in `widths`."""
    return outputs.filter(is_finite_vector(F.col("logits"), *widths))


def graded(outputs: DataFrame, widths: Sequence[int] = LOGIT_WIDTHS) -> DataFrame:
    """Keep usable outputs that also have a valid true grade."""
    return usable(outputs.filter(is_valid_grade(F.col("true_grade"))), widths)


def filter_invalid_outputs(outputs: DataFrame, *, need_grade: bool) -> DataFrame:
    """Return outputs with invalid logits or, if `need_grade` is set, no valid true grade, along with the `reason`."""
    logits = F.col("logits")
    is_valid = is_finite_vector(logits, *LOGIT_WIDTHS)
    if need_grade:
        is_valid &= is_valid_grade(F.col("true_grade"))
    reason = F.coalesce(
        F.concat(F.lit("logits_"), vector_validation_error(logits, *LOGIT_WIDTHS)),
        F.lit("bad_grade"),
    )
    return outputs.filter(~is_valid).withColumn("reason", reason)


def deduplicate_logits(outputs: DataFrame, width: int, *columns: str) -> DataFrame:
    """Return the distinct `output_id`, `columns` and `logits` of outputs that all have `width` logits.

    The logits are shuffled as scalar columns, because grouping by an array of floats falls back
    to interpreted execution.
    """
    logit_names = [f"_logit_{index}" for index in range(width)]
    logits = [
        F.get("logits", index).alias(name) for index, name in enumerate(logit_names)
    ]
    deduplicated = outputs.select("output_id", *columns, *logits).distinct()
    return deduplicated.select(
        "output_id", *columns, F.array(*logit_names).alias("logits")
    )


def get_graded_logits(outputs: DataFrame, width: int) -> DataFrame:
    """Return the model, dataset, `true_grade` and `logits` of each distinct graded output with `width` logits."""
    return deduplicate_logits(graded(outputs, [width]), width, *SLICE_KEY, "true_grade")


def predictions(outputs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return `true_grade` and `prediction` for each distinct graded output. A rescored image keeps all its outputs."""
    predicted = prediction(F.col("logits")).alias("prediction")
    return (
        graded(outputs)
        .select("output_id", *SLICE_KEY, *extra_cols, "true_grade", predicted)
        .distinct()
    )


def get_latest_predictions(outputs: DataFrame) -> DataFrame:
    """Return the latest `true_grade` and `prediction` per model and image. Expects usable outputs."""
    predicted = prediction(F.col("logits")).alias("prediction")
    return latest_per_key(
        outputs.select(*SCORING_KEY, "output_id", "true_grade", predicted),
        SCORING_KEY,
        "output_id",
    )


def with_mean_absolute_error(labels: DataFrame, outputs: DataFrame) -> DataFrame:
    """Add `mean_miss`, the mean absolute error of the models' latest predictions for a label, or null if there are none.

    Predictions are pre-aggregated into grade counts per image, so duplicate ids do not cause join fan-out.
    """
    count_cols = {grade: f"n_predicted_{grade}" for grade in GRADES}
    by_image = get_latest_predictions(usable(outputs)).groupBy(*IMAGE_KEY)
    counts = by_image.agg(
        *(
            F.count_if(F.col("prediction") == grade).alias(name)
            for grade, name in count_cols.items()
        )
    )
    total_error = total(
        F.col(name) * F.abs(F.col("diagnosis") - grade)
        for grade, name in count_cols.items()
    )
    joined = salted_join(labels, counts, IMAGE_KEY, "left", spread_by=["row_no"])
    return joined.select(
        *labels.columns,
        (total_error / total(map(F.col, count_cols.values()))).alias("mean_miss"),
    )


def get_logged_confidences(outputs: DataFrame) -> DataFrame:
    """Return `confidence` and `correct` for graded five-class outputs, including duplicate log rows."""
    logits = F.col("logits")
    return graded(outputs, [CLASS_WIDTH]).select(
        "output_id",
        *SLICE_KEY,
        "true_grade",
        (class_prediction(logits) == F.col("true_grade")).alias("correct"),
        confidence(logits).alias("confidence"),
    )


def confidences(outputs: DataFrame) -> DataFrame:
    """Return `get_logged_confidences` deduplicated to one row per output."""
    return get_logged_confidences(outputs).distinct()


def _partition_outputs_by_image(outputs: DataFrame) -> DataFrame:
    """Return distinct outputs, partitioned and sorted by image. Each row represents `n` outputs with its `true_grade`.

    For each model and image, `is_first` flags one row and `times_scored` holds the output count. To avoid skew,
    outputs with a hot image key are pre-aggregated across all tasks into one row per image, model and grade.
    """
    logged = outputs.select("output_id", *SCORING_KEY, "true_grade")
    is_hot = F.xxhash64(*IMAGE_KEY).isin(list(estimate_salt_counts(logged, IMAGE_KEY)))
    hot_counts = (
        logged.filter(is_hot)
        .distinct()
        .groupBy(*SCORING_KEY, "true_grade")
        .agg(F.count("*").alias("n"))
    )
    combined = (
        logged.filter(~is_hot)
        .withColumn("n", F.lit(1))
        .unionByName(hot_counts, allowMissingColumns=True)
    )
    scoring_window = Window.partitionBy(*IMAGE_KEY, "model_id")
    ordered_window = scoring_window.orderBy("output_id", "true_grade")
    row_number = F.row_number().over(ordered_window)
    return (
        combined.repartition(*IMAGE_KEY)
        .withColumns(
            {
                "is_first": row_number == 1,
                "is_copy": row_number > F.rank().over(ordered_window),
            }
        )
        .filter(~F.col("is_copy"))
        .select(
            *SCORING_KEY,
            "true_grade",
            "n",
            "is_first",
            F.sum("n").over(scoring_window).alias("times_scored"),
        )
    )


def reconcile_with_labels(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each type of mismatch between outputs and labels, per model and dataset.

    Deduplication, scoring counts and the label join share one shuffle and sort of the outputs. Labels are
    aggregated to one row per image first, so duplicate labels do not cause join fan-out.
    """
    image_labels = (
        labels.filter(has_id() & is_valid_grade(F.col("diagnosis")))
        .groupBy(*IMAGE_KEY)
        .agg(
            F.count("*").alias("n_labels"),
            *[
                F.bool_or(F.col("diagnosis") == grade).alias(f"labelled_{grade}")
                for grade in GRADES
            ],
        )
    )
    is_first = F.col("is_first")
    has_label = F.col("n_labels").isNotNull()
    grade_matches = [
        (F.col("true_grade") == grade) & F.col(f"labelled_{grade}") for grade in GRADES
    ]
    n_matching = total(
        F.when(match, F.col("n")).otherwise(0) for match in grade_matches
    )
    slice_counts = (
        _partition_outputs_by_image(outputs)
        .join(image_labels, list(IMAGE_KEY), "left")
        .groupBy(*SLICE_KEY)
        .agg(
            F.sum("n").alias("n_outputs"),
            F.count_if(is_first).alias("n_images"),
            F.count_if(is_first & (F.col("times_scored") > 1)).alias("n_rescored"),
            F.count_if(is_first & ~has_label).alias("n_unlabelled"),
            F.count_if(is_first & (F.col("n_labels") > 1)).alias("n_ambiguous"),
            sum_where(has_label, F.col("n") - n_matching).alias("n_stale"),
        )
    )
    label_totals = image_labels.groupBy("dataset").agg(F.count("*").alias("n_labelled"))
    n_unscored = F.coalesce("n_labelled", F.lit(0)) - (
        F.col("n_images") - F.col("n_unlabelled")
    )
    return slice_counts.join(label_totals, "dataset", "left").select(
        *SLICE_KEY,
        "n_outputs",
        "n_images",
        "n_rescored",
        "n_unlabelled",
        "n_ambiguous",
        n_unscored.alias("n_unscored"),
        "n_stale",
    )


def select_examples_by_correctness(
    predicted: DataFrame, labels: DataFrame, n: int
) -> DataFrame:
    """Select the first `n` graded labels with a prediction per model, `split` and `correct`, numbered by `pick_no`.

    Labels with the same id, split and grade share the same `correct` value, so only the first `n`
    of them can be selected. Dropping the rest up front limits join fan-out for heavily duplicated ids.
    """
    targets = labels.select(
        "row_no", "id_code", "split", F.col("diagnosis").alias("truth")
    )
    candidates = top_n_per_group(
        targets.filter(is_valid_grade(F.col("truth"))),
        ["id_code", "split", "truth"],
        ["row_no"],
        n,
    )
    joined = candidates.join(predicted, "id_code").withColumn(
        "correct", F.col("prediction") == F.col("truth")
    )
    return top_n_per_group(
        joined, ["model_id", "split", "correct"], ["row_no"], n, "pick_no"
    )
