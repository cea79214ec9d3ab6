"""Jobs that analyze the confidence of five-class models. Confidence is an output's maximum softmax probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.grades import explode_grades, grade_name
from gradeflow.functions.logits import CLASS_WIDTH
from gradeflow.functions.numeric import ratio_or_zero, sum_where
from gradeflow.operators import outputs
from gradeflow.operators.distributions import (
    HISTOGRAM_BINS,
    density_histogram,
    value_ranges,
)
from gradeflow.operators.outputs import SLICE_KEY
from gradeflow.operators.tuning import fit_temperatures
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table

# Inclusive bounds of the medium confidence band.
MEDIUM_CONFIDENCE = (0.5, 0.8)

# The relative rank error of an approximate quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (10, 50, 90)

_SERIES = (*SLICE_KEY, "correct")


def confidence_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each model's share of predictions and accuracy in the high, medium and low confidence bands.

    Writes the result to `report` and outputs with invalid logits or grades to `quarantine`.
    """
    model_outputs = read_table(spark, data_dir, "model_outputs")
    confidence, (low, high) = F.col("confidence"), MEDIUM_CONFIDENCE
    bands = {
        "high": confidence > high,
        "medium": confidence.between(low, high),
        "low": confidence < low,
        "all": F.lit(True),
    }
    band_stats = [
        F.struct(
            F.lit(band).alias("band"),
            F.count_if(in_band).alias("n"),
            (F.count_if(in_band) / F.count("*")).alias("share"),
            F.try_divide(
                F.count_if(in_band & F.col("correct")), F.count_if(in_band)
            ).alias("accuracy"),
        )
        for band, in_band in bands.items()
    ]
    slice_stats = (
        outputs.confidences(model_outputs)
        .groupBy(*SLICE_KEY)
        .agg(F.array(*band_stats).alias("lines"))
    )
    return OutputFolder(spark, output_dir, "confidence_report").save(
        "report",
        slice_stats.select(*SLICE_KEY, F.inline("lines")),
        quarantine=outputs.filter_invalid_outputs(model_outputs, need_grade=True),
    )


def confidence_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean confidence of correct and incorrect predictions per true grade (0 for empty groups)."""
    matches_grade = F.col("true_grade") == F.col("grade")
    is_correct = matches_grade & F.col("correct")
    is_incorrect = matches_grade & ~F.col("correct")
    n = F.col("n")
    confidence_sum = F.col("summed_confidence")
    return (
        outputs.confidences(read_table(spark, data_dir, "model_outputs"))
        .groupBy(*_SERIES, F.col("true_grade").alias("grade"))
        .agg(F.count("*").alias("n"), F.sum("confidence").alias("summed_confidence"))
        .withColumn("true_grade", explode_grades())
        .groupBy(*SLICE_KEY, "true_grade")
        .agg(
            grade_name(F.col("true_grade")).alias("grade_name"),
            sum_where(matches_grade, n).alias("n"),
            sum_where(is_correct, n).alias("n_correct"),
            ratio_or_zero(sum_where(is_correct, n), sum_where(matches_grade, n)).alias(
                "accuracy"
            ),
            ratio_or_zero(
                sum_where(is_correct, confidence_sum), sum_where(is_correct, n)
            ).alias("conf_correct"),
            ratio_or_zero(
                sum_where(is_incorrect, confidence_sum), sum_where(is_incorrect, n)
            ).alias("conf_wrong"),
        )
    )


def confidence_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute density histograms of confidence for correct and incorrect predictions, per model and dataset."""
    model_outputs = read_table(spark, data_dir, "model_outputs")
    # Duplicates do not affect the min or max, so the first pass skips the deduplication shuffle.
    ranges = value_ranges(
        outputs.get_logged_confidences(model_outputs), _SERIES, "confidence"
    )
    return density_histogram(
        outputs.confidences(model_outputs),
        _SERIES,
        "confidence",
        bins=bins,
        ranges=ranges,
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 confidence for correct and incorrect predictions using quantile sketches."""
    quantiles = F.percentile_approx(
        "confidence",
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    quantile_cols = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(PERCENTILES)
    ]
    confidences = outputs.confidences(read_table(spark, data_dir, "model_outputs"))
    return confidences.groupBy(*_SERIES).agg(F.count("*").alias("n"), *quantile_cols)


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit temperature scaling per model on dataset A and report the remaining overconfidence on dataset B."""
    return fit_temperatures(
        outputs.get_graded_logits(
            read_table(spark, data_dir, "model_outputs"), CLASS_WIDTH
        )
    )
