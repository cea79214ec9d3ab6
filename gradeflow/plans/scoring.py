"""Jobs that compute logits from feature vectors and decode logits into grades."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.constants import FEATURE_WIDTH, IMAGE_KEY
from gradeflow.functions import logits
from gradeflow.functions.grades import grade_name, is_valid_grade
from gradeflow.functions.logits import CLASS_WIDTH, ORDINAL_WIDTH
from gradeflow.functions.times import to_utc_date
from gradeflow.operators import heads, outputs
from gradeflow.operators.tuning import tune_cutoffs
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_LOG_REGISTERS = 14


def score_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    feature_width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Score every valid feature vector with every valid saved head, and decode the grade.

    Heads are read from `models_dir` if given, otherwise from `data_dir`. Writes `predictions` (partitioned by
    dataset), `rejected_heads` and `rejected_vectors`.
    """
    features = read_table(spark, data_dir, "image_features")
    models = read_table(spark, models_dir or data_dir, "saved_models")
    id_columns = ["feature_id", *IMAGE_KEY]
    valid_models = heads.filter_models_with_valid_head(
        models, feature_width=feature_width
    )
    scored = heads.score_with_models(
        heads.filter_valid_vectors(features, feature_width), valid_models, id_columns
    )
    rejection_reasons = models.select(
        "model_id", heads.head_rejection_reason(feature_width).alias("reason")
    )
    return OutputFolder(spark, output_dir, "score_features").save(
        "predictions",
        scored.select("model_id", *id_columns, "logits", "prediction"),
        "dataset",
        rejected_heads=rejection_reasons.filter(F.col("reason").isNotNull()),
        rejected_vectors=heads.rejected_vectors(features, feature_width),
    )


def _decode_outputs(
    model_outputs: DataFrame,
    width: int,
    columns: dict[str, Column],
    output: OutputFolder,
) -> DataFrame:
    deduplicated = outputs.deduplicate_logits(
        outputs.usable(model_outputs, [width]), width, "model_id", "true_grade"
    )
    is_correct = F.when(
        is_valid_grade(F.col("true_grade")), F.col("prediction") == F.col("true_grade")
    )
    decoded = deduplicated.withColumns(columns).select(
        "output_id", "model_id", *columns, is_correct.alias("correct")
    )
    return output.save(
        "decoded",
        decoded,
        quarantine=outputs.filter_invalid_outputs(model_outputs, need_grade=False),
    )


def decode_ordinal_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode ordinal logits into threshold probabilities and a grade, flagging rank-inconsistent thresholds.

    Writes the results to `decoded` and outputs with invalid logits to `quarantine`.
    """
    logits_col = F.col("logits")
    columns = {
        "probabilities": logits.threshold_probabilities(logits_col),
        "prediction": logits.ordinal_prediction(logits_col),
        "in_order": logits.is_rank_consistent(logits_col),
    }
    output = OutputFolder(spark, output_dir, "decode_ordinal_outputs")
    return _decode_outputs(
        read_table(spark, data_dir, "model_outputs"), ORDINAL_WIDTH, columns, output
    )


def decode_class_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode five-class logits into probabilities, a grade, its name and a confidence score.

    Writes the results to `decoded` and outputs with invalid logits to `quarantine`.
    """
    logits_col = F.col("logits")
    columns = {
        "probabilities": logits.class_probabilities(logits_col),
        "prediction": logits.class_prediction(logits_col),
        "grade_name": grade_name(logits.class_prediction(logits_col)),
        "confidence": logits.confidence(logits_col),
    }
    output = OutputFolder(spark, output_dir, "decode_class_outputs")
    return _decode_outputs(
        read_table(spark, data_dir, "model_outputs"), CLASS_WIDTH, columns, output
    )


def tune_decision_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each ordinal model's four decision cutoffs for kappa on dataset A, and evaluate the gain on B."""
    return tune_cutoffs(
        outputs.get_graded_logits(
            read_table(spark, data_dir, "model_outputs"), ORDINAL_WIDTH
        )
    )


def approx_images_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily (UTC) and cumulative distinct counts of scored images to track coverage.

    Only one sketch per dataset and day is shuffled; the running total is a union of sketches.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("id_code"), SKETCH_LOG_REGISTERS)
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("dataset").orderBy("scored_on")
    )
    return (
        read_table(spark, data_dir, "model_outputs")
        .groupBy("dataset", to_utc_date(F.col("scored_at")).alias("scored_on"))
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .withColumns(
            {
                "images_today": F.hll_sketch_estimate("sketch"),
                "images_so_far": F.hll_sketch_estimate(cumulative_sketch),
            }
        )
        .drop("sketch")
    )
