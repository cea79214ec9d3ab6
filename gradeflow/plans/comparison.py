"""Jobs that compare models with each other."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.constants import IMAGE_KEY
from gradeflow.operators import confusion, outputs
from gradeflow.operators.agreement import pairwise_agreement
from gradeflow.operators.outputs import SLICE_KEY
from gradeflow.operators.ranking import top_n_per_group
from gradeflow.sources.tables import read_table

# The columns of `saved_models` that make up a training recipe.
RECIPE_FACTORS = ("backbone", "prep", "mixup")

# Kappa scores that match when rounded to this many decimal places are treated as ties.
RANKING_DECIMALS = 9


def _read_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return outputs.get_latest_predictions(
        outputs.graded(read_table(spark, data_dir, "model_outputs"))
    )


def _read_models_with_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    kappas = confusion.compare_kappa(
        _read_latest_predictions(spark, data_dir).withColumn("n", F.lit(1))
    )
    return (
        read_table(spark, data_dir, "saved_models")
        .join(kappas, "model_id", "left")
        .fillna(0, ["n_a", "n_b"])
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by kappa on dataset B and report the percentage of dataset A kappa retained.

    Uses only the latest graded output per model and image. The unpartitioned window sees one row per model.
    """
    rank_window = Window.orderBy(
        F.round("qwk_b", RANKING_DECIMALS).desc_nulls_last(), "model_id"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return _read_models_with_kappa(spark, data_dir).select(
        "model_id", "model_name", "n_a", "n_b", "qwk_a", "qwk_b", "retention_pct", rank
    )


def recipe_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-domain and cross-domain kappa by backbone, preprocessing method and mixup setting."""
    return (
        _read_models_with_kappa(spark, data_dir)
        .dropna(subset=["qwk_a", "qwk_b"])
        .withColumn("mixup", F.col("mixup").cast("string"))
        .unpivot(["qwk_a", "qwk_b"], list(RECIPE_FACTORS), "factor", "setting")
        .groupBy("factor", "setting")
        .agg(
            F.count("*").alias("n_models"),
            F.avg("qwk_a").alias("mean_qwk_a"),
            F.avg("qwk_b").alias("mean_qwk_b"),
            (F.avg("qwk_a") - F.avg("qwk_b")).alias("mean_drop"),
            F.max("qwk_b").alias("best_qwk_b"),
        )
    )


def prep_mismatch_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a preprocessing mismatch between training and scoring affects each model's accuracy and kappa."""
    predictions = outputs.predictions(
        read_table(spark, data_dir, "model_outputs"), "prep"
    )
    models = read_table(spark, data_dir, "saved_models").select(
        "model_id", F.col("prep").alias("trained_prep")
    )
    prep = F.col("prep")
    prep_state = (
        F.when(prep.isNull(), "unknown")
        .when(prep == F.col("trained_prep"), "same")
        .otherwise("different")
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*SLICE_KEY))
    return (
        confusion.count_cells(predictions, [*SLICE_KEY, "prep"])
        .join(models, "model_id")
        .groupBy(*SLICE_KEY, prep_state.alias("prep_state"))
        .agg(
            F.sum("n").alias("n"),
            confusion.accuracy().alias("accuracy"),
            confusion.kappa().alias("qwk"),
        )
        .select(*SLICE_KEY, "prep_state", "n", share.alias("share"), "accuracy", "qwk")
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement on the images scored by both models, using their latest valid outputs."""
    return pairwise_agreement(
        outputs.get_latest_predictions(
            outputs.usable(read_table(spark, data_dir, "model_outputs"))
        )
    )


def hardest_images(
    spark: SparkSession, data_dir: str, *, count: int = 100, min_models: int = 3
) -> DataFrame:
    """List the images in each dataset with the highest mean absolute grade error across models, for review."""
    error = confusion.error_distance()
    image_errors = (
        _read_latest_predictions(spark, data_dir)
        .groupBy(*IMAGE_KEY)
        .agg(
            F.count("*").alias("n_models"),
            F.count_if(error > 0).alias("n_wrong"),
            F.avg(error).alias("mean_error"),
        )
        .filter(F.col("n_models") >= min_models)
    )
    ranked = top_n_per_group(
        image_errors,
        ["dataset"],
        [F.desc("mean_error"), F.desc("n_models"), "id_code"],
        count,
    )
    return ranked.select(
        "dataset", "place", "id_code", "n_models", "n_wrong", "mean_error"
    )
