"""Jobs that analyze model attention with Grad-CAM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_B, IMAGE_KEY, SHORT_GRADE_NAMES
from gradeflow.operators import attention, outputs
from gradeflow.operators.confusion import in_dataset
from gradeflow.operators.joins import salted_join, prefilter_by_keys
from gradeflow.operators.outputs import EXAMPLE_COLUMNS, SCORING_KEY, SLICE_KEY
from gradeflow.plans.inputs import read_labels_b
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table
from gradeflow.storage import materialize


def gradcam_heatmaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keep_maps: bool = False
) -> DataFrame:
    """Compute 224x224 Grad-CAM heatmaps from captured activations and gradients.

    Writes `heat_maps` and `quarantine`. Each heatmap is summarized by its peak and block means. With
    `keep_maps`, the written table and the result also include the full heatmap.
    """
    captures = read_table(spark, data_dir, "layer_captures")
    heatmaps = attention.heat_maps(
        attention.filter_valid_captures(captures), full=keep_maps
    )
    output = OutputFolder(spark, output_dir, "gradcam_heatmaps")
    return output.save(
        "heat_maps", heatmaps, quarantine=attention.filter_invalid_captures(captures)
    )


def gradcam_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay each heatmap on its photo as a 224x224 RGB image, from blue (low attention) to red (high attention)."""
    captures = attention.filter_valid_captures(
        read_table(spark, data_dir, "layer_captures")
    )
    return attention.render_overlays(
        captures, read_table(spark, data_dir, "photos")
    ).drop("file_path", "photo")


def background_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each model's attention on the dark border, and the border's fraction of image area."""
    captures = attention.filter_valid_captures(
        read_table(spark, data_dir, "layer_captures")
    )
    shares = attention.compute_border_attention(
        captures, read_table(spark, data_dir, "photos")
    )
    return shares.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("n"),
        F.avg("heat_share").alias("heat_share"),
        F.avg("area_share").alias("area_share"),
    )


def attention_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, count: int = 3
) -> DataFrame:
    """Render overlays for the first `count` correct and incorrect dataset B predictions per model and split.

    Only images with both a capture and a photo are eligible, and only the selected examples are rendered.
    Writes `panels`, partitioned by model and split, with each original `photo`, its overlay and a caption
    giving the true and predicted grades.
    """
    captures, photos, model_outputs = (
        read_table(spark, data_dir, name).filter(in_dataset(DATASET_B))
        for name in ("layer_captures", "photos", "model_outputs")
    )
    latest_captures = (
        attention.filter_valid_captures(captures)
        .groupBy(*SCORING_KEY)
        .agg(F.max("capture_id").alias("capture_id"))
    )
    photo_keys = (
        attention.prefilter_captured_photos(captures, photos)
        .select(*IMAGE_KEY)
        .distinct()
    )
    eligible_captures = latest_captures.join(photo_keys, list(IMAGE_KEY))
    predictions = outputs.get_latest_predictions(
        outputs.usable(prefilter_by_keys(model_outputs, captures, SCORING_KEY))
    )
    candidates = predictions.join(eligible_captures, list(SCORING_KEY))
    examples = materialize(
        outputs.select_examples_by_correctness(
            candidates, read_labels_b(spark, data_dir), count
        )
    )

    example_captures = materialize(
        prefilter_by_keys(captures, examples, ["capture_id"]).join(
            examples, "capture_id", "left_semi"
        )
    )
    overlays = attention.render_overlays(
        example_captures, photos, attention.PANEL_OPACITY
    ).drop(*SCORING_KEY)
    true_name, predicted_name = (
        F.get(F.lit(list(SHORT_GRADE_NAMES)), F.col(grade_col))
        for grade_col in ("truth", "prediction")
    )
    caption = F.format_string("True: %s | Pred: %s", true_name, predicted_name).alias(
        "caption"
    )
    rendered = examples.join(overlays, "capture_id")
    panels = rendered.select(
        *EXAMPLE_COLUMNS, "capture_id", "file_path", caption, "rgb", "photo"
    )
    return (
        OutputFolder(spark, output_dir, "attention_panel")
        .save("panels", panels, "model_id", "split")
        .drop("photo")
    )


def attention_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how diffuse or localized each model's attention is, by dataset and prediction correctness.

    A capture's `outcome` comes from its model's latest graded output for the image, or is 'unknown' if there is none.
    """
    captures = read_table(spark, data_dir, "layer_captures")
    model_outputs = prefilter_by_keys(
        read_table(spark, data_dir, "model_outputs"), captures, SCORING_KEY
    )
    predictions = outputs.get_latest_predictions(outputs.graded(model_outputs))
    areas = attention.compute_hot_areas(attention.filter_valid_captures(captures))
    is_correct = F.col("prediction") == F.col("true_grade")
    return (
        salted_join(
            areas,
            predictions,
            SCORING_KEY,
            "left",
            spread_by=["capture_id"],
            keys_like=captures,
        )
        .groupBy(
            *SLICE_KEY,
            F.when(is_correct, "right")
            .when(~is_correct, "wrong")
            .otherwise("unknown")
            .alias("outcome")
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("hot_area").alias("mean_hot_area"),
            F.max("hot_area").alias("max_hot_area"),
        )
    )
