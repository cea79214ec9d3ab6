"""Read and write the `saved_models` table, which passes models from training jobs to scoring jobs."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import FEATURE_WIDTH
from gradeflow.functions.logits import ORDINAL_WIDTH
from gradeflow.operators.extraction import FeatureExtractor
from gradeflow.operators.heads import Head, filter_models_with_valid_head
from gradeflow.sources.output import OutputFolder, create_small_dataframe
from gradeflow.sources.tables import SCHEMAS, read_table

# Placeholder ID for a newly trained model until it is added to a model registry.
NEW_MODEL_ID = 0

# Feature vectors do not record which backbone and preprocessing produced them.
UNKNOWN = "unknown"


def read_ordinal_models(
    spark: SparkSession, models_dir: str, feature_width: Column | int = FEATURE_WIDTH
) -> DataFrame:
    """Read the saved models in `models_dir` that have a valid ordinal head."""
    return filter_models_with_valid_head(
        read_table(spark, models_dir, "saved_models"), [ORDINAL_WIDTH], feature_width
    )


def load_photo_model(
    spark: SparkSession, models_dir: str, backbone_path: str | None = None
) -> tuple[FeatureExtractor, Head]:
    """Load the feature extractor and head of the latest model in `models_dir` that has a valid ordinal head.

    Uses the model's recorded `backbone` unless `backbone_path` is given, in which case only heads matching that
    backbone's feature width are considered. Raises `LookupError` if no model matches.
    """
    width = (
        FeatureExtractor(backbone_path).width()
        if backbone_path
        else F.array_size(F.get("head_weights", 0))
    )
    latest_model = (
        read_ordinal_models(spark, models_dir, width)
        .orderBy(F.desc("saved_at"), F.desc("model_id"))
        .first()
    )
    if latest_model is None:
        raise LookupError(
            f"{models_dir} has no saved model with a fitting ordinal head"
        )
    return FeatureExtractor(
        backbone_path or latest_model.backbone, latest_model.prep
    ), Head.of(latest_model)


def save_model(
    output: OutputFolder,
    head: Head,
    *,
    backbone: str = UNKNOWN,
    prep: str = UNKNOWN,
    mixup: bool = False,
) -> None:
    """Write a head to `saved_models` under its job's name, so the output folder can be used as a `models_dir`."""
    metadata = {
        "model_name": output.job,
        "backbone": backbone,
        "prep": prep,
        "mixup": mixup,
    }
    record = {**head.to_record(), **metadata, "saved_at": datetime.now(UTC)}
    output.save(
        "saved_models.parquet",
        create_small_dataframe(output.spark, [record], SCHEMAS["saved_models"]),
    )
