"""Label loading, validation and splitting helpers shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_A
from gradeflow.functions.grades import is_valid_grade
from gradeflow.operators.confusion import in_dataset
from gradeflow.operators.labels import (
    normalize_labels_a,
    normalize_labels_b,
    flag_file_found,
)
from gradeflow.operators.sampling import EXTERNAL, TRAIN, stratified_split
from gradeflow.sources.tables import read_table
from gradeflow.storage import materialize


def read_labels_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dataset A's labels, normalized to the common schema."""
    return normalize_labels_a(read_table(spark, data_dir, "labels_a"))


def read_labels_b(
    spark: SparkSession, data_dir: str, splits: Sequence[str] | None = None
) -> DataFrame:
    """Read dataset B's labels, normalized to the common schema and optionally filtered to `splits`."""
    labels = normalize_labels_b(read_table(spark, data_dir, "labels_b"))
    return labels if splits is None else labels.filter(F.col("split").isin(*splits))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the labels of both datasets."""
    return read_labels_a(spark, data_dir).unionByName(read_labels_b(spark, data_dir))


def reject_where(labels: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the rejection `reason` on rows matching `condition`, preserving any existing reason."""
    existing_reason = [F.col("reason")] if "reason" in labels.columns else []
    return labels.withColumn(
        "reason", F.coalesce(*existing_reason, F.when(condition, reason))
    )


def validate_labels(
    labels: DataFrame, file_listing: DataFrame | None = None
) -> DataFrame:
    """Flag invalid labels with a rejection `reason`: 'bad_grade', or 'missing_file' if a file listing is given."""
    validated = reject_where(labels, ~is_valid_grade(F.col("diagnosis")), "bad_grade")
    if file_listing is None:
        return validated
    return reject_where(
        flag_file_found(validated, file_listing), ~F.col("file_found"), "missing_file"
    ).drop("file_found")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the labels that passed validation."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def get_rejected_labels(validated: DataFrame) -> DataFrame:
    """Return the labels that failed validation, with their rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "dataset", "row_no", "id_code", "diagnosis", "reason"
    )


def read_validated_labels_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dataset A's labels and flag those with an invalid grade or an image missing from the file listing."""
    return validate_labels(
        read_labels_a(spark, data_dir), read_table(spark, data_dir, "file_listing")
    )


def with_splits(validated: DataFrame, seed: int) -> DataFrame:
    """Return valid labels with a `split`: 'train' or 'val' (deterministic by key) for dataset A, else 'external'."""
    in_domain = in_dataset(DATASET_A)
    external = (
        accepted(validated).filter(~in_domain).withColumn("split", F.lit(EXTERNAL))
    )
    return (
        stratified_split(accepted(validated).filter(in_domain), seed=seed)
        .select(*external.columns)
        .union(external)
    )


def read_training_labels(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Read the labels in dataset A's training split, with the per-grade row count in `split_size`."""
    valid_labels = materialize(accepted(read_validated_labels_a(spark, data_dir)))
    return stratified_split(valid_labels, seed=seed).filter(F.col("split") == TRAIN)
