"""Pairwise agreement metrics between models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import GRADES, IMAGE_KEY
from gradeflow.functions.agreement import kappa_from_sums

_KAPPA_SUMS = ("n", "sum_x", "sum_y", "sum_xy", "sum_squares")
_PAIR_SUMS_SCHEMA = "dataset string, " + ", ".join(
    f"{name} bigint" for name in ("model_low", "model_high", *_KAPPA_SUMS, "n_equal")
)


def _compute_pair_sums(predictions_by_image: pa.Array) -> dict[str, np.ndarray]:
    """Compute partial sums for agreement and kappa for every pair of models with an image in common."""
    flattened = pc.list_flatten(predictions_by_image)
    models, model_idx = np.unique(
        flattened.field("model_id").to_numpy(), return_inverse=True
    )
    grades = np.full((len(predictions_by_image), len(models)), np.nan)
    grades[pc.list_parent_indices(predictions_by_image).to_numpy(), model_idx] = (
        flattened.field("prediction").to_numpy()
    )
    has_grade = np.isfinite(grades).astype(np.float64)
    values = np.nan_to_num(grades)
    sums = values.T @ has_grade
    squares = (values**2).T @ has_grade
    grade_masks = [(grades == grade).astype(np.float64) for grade in GRADES]
    matrices = {
        "n": has_grade.T @ has_grade,
        "sum_x": sums,
        "sum_y": sums.T,
        "sum_xy": values.T @ values,
        "sum_squares": squares + squares.T,
        "n_equal": sum(mask.T @ mask for mask in grade_masks),
    }
    low, high = np.nonzero(np.triu(matrices["n"], 1))
    pair_sums = {
        name: matrix[low, high].astype(np.int64) for name, matrix in matrices.items()
    }
    return {"model_low": models[low], "model_high": models[high], **pair_sums}


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dataset in pc.unique(batch["dataset"]):
            sums = _compute_pair_sums(
                batch["ballot"].filter(pc.equal(batch["dataset"], dataset))
            )
            yield pa.record_batch(
                {"dataset": pa.repeat(dataset, len(sums["n"])), **sums}
            )


def pairwise_agreement(predictions: DataFrame) -> DataFrame:
    """Compute the shared image count, agreement rate and quadratic weighted kappa per dataset and model pair.

    `predictions` has one row per model and image. A self-join would produce a row for every image and
    model pair. Instead, each batch of images is pivoted into an image-by-model matrix, and matrix
    multiplication gives the sums for all pairs at once.
    """
    predictions_by_image = (
        predictions.groupBy(*IMAGE_KEY)
        .agg(F.collect_list(F.struct("model_id", "prediction")).alias("ballot"))
        .filter(F.array_size("ballot") > 1)
        .select("dataset", "ballot")
    )
    return (
        predictions_by_image.mapInArrow(_sum_batches, _PAIR_SUMS_SCHEMA)
        .groupBy("dataset", "model_low", "model_high")
        .agg(
            F.sum("n").alias("n_images"),
            (F.sum("n_equal") / F.sum("n")).alias("agreement"),
            kappa_from_sums(*map(F.sum, _KAPPA_SUMS)).alias("qwk"),
        )
    )
