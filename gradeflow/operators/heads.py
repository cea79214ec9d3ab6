"""Feature vector validation, and scoring with the linear heads of saved models."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from gradeflow.constants import FEATURE_WIDTH, IMAGE_KEY
from gradeflow.functions.logits import LOGIT_WIDTHS, prediction
from gradeflow.functions.numeric import (
    all_finite,
    is_finite_vector,
    vector_validation_error,
)
from gradeflow.operators.arrow import as_lists, as_matrix
from gradeflow.operators.joins import salted_join
from gradeflow.operators.ranking import latest_per_key

# With 32 features, this many heads take about 1 MB. Larger model registries are processed in multiple passes.
HEADS_PER_PASS = 1000


@dataclass(frozen=True)
class Head:
    """A model's final linear layer. Each logit has one row of feature weights followed by the bias."""

    model_id: int
    coefficients: np.ndarray

    @classmethod
    def of(cls, model: Row) -> "Head":
        """Build a head from a row of the `saved_models` table."""
        return cls(
            model.model_id, np.column_stack([model.head_weights, model.head_bias])
        )

    def to_record(self) -> dict:
        """Serialize the head to fields of the `saved_models` table."""
        weights = self.coefficients[:, :-1].tolist()
        bias = self.coefficients[:, -1].tolist()
        return {"model_id": self.model_id, "head_weights": weights, "head_bias": bias}


def add_bias_column(features: np.ndarray) -> np.ndarray:
    """Append a column of ones to a feature matrix for the bias term."""
    return np.column_stack([features, np.ones(len(features))])


def filter_valid_vectors(features: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Return rows whose `features` contain exactly `width` finite values."""
    return features.filter(is_finite_vector(F.col("features"), width))


def rejected_vectors(features: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Return rows whose `features` fail validation, with the rejection `reason`."""
    vector = F.col("features")
    reason = F.concat(F.lit("features_"), vector_validation_error(vector, width))
    return features.filter(~is_finite_vector(vector, width)).withColumn(
        "reason", reason
    )


def get_latest_vectors(features: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Return the `feature_id` and `features` of the latest valid vector for each image."""
    return latest_per_key(
        filter_valid_vectors(features, width).select(
            *IMAGE_KEY, "feature_id", "features"
        ),
        IMAGE_KEY,
        "feature_id",
    )


def attach_vectors(
    labels: DataFrame,
    features: DataFrame,
    width: int = FEATURE_WIDTH,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join each label to its image's latest valid `features`, null if there are none. See `salted_join`."""
    vectors = get_latest_vectors(features, width).drop("feature_id")
    return salted_join(
        labels, vectors, IMAGE_KEY, "left", spread_by=["row_no"], keys_like=keys_like
    )


def flag_has_vector(
    labels: DataFrame, features: DataFrame, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Add a `has_vector` flag for whether each label's image has a valid vector. The vectors are not shuffled."""
    images = (
        filter_valid_vectors(features, width)
        .select(*IMAGE_KEY, F.lit(True).alias("has_vector"))
        .distinct()
    )
    return salted_join(labels, images, IMAGE_KEY, "left", spread_by=["row_no"]).fillna(
        False, "has_vector"
    )


def head_rejection_reason(feature_width: Column | int = FEATURE_WIDTH) -> Column:
    """Return why a saved model's head is invalid ('no_head', 'wrong_shape' or 'not_finite'), or null if it is valid."""
    weights = F.col("head_weights")
    bias = F.col("head_bias")
    has_valid_shape = (
        F.array_size(weights).isin(*LOGIT_WIDTHS)
        & (F.array_size(bias) == F.array_size(weights))
        & F.forall(weights, lambda row: F.array_size(row) == feature_width)
    )
    return (
        F.when(weights.isNull() & bias.isNull(), "no_head")
        .when(~has_valid_shape.eqNullSafe(True), "wrong_shape")
        .when(~all_finite(F.concat(F.flatten(weights), bias)), "not_finite")
    )


def filter_models_with_valid_head(
    saved_models: DataFrame,
    logit_widths: Sequence[int] = LOGIT_WIDTHS,
    feature_width: Column | int = FEATURE_WIDTH,
) -> DataFrame:
    """Return saved models with a valid head whose number of logits is in `logit_widths`."""
    return saved_models.filter(
        head_rejection_reason(feature_width).isNull()
        & F.array_size("head_bias").isin(*logit_widths)
    )


def iter_head_pages(models: DataFrame) -> Iterator[list[Head]]:
    """Yield heads from `filter_models_with_valid_head` output in pages of bounded size, ordered by `model_id`."""
    remaining = models = models.select("model_id", "head_weights", "head_bias")
    while page := remaining.orderBy("model_id").take(HEADS_PER_PASS):
        yield [Head.of(model) for model in page]
        if len(page) < HEADS_PER_PASS:
            return
        remaining = models.filter(F.col("model_id") > page[-1].model_id)


def apply_heads(
    vectors: DataFrame, heads: Sequence[Head], keep: Sequence[str]
) -> DataFrame:
    """Score each valid vector with each head, returning the `keep` columns, `model_id`, `logits` and `prediction`.

    The heads are serialized in the task closure and applied to each batch of vectors,
    so no join or shuffle is needed.
    """
    keep_schema = vectors.select(*keep).schema
    schema = StructType(
        [
            *keep_schema,
            StructField("model_id", LongType()),
            StructField("logits", ArrayType(DoubleType())),
        ]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = add_bias_column(as_matrix(batch["features"]))
            for head in heads:
                # Unlike matmul, einsum gives bitwise-identical logits regardless of how vectors are batched.
                logits = np.einsum("ij,kj->ik", inputs, head.coefficients)
                scores = [
                    pa.array(np.full(len(inputs), head.model_id)),
                    as_lists(logits),
                ]
                yield pa.record_batch(
                    [*batch.select(keep_schema.names).columns, *scores],
                    names=schema.names,
                )

    projected = vectors.select(*dict.fromkeys([*keep, "features"]))
    return projected.mapInArrow(score_batches, schema).withColumn(
        "prediction", prediction(F.col("logits"))
    )


def score_with_models(
    vectors: DataFrame, models: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Run `apply_heads` on each page of models from `filter_models_with_valid_head` and union the results."""
    scored_pages = [
        apply_heads(vectors, page, keep) for page in iter_head_pages(models)
    ]
    return (
        reduce(DataFrame.unionByName, scored_pages)
        if scored_pages
        else apply_heads(vectors.limit(0), [], keep)
    )
