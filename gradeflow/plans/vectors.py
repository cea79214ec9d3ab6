"""Training data for the grader jobs: labels joined to their feature vectors."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import (
    AUGMENTED_EPOCHS,
    DATASET_A,
    FEATURE_WIDTH,
    SEED,
    WEIGHT_DECAY,
)
from gradeflow.functions.numeric import all_finite
from gradeflow.operators.confusion import in_dataset
from gradeflow.operators.heads import Head, attach_vectors
from gradeflow.operators.sampling import TRAIN, VAL
from gradeflow.plans.inputs import (
    accepted,
    reject_where,
    get_rejected_labels,
    with_splits,
)
from gradeflow.sources.models import NEW_MODEL_ID, save_model
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table
from gradeflow.storage import materialize
from gradeflow.training.epochs import load_epoch_heads
from gradeflow.training.graders import TrainingConfig, train_grader
from gradeflow.training.layers import ReluLayer

LABEL_COLUMNS = ("dataset", "row_no", "diagnosis", "split")
STAGE_WEIGHTED_RECIPE = TrainingConfig(
    10, "val_loss", stage_weighted=True, weight_decay=WEIGHT_DECAY
)
MIXUP_RECIPE = replace(
    STAGE_WEIGHTED_RECIPE, epochs=AUGMENTED_EPOCHS, mixup=True, plain_val_loss=True
)


def read_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dataset A's rows from the `image_features` table."""
    return read_table(spark, data_dir, "image_features").filter(in_dataset(DATASET_A))


def get_most_common_width(features: DataFrame) -> int:
    """Return the most common length among finite vectors, choosing the smallest on ties."""
    lengths = features.filter(all_finite(F.col("features"))).select(
        F.array_size("features").alias("length")
    )
    return lengths.agg(F.mode("length", deterministic=True)).first()[0] or FEATURE_WIDTH


@dataclass(frozen=True)
class LabelledVectors:
    """Labelled `examples` (`LABEL_COLUMNS` plus `features` of length `width`) and rejected labels in `quarantine`."""

    examples: DataFrame
    quarantine: DataFrame
    width: int

    @classmethod
    def of(
        cls, validated: DataFrame, features: DataFrame, width: int, seed: int = SEED
    ) -> "LabelledVectors":
        """Split validated labels by key alone, then join their feature vectors and quarantine unmatched labels."""
        validated = materialize(validated)
        labels = with_splits(validated, seed).select(*LABEL_COLUMNS, "id_code")
        joined = attach_vectors(labels, features, width, keys_like=validated)
        joined = materialize(
            reject_where(joined, F.col("features").isNull(), "no_vector")
        )
        return cls(
            accepted(joined),
            get_rejected_labels(validated).unionByName(get_rejected_labels(joined)),
            width,
        )

    def train_by_epoch(
        self,
        output: OutputFolder,
        epochs: int = STAGE_WEIGHTED_RECIPE.epochs,
        seed: int = SEED,
        layer: ReluLayer | None = None,
    ) -> DataFrame:
        """Train the stage-weighted ordinal head, then save and return the per-epoch heads (none if a split is empty).

        The head is trained on the raw feature vectors, or on the output of a frozen `layer` if one is given.
        """
        width = layer.width if layer else self.width
        config = replace(
            STAGE_WEIGHTED_RECIPE,
            epochs=epochs,
            seed=seed,
            feature_width=width,
            plain_val_loss=True,
        )
        (splits,) = self.examples.agg(F.collect_set("split")).first()

        def save_best(coefficients: np.ndarray) -> None:
            save_model(output, Head(NEW_MODEL_ID, coefficients))

        state = (
            train_grader(self.examples, config, output, save_best, layer)
            if {TRAIN, VAL} <= set(splits)
            else {}
        )
        return output.save(
            "epochs", load_epoch_heads(output, state), quarantine=self.quarantine
        )
