"""Feature extraction and head training for labelled photos, shared by batch and streaming jobs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_A, WEIGHT_DECAY
from gradeflow.functions.numeric import all_finite
from gradeflow.operators.arrow import repartition_if_needed
from gradeflow.operators.confusion import in_dataset
from gradeflow.operators.extraction import FeatureExtractor
from gradeflow.operators.heads import Head
from gradeflow.operators.joins import salted_join, prefilter_by_keys
from gradeflow.plans.inputs import (
    accepted,
    reject_where,
    get_rejected_labels,
    with_splits,
)
from gradeflow.plans.vectors import LabelledVectors
from gradeflow.sources.models import NEW_MODEL_ID, save_model
from gradeflow.sources.output import OutputFolder
from gradeflow.storage import materialize
from gradeflow.training.epochs import epoch_log, load_best_model
from gradeflow.training.graders import TrainingConfig, train_grader

PHOTO_EPOCHS = 15
PHOTO_LABEL_COLUMNS = (
    "dataset",
    "row_no",
    "id_code",
    "file_path",
    "diagnosis",
    "split",
)


def extract_labelled_vectors(
    validated: DataFrame, photos: DataFrame, extractor: FeatureExtractor, seed: int
) -> LabelledVectors:
    """Split validated labels and join them to their photo features, quarantining those without a readable photo."""
    validated = materialize(validated)
    labels = materialize(with_splits(validated, seed).select(*PHOTO_LABEL_COLUMNS))
    vectors = extractor.features(
        prefilter_by_keys(repartition_if_needed(photos), labels, ["file_path"]),
        ["file_path"],
    )
    joined = salted_join(labels, vectors, ["file_path"], "left", spread_by=["row_no"])
    joined = reject_where(joined, F.col("features").isNull(), "no_photo")
    joined = materialize(
        reject_where(joined, ~all_finite(F.col("features")), "features_not_finite")
    )
    return LabelledVectors(
        accepted(joined),
        get_rejected_labels(validated).unionByName(get_rejected_labels(joined)),
        extractor.width(),
    )


def train_ordinal_head(
    vectors: LabelledVectors,
    extractor: FeatureExtractor,
    output: OutputFolder,
    epochs: int,
    seed: int,
) -> None:
    """Train an ordinal head on dataset A, resuming from any checkpoint, and save the best head and `epoch_log`."""
    config = TrainingConfig(
        epochs,
        "val_loss",
        weight_decay=WEIGHT_DECAY,
        seed=seed,
        feature_width=vectors.width,
    )
    state = train_grader(vectors.examples.filter(in_dataset(DATASET_A)), config, output)
    output.save("epoch_log", epoch_log(output.spark, state))
    head = Head(NEW_MODEL_ID, np.array(load_best_model(output)["coefficients"]))
    save_model(output, head, backbone=extractor.backbone, prep=extractor.prep)
