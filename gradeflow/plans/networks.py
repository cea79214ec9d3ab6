"""End-to-end jobs that compute feature vectors, predicted grades and metrics from raw photos.

They write `image_features` and `model_outputs` tables, so their output folder can be used as the input
folder of the training and metrics jobs.
"""

from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import AUGMENTED_EPOCHS, DATASET_A, SEED
from gradeflow.functions.numeric import all_finite
from gradeflow.operators import confusion
from gradeflow.operators.arrow import repartition_if_needed
from gradeflow.operators.extraction import (
    BLOB_DESCRIPTOR,
    FeatureExtractor,
    extract_network_features,
)
from gradeflow.operators.heads import (
    Head,
    apply_heads,
    head_rejection_reason,
    filter_models_with_valid_head,
    score_with_models,
)
from gradeflow.operators.joins import prefilter_by_keys
from gradeflow.operators.photo_batches import preprocess_photos
from gradeflow.operators.photos import PHOTO_KEY
from gradeflow.operators.ranking import latest_per_key
from gradeflow.operators.sampling import TRAIN
from gradeflow.operators.tensors import CROP_PAD, PAD, PREPARATIONS
from gradeflow.plans.inputs import (
    accepted,
    read_validated_labels_a,
    read_labels,
    read_labels_b,
    validate_labels,
)
from gradeflow.plans.photo_examples import (
    PHOTO_EPOCHS,
    PHOTO_LABEL_COLUMNS,
    train_ordinal_head,
    extract_labelled_vectors,
)
from gradeflow.plans.vectors import MIXUP_RECIPE, LabelledVectors
from gradeflow.sources.models import NEW_MODEL_ID, load_photo_model, save_model
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import conform_to_schema, read_table
from gradeflow.storage import materialize
from gradeflow.training.epochs import epoch_log
from gradeflow.training.photo_epochs import PHOTO_EPOCH_LOG_SCHEMA, train_on_photos


def _as_image_features(vectors: DataFrame, *key_cols: str) -> DataFrame:
    with_metadata = vectors.withColumns(
        {"feature_id": F.xxhash64(*key_cols), "extracted_at": F.current_timestamp()}
    )
    return conform_to_schema(with_metadata, "image_features")


def _as_model_outputs(predictions: DataFrame, *key_cols: str) -> DataFrame:
    with_metadata = predictions.withColumns(
        {
            "output_id": F.xxhash64("model_id", *key_cols),
            "scored_at": F.current_timestamp(),
        }
    )
    return conform_to_schema(with_metadata, "model_outputs")


def _load_labelled_vectors(
    spark: SparkSession, data_dir: str, extractor: FeatureExtractor, seed: int
) -> LabelledVectors:
    validated = read_validated_labels_a(spark, data_dir).unionByName(
        validate_labels(read_labels_b(spark, data_dir))
    )
    return extract_labelled_vectors(
        validated, read_table(spark, data_dir, "photos"), extractor, seed
    )


def _evaluate_saved_model(vectors: LabelledVectors, output: OutputFolder) -> DataFrame:
    """Score all examples with the saved model, write the reports, and return predictions with their split's kappa."""
    extractor, head = load_photo_model(output.spark, output.root)
    examples = vectors.examples.withColumn("true_grade", F.col("diagnosis"))
    predictions = output.save(
        "predictions",
        apply_heads(examples, [head], [*PHOTO_LABEL_COLUMNS, "true_grade"]).withColumn(
            "prep", F.lit(extractor.prep)
        ),
        quarantine=vectors.quarantine,
        **{"image_features.parquet": _as_image_features(examples, "dataset", "row_no")},
    )
    cells = materialize(
        confusion.count_cells(predictions, ["model_id", "dataset", "split"])
    )
    eval_cells = cells.filter(F.col("split") != TRAIN)
    metrics = output.save(
        "metrics",
        confusion.summarize_metrics(cells, ["split"]),
        confusion_matrices=confusion.build_full_matrix(eval_cells, ["split"]),
        kappa_retention=confusion.compare_kappa(eval_cells),
        **{
            "model_outputs.parquet": _as_model_outputs(
                predictions.filter(F.col("split") != TRAIN), "dataset", "row_no"
            )
        },
    )
    # Small enough to broadcast: one row for each of the three splits.
    kappas = F.broadcast(metrics.select("split", "qwk"))
    return (
        predictions.join(kappas, "split")
        .select(*PHOTO_LABEL_COLUMNS, "logits", "prediction", "qwk")
        .drop("id_code")
    )


def grade_photos_with_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    backbone_path: str,
    models_dir: str | None = None,
) -> DataFrame:
    """Run a saved backbone network on all readable photos and score them with every compatible saved head.

    `backbone_path` is the ONNX export of the backbone the heads were trained on. Heads are read from the
    input folder or `models_dir`, and only the preprocessing modes they require are applied. Writes
    `logits`, `model_outputs` (with the grade from each photo's latest label), `rejected_heads`, and
    `<prep>/image_features` for each preprocessing mode.
    """
    output = OutputFolder(spark, output_dir, "grade_photos_with_network")
    saved_models = read_table(spark, models_dir or data_dir, "saved_models")
    is_known_prep = F.col("prep").isin(*PREPARATIONS)
    (preps,) = (
        saved_models.filter(is_known_prep & F.col("head_weights").isNotNull())
        .agg(F.collect_set("prep"))
        .first()
    )
    preps = sorted(preps) or [PAD]

    labels = accepted(validate_labels(read_labels(spark, data_dir))).withColumnRenamed(
        "diagnosis", "true_grade"
    )
    latest_grades = latest_per_key(
        labels.select("file_path", "row_no", "true_grade"), ["file_path"], "row_no"
    ).drop("row_no")
    features = extract_network_features(
        repartition_if_needed(read_table(spark, data_dir, "photos")),
        backbone_path,
        preps,
    )
    vectors = materialize(features.join(latest_grades, "file_path", "left"))
    feature_width = FeatureExtractor(backbone_path).width()

    def score_for_prep(prep: str) -> DataFrame:
        models = filter_models_with_valid_head(
            saved_models, feature_width=feature_width
        ).filter(F.col("prep") == prep)
        valid_vectors = vectors.filter(
            (F.col("prep") == prep) & all_finite(F.col("features"))
        )
        return score_with_models(valid_vectors, models, vectors.columns)

    predictions = reduce(DataFrame.unionByName, map(score_for_prep, preps))
    rejection_reason = F.coalesce(
        head_rejection_reason(feature_width), F.when(~is_known_prep, "unknown_prep")
    )
    logits = output.save(
        "logits",
        predictions.select(
            "model_id",
            *PHOTO_KEY,
            "prep",
            "true_grade",
            "features",
            "logits",
            "prediction",
        ),
        rejected_heads=saved_models.select(
            "model_id", rejection_reason.alias("reason")
        ).dropna(),
        **{
            f"{prep}/image_features.parquet": _as_image_features(
                vectors.filter(F.col("prep") == prep), "file_path"
            )
            for prep in preps
        },
    )
    output.save("model_outputs.parquet", _as_model_outputs(logits, "file_path"))
    return logits


def evaluate_from_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    backbone_path: str | None = None,
    prep: str = PAD,
    epochs: int = PHOTO_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Extract photo features, train an ordinal head on dataset A, and evaluate on held-out A and all of B.

    Features of any dimension come from the ONNX backbone at `backbone_path`, with `prep` as the preprocessing
    mode. Without a backbone, the features are small-spot counts and colour statistics. Dataset A is split
    as in `prepare_training_set`, and dataset B is never used for training.

    Writes `predictions`, `quarantine`, `epoch_log`, `metrics`, `confusion_matrices`, `kappa_retention`, and
    the tables `image_features`, `saved_models` and `model_outputs`. Training rows are excluded from
    `model_outputs` to avoid inflating metrics. Rerunning with the same output folder resumes training.
    """
    output = OutputFolder(spark, output_dir, "evaluate_from_photos")
    extractor = (
        FeatureExtractor(backbone_path, prep) if backbone_path else FeatureExtractor()
    )
    vectors = _load_labelled_vectors(spark, data_dir, extractor, seed)
    train_ordinal_head(vectors, extractor, output, epochs, seed)
    return _evaluate_saved_model(vectors, output)


def train_on_augmented_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    backbone_path: str | None = None,
    prep: str = CROP_PAD,
    epochs: int = AUGMENTED_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Train the ordinal grader on dataset A with augmentation and mixup, and evaluate on held-out A and all of B.

    Each epoch samples batches as in `mixup_training_photos` and applies a fresh flip, rotation, jitter and blur to
    each sample before mixup. Features come from the frozen ONNX backbone at `backbone_path` or the built-in blob
    descriptor. The earliest epoch with the lowest loss on the unaugmented held-out photos is kept.

    Writes the same outputs as `evaluate_from_photos`. `epoch_log` also counts samples and mixup batches, and
    `best_model.json` includes the preprocessing settings. Rerunning with the same output folder resumes training.
    """
    output = OutputFolder(spark, output_dir, "train_on_augmented_photos")
    extractor = FeatureExtractor(backbone_path or BLOB_DESCRIPTOR, prep)
    vectors = _load_labelled_vectors(spark, data_dir, extractor, seed)
    examples_a = vectors.examples.filter(confusion.in_dataset(DATASET_A))
    photos = repartition_if_needed(read_table(spark, data_dir, "photos"))
    train_examples = examples_a.filter(F.col("split") == TRAIN)
    preprocessed = materialize(
        preprocess_photos(
            prefilter_by_keys(photos, train_examples, ["file_path"]), prep
        ).drop("pooled", "settings")
    )

    def save_best_model(coefficients: np.ndarray) -> None:
        save_model(
            output,
            Head(NEW_MODEL_ID, coefficients),
            backbone=extractor.backbone,
            prep=prep,
            mixup=True,
        )

    config = replace(
        MIXUP_RECIPE, epochs=epochs, seed=seed, feature_width=vectors.width
    )
    state = train_on_photos(
        examples_a, preprocessed, extractor, config, output, save_best_model
    )
    output.save("epoch_log", epoch_log(spark, state, PHOTO_EPOCH_LOG_SCHEMA))
    return _evaluate_saved_model(vectors, output)
