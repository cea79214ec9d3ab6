"""Train a head on photos, with fresh sampling, augmentation and mixup in every epoch.

The backbone is frozen, so one parallel job extracts the feature vectors for an epoch's batches, and the head then
takes a Newton step on them. Image tensors are never persisted or shuffled.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import BATCH_SIZE
from gradeflow.functions.grades import decode_thresholds
from gradeflow.functions.numeric import all_finite
from gradeflow.operators import tensors
from gradeflow.operators.extraction import FeatureExtractor, load_network
from gradeflow.operators.photo_batches import (
    sample_batches,
    map_mixup_batches,
    with_augmentation,
)
from gradeflow.operators.sampling import TRAIN, VAL
from gradeflow.sources.output import OutputFolder
from gradeflow.storage import materialize
from gradeflow.training.blocks import Blocks, Census, Sums, merge_sums, tree_sum
from gradeflow.training.epochs import (
    EPOCH_LOG_SCHEMA,
    State,
    build_log_entry,
    record_epoch,
    run_resumable_epochs,
)
from gradeflow.training.graders import Objective, TrainingConfig
from gradeflow.training.newton import Optimizer

PHOTO_EPOCH_LOG_SCHEMA = f"{EPOCH_LOG_SCHEMA}, n_draws bigint, n_mixed_batches bigint"

# Number of epochs per feature extraction job. Limits both the shuffle size and the work lost to an interruption.
EPOCHS_PER_JOB = 5


class PhotoEpochs:
    """Feature vectors for each epoch's augmented mixup batches, extracted lazily."""

    def __init__(
        self,
        train_df: DataFrame,
        preprocessed: DataFrame,
        backbone: str,
        config: TrainingConfig,
    ):
        self._draws = with_augmentation(
            materialize(sample_batches(train_df, config.epochs, seed=config.seed)),
            config.seed,
        )
        self._prepared = preprocessed
        self._load = partial(load_network, backbone)
        self._epochs, self._rows = range(0), None

    def _extract(self, epochs: range) -> DataFrame:
        samples = self._draws.filter(F.col("epoch").isin(*epochs))
        keep_columns = ["epoch", "draw_no", "mixed", "soft_thresholds"]
        features_df = map_mixup_batches(
            samples, self._prepared, self._load, "features", keep_columns
        ).select(
            "epoch",
            # Samples without a finite feature vector are counted but not assigned to a split.
            F.when(all_finite(F.col("features")), TRAIN).otherwise("").alias("split"),
            decode_thresholds(F.col("soft_thresholds")).alias("grade"),
            "features",
            F.col("soft_thresholds").alias("targets"),
            (F.col("mixed") & (F.col("draw_no") % BATCH_SIZE == 0)).alias(
                "opens_mixed_batch"
            ),
        )
        return OutputFolder(features_df.sparkSession, None, "photo_epochs").save(
            "rows", features_df, "epoch"
        )

    def sum(self, map_fn: Callable[[pa.Table], Sums], epoch: int) -> Sums:
        """Apply `map_fn` to one epoch's rows and sum the results, adding `n_draws` and `n_mixed_batches` counts."""

        def compute_sums(rows: pa.Table) -> Sums:
            return map_fn(rows) | {
                "n_draws": len(rows),
                "n_mixed_batches": pc.sum(rows["opens_mixed_batch"]).as_py(),
            }

        if epoch not in self._epochs:
            self._epochs = range(epoch, epoch + EPOCHS_PER_JOB)
            self._rows = self._extract(self._epochs)
        epoch_df = self._rows.filter(F.col("epoch") == epoch)
        return tree_sum(
            epoch_df,
            lambda batches: merge_sums(
                compute_sums(pa.table(batch)) for batch in batches
            ),
        )


def train_on_photos(
    examples: DataFrame,
    preprocessed: DataFrame,
    extractor: FeatureExtractor,
    config: TrainingConfig,
    output: OutputFolder,
    on_best: Callable[[np.ndarray], None],
) -> State:
    """Train with mixup on the `preprocess_photos` output for the 'train' split and return the final checkpoint state.

    The examples' `features`, extracted from unaugmented photos, are only used for validation and to fingerprint the
    data when resuming. Checkpoints and the best model, with its preprocessing settings, are written to `output`.
    """
    df = examples.select(
        "row_no", "split", F.col("diagnosis").alias("grade"), "features"
    )
    fingerprint = Census.of(df)
    val_blocks = Blocks(
        df.filter(F.col("split") == VAL), "row_no", config.feature_width
    )
    train_dataset = PhotoEpochs(
        examples.filter(F.col("split") == TRAIN),
        preprocessed,
        extractor.backbone,
        config,
    )
    objective = Objective.of(
        config, {split: fingerprint.grade_counts(split) for split in (TRAIN, VAL)}
    )
    settings = {"backbone": extractor.backbone, **tensors.settings_of(extractor.prep)}

    def run_pass(
        coefficients: np.ndarray, optimizer: Optimizer, epoch: int
    ) -> tuple[Sums, Optimizer]:
        sums = train_dataset.sum(
            partial(objective.measure, coefficients, optimizer.directions), epoch
        )
        return sums, optimizer.planned(coefficients, sums, config.weight_decay)

    def init_state() -> State:
        optimizer = Optimizer.start(objective.loss.width, config.feature_width)
        zeros = np.zeros_like(optimizer.step)
        optimizer = (
            optimizer
            if optimizer.spans_everything
            else run_pass(zeros, optimizer, 1)[1]
        )
        return {"coefficients": zeros.tolist(), "optimizer": optimizer.to_record()}

    def run_epoch(state: State, epoch: int) -> State:
        prev_coefficients = np.array(state["coefficients"])
        sums, optimizer = run_pass(
            prev_coefficients, Optimizer.from_record(state["optimizer"]), epoch
        )
        coefficients = optimizer.moved(prev_coefficients)
        sums |= val_blocks.sum(
            partial(objective.measure, coefficients, optimizer.directions)
        )
        entry = build_log_entry(epoch, sums) | {
            name: sums.get(name, 0) for name in ("n_draws", "n_mixed_batches")
        }
        model = {"coefficients": coefficients.tolist()}
        progress = record_epoch(
            output,
            state,
            entry,
            model | {"settings": settings},
            config.select_by,
            on_best,
        )
        return model | {"optimizer": optimizer.to_record()} | progress

    return run_resumable_epochs(
        output,
        [config.settings(), settings, fingerprint.groups],
        config.epochs,
        init_state,
        run_epoch,
    )
