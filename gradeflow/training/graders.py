"""Train a linear grader on feature vectors for a fixed number of epochs and keep the best model.

Mini-batch gradient descent would require cluster-wide synchronization every 32 rows. Instead, each epoch is
a single pass that evaluates the current weights on both splits and aggregates the gradient and curvature for
one damped Newton step. This converges within the same 10 to 15 epochs, regardless of the row count.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import FEATURE_WIDTH, GRADES, SEED
from gradeflow.operators.arrow import as_matrix
from gradeflow.operators.balance import class_weights, threshold_weights
from gradeflow.operators.heads import add_bias_column
from gradeflow.operators.sampling import TRAIN, VAL
from gradeflow.sources.output import OutputFolder
from gradeflow.training.blocks import Blocks, Census, Sums, filter_by_split
from gradeflow.training.epochs import (
    State,
    build_log_entry,
    record_epoch,
    run_resumable_epochs,
)
from gradeflow.training.examples import Examples
from gradeflow.training.layers import ReluLayer
from gradeflow.training.losses import OrdinalLoss, SoftmaxLoss
from gradeflow.training.mixed_epochs import MixupEpochs
from gradeflow.training.newton import Optimizer, compute_curvature_sums


@dataclass(frozen=True)
class TrainingConfig:
    """Grader hyperparameters. Training is class-balanced, as is the validation loss unless `plain_val_loss` is set."""

    epochs: int
    select_by: str
    ordinal: bool = True
    stage_weighted: bool = False
    mixup: bool = False
    weight_decay: float = 0.0
    seed: int = SEED
    feature_width: int = FEATURE_WIDTH
    plain_val_loss: bool = False

    def settings(self) -> dict:
        """Return the settings that must match to resume a run. `epochs` is excluded so that a run can be extended."""
        return {name: value for name, value in asdict(self).items() if name != "epochs"}


@dataclass(frozen=True)
class Objective:
    """The loss for a training config, with class weights derived from each split's grade counts."""

    recipe: TrainingConfig
    loss: OrdinalLoss | SoftmaxLoss
    grade_weights: dict[str, np.ndarray]
    layer: ReluLayer | None = None

    @classmethod
    def of(
        cls,
        config: TrainingConfig,
        counts: dict[str, dict[int, int]],
        layer: ReluLayer | None = None,
    ) -> "Objective":
        """Build the objective from row counts per split and grade."""
        positive_weights = (
            threshold_weights(counts[TRAIN])
            if config.stage_weighted and counts[TRAIN]
            else 1.0
        )
        loss = OrdinalLoss(positive_weights) if config.ordinal else SoftmaxLoss()
        weights = {
            split: class_weights(grade_counts) for split, grade_counts in counts.items()
        }
        return cls(
            config,
            loss,
            weights | ({VAL: np.ones(len(GRADES))} if config.plain_val_loss else {}),
            layer,
        )

    def measure(
        self, coefficients: np.ndarray, directions: np.ndarray, block: pa.Table
    ) -> Sums:
        """Compute a block's loss and accuracy sums per split, plus `compute_curvature_sums` for its training rows."""
        sums = {}
        for split, grade_weights in self.grade_weights.items():
            rows = filter_by_split(block, split)
            if not rows:
                continue
            grades = rows["grade"].to_numpy()
            vectors = as_matrix(rows["features"])
            inputs = (
                self.layer.head_inputs(vectors)
                if self.layer
                else add_bias_column(vectors)
            )
            if split == TRAIN and self.recipe.mixup:
                examples = Examples(
                    inputs, as_matrix(rows["targets"]), grades, np.ones(len(grades))
                )
            else:
                examples = Examples(
                    inputs, self.loss.targets(grades), grades, grade_weights[grades]
                )
            split_sums, terms = examples.assess(
                self.loss, examples.inputs @ coefficients.T, split
            )
            sums |= split_sums
            if split == TRAIN:
                sums |= compute_curvature_sums(
                    examples.inputs, terms, examples.weights, directions
                )
        return sums


def train_grader(
    examples: DataFrame,
    config: TrainingConfig,
    output: OutputFolder,
    on_best: Callable[[np.ndarray], None] | None = None,
    layer: ReluLayer | None = None,
) -> State:
    """Train on the `features` and `diagnosis` columns of a `stratified_split` and return the final checkpoint state.

    Checkpoints and the best model are written to `output`; `on_best` receives each new best model's coefficients.
    If a frozen `layer` is given, the head is trained on its activations and `config.feature_width` must be its width.
    """
    df = examples.select(
        "row_no", "split", F.col("diagnosis").alias("grade"), "features"
    )
    if config.mixup:
        dataset, fingerprint = MixupEpochs(
            df, config.epochs + 1, config.seed
        ), Census.of(df)
    else:
        dataset = Blocks(df, "row_no", config.feature_width)
        fingerprint = dataset.census
    objective = Objective.of(
        config,
        {split: fingerprint.grade_counts(split) for split in (TRAIN, VAL)},
        layer,
    )

    def run_pass(
        coefficients: np.ndarray, epoch: int, optimizer: Optimizer
    ) -> tuple[dict, Optimizer]:
        compute_sums = partial(objective.measure, coefficients, optimizer.directions)
        # The pass that evaluates an epoch also computes the step for the next epoch.
        sums = (
            dataset.sum(compute_sums, epoch + 1)
            if config.mixup
            else dataset.sum(compute_sums)
        )
        return build_log_entry(epoch, sums), optimizer.planned(
            coefficients, sums, config.weight_decay
        )

    def init_state() -> State:
        optimizer = Optimizer.start(objective.loss.width, config.feature_width)
        zeros = np.zeros_like(optimizer.step)
        for _ in range(1 if optimizer.spans_everything else 2):
            _, optimizer = run_pass(zeros, 0, optimizer)
        return {"coefficients": zeros.tolist(), "optimizer": optimizer.to_record()}

    def run_epoch(state: State, epoch: int) -> State:
        optimizer = Optimizer.from_record(state["optimizer"])
        coefficients = optimizer.moved(np.array(state["coefficients"]))
        entry, optimizer = run_pass(coefficients, epoch, optimizer)
        model = {"coefficients": coefficients.tolist()}
        progress = record_epoch(output, state, entry, model, config.select_by, on_best)
        return model | {"optimizer": optimizer.to_record()} | progress

    signature = [
        config.settings(),
        fingerprint.groups,
        *([layer.digest] if layer else []),
    ]
    return run_resumable_epochs(output, signature, config.epochs, init_state, run_epoch)
