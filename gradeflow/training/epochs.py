"""Resumable training loop with per-epoch checkpoints and best-model tracking."""

import json
import math
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gradeflow.operators.confusion import matrix_kappa
from gradeflow.operators.sampling import TRAIN, VAL
from gradeflow.sources.output import OutputFolder, create_small_dataframe
from gradeflow.storage import Journal, HadoopFileClient
from gradeflow.training.blocks import Sums

# JSON-serializable training state with everything needed to run the next epoch.
State = dict[str, Any]

CHECKPOINTS = "checkpoints"
BEST_MODEL_FILE = "best_model.json"
EPOCH_LOG_SCHEMA = (
    "epoch int, train_loss double, train_acc double, train_qwk double, val_loss double, val_acc double, "
    "val_qwk double, improved boolean"
)
EPOCH_HEADS_SCHEMA = (
    "epoch int, n_train bigint, n_val bigint, weights array<array<double>>, bias array<double>, val_loss double, "
    "val_qwk double, best boolean"
)


class CheckpointMismatchError(RuntimeError):
    """Raised when an output folder contains checkpoints from a run with different data or settings."""


def run_resumable_epochs(
    output: OutputFolder,
    signature: Any,
    epochs: int,
    init_state: Callable[[], State],
    run_epoch: Callable[[State, int], State],
    checkpoint_dir: str = CHECKPOINTS,
) -> State:
    """Call `run_epoch` for epochs 1 to `epochs`, resuming from the latest checkpoint, and return the final state.

    `signature` identifies the data and settings. A mismatch raises `CheckpointMismatchError` to avoid mixing two runs.
    """
    journal = Journal(output.spark, output.path(checkpoint_dir))
    last_epoch = max(
        (epoch for epoch in journal.numbers() if epoch <= epochs), default=0
    )
    if last_epoch:
        checkpoint = journal.read(last_epoch)
        if checkpoint["signature"] != json.loads(json.dumps(signature)):
            raise CheckpointMismatchError(
                f"{output.path(checkpoint_dir)} belongs to other data or settings; use a new folder"
            )
    state = checkpoint["state"] if last_epoch else init_state()
    for epoch in range(last_epoch + 1, epochs + 1):
        state = run_epoch(state, epoch)
        journal.append(epoch, {"signature": signature, "state": state})
    return state


def build_log_entry(epoch: int, sums: Sums) -> dict:
    """Compute each split's row count, loss, accuracy and kappa from `Examples.assess` totals; None if undefined."""
    entry = {"epoch": epoch}
    for split in (TRAIN, VAL):
        entry[f"n_{split}"] = int(sums.get(f"{split}_n", 0))
        loss = accuracy = kappa = math.nan
        if f"{split}_n" in sums:
            confusion = sums[f"{split}_confusion"]
            loss = sums[f"{split}_loss"] / sums[f"{split}_weight"]
            accuracy = confusion.trace() / confusion.sum()
            kappa = matrix_kappa(confusion)
        for metric, value in (("loss", loss), ("acc", accuracy), ("qwk", kappa)):
            entry[f"{split}_{metric}"] = None if math.isnan(value) else float(value)
    return entry


def record_epoch(
    output: OutputFolder,
    state: State,
    entry: dict,
    model: dict,
    select_by: str,
    on_best: Callable[[np.ndarray], None] | None = None,
) -> State:
    """Return the state's updated `history` and `best` entry, saving the model if it strictly improves on the best.

    `select_by` is 'val_loss' or 'val_acc'. The model is saved before the epoch's checkpoint, so an interruption
    between the two writes just reruns the epoch. `on_best` is called with the coefficients of each saved model.
    """
    sign = 1 if select_by == "val_acc" else -1
    best, score = state.get("best"), entry[select_by]
    improved = best is None or (
        score is not None and sign * score > sign * best[select_by]
    )
    if improved:
        output.save_json(BEST_MODEL_FILE, {**entry, **model})
        if on_best:
            on_best(np.array(model["coefficients"]))
    return {
        "best": entry if improved else best,
        "history": [*state.get("history", []), entry | {"improved": improved}],
    }


def load_best_model(output: OutputFolder) -> dict:
    """Load the model most recently saved by `record_epoch`."""
    return HadoopFileClient(output.spark).read_json(output.path(BEST_MODEL_FILE))


def epoch_log(
    spark: SparkSession, state: State, schema: str = EPOCH_LOG_SCHEMA
) -> DataFrame:
    """Return the training history as a DataFrame."""
    return create_small_dataframe(spark, state["history"], schema)


def load_epoch_heads(output: OutputFolder, state: State) -> DataFrame:
    """Load each epoch's head from its checkpoint, along with its validation metrics and a `best` flag."""
    journal = Journal(output.spark, output.path(CHECKPOINTS))
    rows = []
    for entry in state.get("history", []):
        head = np.array(journal.read(entry["epoch"])["state"]["coefficients"])
        is_best = entry["epoch"] == state["best"]["epoch"]
        rows.append(
            entry
            | {
                "weights": head[:, :-1].tolist(),
                "bias": head[:, -1].tolist(),
                "best": is_best,
            }
        )
    return create_small_dataframe(output.spark, rows, EPOCH_HEADS_SCHEMA)
