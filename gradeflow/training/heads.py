"""Fit an ordinal head to convergence and fine-tune saved heads on another dataset."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gradeflow.operators.arrow import as_matrix
from gradeflow.operators.confusion import build_confusion_matrix, matrix_kappa
from gradeflow.operators.heads import Head, add_bias_column
from gradeflow.operators.labels import B_SPLITS
from gradeflow.sources.output import OutputFolder
from gradeflow.training.blocks import Blocks, Sums, filter_by_split
from gradeflow.training.epochs import State, run_resumable_epochs
from gradeflow.training.losses import OrdinalLoss
from gradeflow.training.quasi_newton import (
    LbfgsOptimizer,
    SumsFunction,
    NewtonOptimizer,
)

# A fit has converged when the predicted improvement from a full step is below this tolerance.
IMPROVEMENT_TOLERANCE = 1e-14
MAX_PASSES = 500
# Up to this feature width, the Hessians take at most about 8 MB per task.
MAX_HESSIAN_WIDTH = 512
# An L-BFGS fit is accepted only if its gradient bounds the optimality gap within this tolerance.
OPTIMALITY_GAP_TOLERANCE = 1e-9
# L-BFGS stops early if that bound has not halved over this many consecutive passes.
MAX_STALLED_PASSES = 30


def _compute_fit_sums(
    loss: OrdinalLoss, measure: SumsFunction, coefficients: np.ndarray, block: pa.Table
) -> Sums:
    inputs = add_bias_column(as_matrix(block["features"]))
    terms = loss.terms(inputs @ coefficients.T, loss.targets(block["grade"].to_numpy()))
    # Undo the loss's averaging over thresholds, since each threshold is optimized independently here.
    weights = np.full(len(inputs), float(loss.width))
    return {
        "n": len(inputs),
        "cost": weights @ terms.cost,
        **measure(inputs, terms, weights),
    }


class _DescentState(NamedTuple):
    coefficients: np.ndarray
    objective: np.ndarray
    gradient: np.ndarray
    is_at_rest: bool


def _run_descent(
    blocks: Blocks,
    loss: OrdinalLoss,
    weight_decay: float,
    optimizer: NewtonOptimizer | LbfgsOptimizer,
) -> _DescentState:
    """Minimize each threshold's objective from zero coefficients, halving and retrying steps that fail to lower it."""
    coefficients, best_gradient, step = np.zeros((3, loss.width, blocks.width + 1))
    objective, predicted_gain = np.full((2, loss.width), math.inf)
    min_sq_norms = []
    for _ in range(MAX_PASSES):
        trial = coefficients + step
        sums = blocks.sum(
            partial(_compute_fit_sums, loss, optimizer.measure(), trial), optimizer.side
        )
        means = {name: total / sums["n"] for name, total in sums.items()}
        value = means["cost"] + weight_decay / 2 * (trial**2).sum(axis=1)
        gradient = means["gradient"] + weight_decay * trial
        improved = value < objective
        next_step = optimizer.plan(trial, gradient, means, improved)
        coefficients[improved], objective[improved], best_gradient[improved] = (
            trial[improved],
            value[improved],
            gradient[improved],
        )
        step = np.where(improved[:, None], next_step, step / 2)
        predicted_gain = np.where(
            improved, -(next_step * gradient).sum(axis=1) / 2, predicted_gain / 2
        )
        min_sq_norms.append(
            min([np.square(best_gradient).sum(axis=1).max(), *min_sq_norms[-1:]])
        )
        has_stalled = (
            len(min_sq_norms) > MAX_STALLED_PASSES
            and min_sq_norms[-1] > min_sq_norms[-1 - MAX_STALLED_PASSES] / 2
        )
        if predicted_gain.max() < IMPROVEMENT_TOLERANCE or (
            has_stalled and isinstance(optimizer, LbfgsOptimizer)
        ):
            break
    return _DescentState(
        coefficients,
        objective,
        best_gradient,
        predicted_gain.max() < IMPROVEMENT_TOLERANCE,
    )


def fit_to_convergence(
    blocks: Blocks, loss: OrdinalLoss, weight_decay: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize each threshold's mean loss plus weight_decay / 2 * ||w||^2 and return the coefficients and minima.

    All four thresholds are fitted together, with one pass over the data per trial step. Narrow heads use Newton's
    method and wide heads use L-BFGS. The optimality gap is at most ||gradient||^2 / (2 * weight_decay). If this bound
    exceeds the tolerance after L-BFGS (e.g. when one very large vector dominates), the fit falls back to Newton.
    """
    if blocks.width > MAX_HESSIAN_WIDTH:
        fit = _run_descent(
            blocks,
            loss,
            weight_decay,
            LbfgsOptimizer(loss.width, blocks.width, weight_decay),
        )
        if (
            np.square(fit.gradient).sum(axis=1).max()
            <= 2 * weight_decay * OPTIMALITY_GAP_TOLERANCE
        ):
            return fit.coefficients, fit.objective
    fit = _run_descent(
        blocks, loss, weight_decay, NewtonOptimizer(blocks.width, weight_decay)
    )
    if not fit.is_at_rest:
        raise ArithmeticError(f"the fit did not converge in {MAX_PASSES} passes")
    return fit.coefficients, fit.objective


def _compute_adaptation_sums(coefficients: np.ndarray, block: pa.Table) -> Sums:
    """Compute the row count and each head's summed loss, gradient and confusion matrix per split of dataset B."""
    loss, sums = OrdinalLoss(), {}
    for split in B_SPLITS:
        rows = filter_by_split(block, split)
        if not rows:
            continue
        inputs = add_bias_column(as_matrix(rows["features"]))
        grades = rows["grade"].to_numpy()
        targets, head_sums = loss.targets(grades), []
        for head in coefficients:
            logits = inputs @ head.T
            terms = loss.terms(logits, targets)
            head_sums.append(
                (
                    terms.cost.sum(),
                    terms.slope.T @ inputs,
                    build_confusion_matrix(grades, loss.predict(logits)),
                )
            )
        sums[f"{split}_n"] = len(grades)
        sums[f"{split}_loss"], sums[f"{split}_gradient"], sums[f"{split}_confusion"] = (
            map(np.stack, zip(*head_sums))
        )
    return sums


def adapt_heads(
    blocks: Blocks,
    heads: Sequence[Head],
    epochs: int,
    step_size: float,
    output: OutputFolder,
) -> tuple[list[Head], list[dict]]:
    """Fine-tune ordinal heads with full-batch gradient descent on the 'train' split, sharing each pass across heads.

    Returns the adapted heads and a history of both splits' loss and the 'test' kappa per head and epoch, from epoch 0.
    """

    def run_pass(coefficients: np.ndarray, epoch: int, history: list[dict]) -> State:
        sums = blocks.sum(
            partial(_compute_adaptation_sums, coefficients),
            math.isqrt(coefficients.size),
        )
        metrics = {"train_loss": sums["train_loss"] / sums["train_n"]}
        if "test_n" in sums:
            metrics["test_loss"] = sums["test_loss"] / sums["test_n"]
            metrics["test_qwk"] = matrix_kappa(sums["test_confusion"])
        entries = [
            {"model_id": head.model_id, "epoch": epoch}
            | {
                name: float(values[index])
                for name, values in metrics.items()
                if not np.isnan(values[index])
            }
            for index, head in enumerate(heads)
        ]
        gradient = sums["train_gradient"] / sums["train_n"]
        return {
            "coefficients": coefficients.tolist(),
            "gradient": gradient.tolist(),
            "history": history + entries,
        }

    def run_epoch(state: State, epoch: int) -> State:
        return run_pass(
            np.array(state["coefficients"]) - step_size * np.array(state["gradient"]),
            epoch,
            state["history"],
        )

    initial_coefs = np.stack([head.coefficients for head in heads])
    signature = [
        step_size,
        [head.model_id for head in heads],
        initial_coefs.tolist(),
        blocks.census.groups,
    ]
    checkpoint_dir = f"checkpoints/from_model_{heads[0].model_id}"
    state = run_resumable_epochs(
        output,
        signature,
        epochs,
        lambda: run_pass(initial_coefs, 0, []),
        run_epoch,
        checkpoint_dir,
    )
    adapted_heads = [
        Head(head.model_id, np.array(values))
        for head, values in zip(heads, state["coefficients"])
    ]
    return adapted_heads, state["history"]
