"""Fit a model's decision cutoffs or temperature to its logged logits in a single pass over the log.

Both searches are iterative, but they run on a fixed-size aggregate per model and never rescan
the input rows.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_A, DATASET_B
from gradeflow.functions.logits import ORDINAL_WIDTH, class_prediction
from gradeflow.operators.arrow import as_matrix
from gradeflow.operators.confusion import build_confusion_matrix, matrix_kappa

# Candidate cutoffs are k * CUTOFF_STEP for k from -CUTOFF_STEPS to +CUTOFF_STEPS.
CUTOFF_STEP = 0.5
CUTOFF_STEPS = 4
_KAPPA_DECIMALS = 9
_LEVELS = [f"level_{i}" for i in range(ORDINAL_WIDTH)]

# Temperatures range from 1 / MAX_TEMPERATURE to MAX_TEMPERATURE, on a grid of Chebyshev points in log
# space. With an odd number of points, the grid includes both endpoints and temperature 1.
MAX_TEMPERATURE = 20.0
_TEMPERATURE_GRID_SIZE = 65
_LOG_TEMPERATURES = math.log(MAX_TEMPERATURE) * np.sin(
    np.linspace(-math.pi / 2, math.pi / 2, _TEMPERATURE_GRID_SIZE)
)
_BISECTION_STEPS = 50


def _quantize_logit(logit: Column) -> Column:
    """Quantize a logit to an integer that exceeds k if and only if the logit exceeds the cutoff k * CUTOFF_STEP."""
    steps = F.least(
        F.greatest(logit / CUTOFF_STEP, F.lit(-CUTOFF_STEPS)), F.lit(CUTOFF_STEPS + 1)
    )
    return F.ceil(steps).cast("tinyint")


def _make_kappa_objective(cells: pd.DataFrame) -> Callable[[list[int]], float]:
    """Build a function that computes kappa on `cells` for four cutoffs, given in units of CUTOFF_STEP."""
    y_true = cells["true_grade"].to_numpy()
    levels = cells[_LEVELS].to_numpy()
    counts = cells["n"].to_numpy()
    return lambda cutoffs: float(
        matrix_kappa(
            build_confusion_matrix(y_true, (levels > cutoffs).sum(axis=1), counts)
        )
    )


def _search_cutoffs(cells: pd.DataFrame) -> pd.DataFrame:
    in_domain = cells[cells["dataset"] == DATASET_A]
    external = cells[cells["dataset"] == DATASET_B]
    if in_domain["true_grade"].nunique() < 2:
        return pd.DataFrame()
    kappa_a = _make_kappa_objective(in_domain)
    kappa_b = _make_kappa_objective(external)
    initial_cutoffs = [0] * ORDINAL_WIDTH
    cutoffs, previous, n_sweeps = list(initial_cutoffs), None, 0
    while cutoffs != previous:
        previous, n_sweeps = list(cutoffs), n_sweeps + 1
        for i in range(ORDINAL_WIDTH):
            # `max` returns the first maximum, so ties go to the current value, then to the lowest.
            values = [cutoffs[i], *range(-CUTOFF_STEPS, CUTOFF_STEPS + 1)]
            candidates = [[*cutoffs[:i], value, *cutoffs[i + 1 :]] for value in values]
            cutoffs = max(
                candidates,
                key=lambda candidate: round(kappa_a(candidate), _KAPPA_DECIMALS),
            )
    result = {
        "model_id": cells["model_id"].iloc[0],
        "cutoffs": [steps * CUTOFF_STEP for steps in cutoffs],
        "n_sweeps": n_sweeps,
        "qwk_a_before": kappa_a(initial_cutoffs),
        "qwk_a_after": kappa_a(cutoffs),
        "qwk_b_before": kappa_b(initial_cutoffs),
        "qwk_b_after": kappa_b(cutoffs),
    }
    return pd.DataFrame([result])


def tune_cutoffs(outputs: DataFrame) -> DataFrame:
    """Tune each model's cutoffs for kappa on A by coordinate ascent, and report kappa before and after on A and B.

    Expects deduplicated, graded ordinal outputs. Only a logit's position relative to the nine candidate
    cutoffs matters, so each model aggregates to a histogram of at most 2 x 5 x 10^4 cells. Models
    with fewer than two distinct true grades on A are excluded, since kappa is uninformative for them.
    """
    levels = [
        _quantize_logit(F.get("logits", i)).alias(name)
        for i, name in enumerate(_LEVELS)
    ]
    return (
        outputs.where(F.col("dataset").isin(DATASET_A, DATASET_B))
        .groupBy("model_id", "dataset", "true_grade", *levels)
        .agg(F.count("*").alias("n"))
        .groupBy("model_id")
        .applyInPandas(
            _search_cutoffs,
            "model_id bigint, cutoffs array<double>, n_sweeps int, qwk_a_before double, qwk_a_after double, "
            "qwk_b_before double, qwk_b_after double",
        )
    )


def _evaluate_temperature_grid(
    logits: np.ndarray, grades: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum the loss, its derivative with respect to 1 / temperature, and the confidence at each grid temperature."""
    shifted_logits = logits - logits.max(axis=1, keepdims=True)
    total_margin = -shifted_logits[np.arange(len(shifted_logits)), grades].sum()
    inverse_temperatures = np.exp(-_LOG_TEMPERATURES)
    odds_sum, weighted_logit_sum = np.zeros(
        (2, _TEMPERATURE_GRID_SIZE, len(shifted_logits))
    )
    for shifted_logit in np.sort(shifted_logits, axis=1).T[:-1]:
        odds = np.exp(np.outer(inverse_temperatures, shifted_logit))
        odds_sum += odds
        weighted_logit_sum += odds * shifted_logit
    return {
        "loss": np.log1p(odds_sum).sum(axis=1) + inverse_temperatures * total_margin,
        "slope": (weighted_logit_sum / (1 + odds_sum)).sum(axis=1) + total_margin,
        "confidence": (1 / (1 + odds_sum)).sum(axis=1),
    }


def _evaluate_grid_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = as_matrix(batch["logits"])
        grades = batch["true_grade"].to_numpy()
        flags = batch.select(["model_id", "dataset", "correct", "decisive"]).to_pandas()
        correct = flags["correct"].to_numpy()
        decisive = flags["decisive"].to_numpy()
        for (model_id, dataset), indices in flags.groupby(
            ["model_id", "dataset"]
        ).indices.items():
            constants = {
                "model_id": model_id,
                "dataset": dataset,
                "n": len(indices),
                "n_correct": correct[indices].sum(),
                "n_decisive": decisive[indices].sum(),
            }
            columns = {
                name: pa.repeat(value, _TEMPERATURE_GRID_SIZE)
                for name, value in constants.items()
            }
            yield pa.record_batch(
                {
                    **columns,
                    "probe": np.arange(_TEMPERATURE_GRID_SIZE),
                    **_evaluate_temperature_grid(logits[indices], grades[indices]),
                }
            )


def _interpolate_mean(probes: pd.DataFrame, metric: str) -> Callable[[float], float]:
    """Interpolate the mean of `metric` as a function of log temperature. Values at grid points are exact."""
    means = (probes[metric] / probes["n"]).to_numpy()
    grid_means = dict(zip(_LOG_TEMPERATURES, means))
    interpolant = Chebyshev.fit(_LOG_TEMPERATURES, means, _TEMPERATURE_GRID_SIZE - 1)
    return lambda log_temperature: grid_means.get(
        log_temperature, interpolant(log_temperature)
    )


def _find_best_log_temperature(probes: pd.DataFrame) -> float:
    """Find the log temperature that minimizes the loss, using bisection.

    The loss is convex in 1 / temperature, so its minimum is where the slope changes sign, or at an endpoint.
    """
    if not probes["n_decisive"].any():
        return 0.0
    n_below_optimum = int((probes["slope"] > 0).sum())
    if n_below_optimum in (0, _TEMPERATURE_GRID_SIZE):
        return _LOG_TEMPERATURES[min(n_below_optimum, _TEMPERATURE_GRID_SIZE - 1)]
    slope = _interpolate_mean(probes, "slope")
    low, high = _LOG_TEMPERATURES[n_below_optimum - 1 : n_below_optimum + 1]
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (mid, high) if slope(mid) > 0 else (low, mid)
    return low


def _calibrate(probes: pd.DataFrame) -> pd.DataFrame:
    probes = probes.sort_values("probe")
    in_domain = probes[probes["dataset"] == DATASET_A]
    external = probes[probes["dataset"] == DATASET_B]
    if in_domain.empty:
        return pd.DataFrame()
    best_log_temp = _find_best_log_temperature(in_domain)
    loss = _interpolate_mean(in_domain, "loss")
    result = {
        "model_id": probes["model_id"].iloc[0],
        "temperature": np.clip(
            math.exp(best_log_temp), 1 / MAX_TEMPERATURE, MAX_TEMPERATURE
        ),
        "loss_a_before": loss(0.0),
        "loss_a_after": loss(best_log_temp),
        **dict.fromkeys(["conf_b_before", "conf_b_after", "accuracy_b"], math.nan),
    }
    if not external.empty:
        confidence = _interpolate_mean(external, "confidence")
        accuracy = external["n_correct"].iloc[0] / external["n"].iloc[0]
        result.update(
            conf_b_before=confidence(0.0),
            conf_b_after=confidence(best_log_temp),
            accuracy_b=accuracy,
        )
    return pd.DataFrame([result])


def fit_temperatures(outputs: DataFrame) -> DataFrame:
    """Fit each model's temperature to minimize loss on A (Guo et al., 2017), and report its effect on A and B.

    Expects deduplicated, graded five-class outputs. Loss and confidence are analytic in log
    temperature, regardless of logit magnitude. Their sums at 65 Chebyshev points therefore determine
    both curves to about ten digits, and the search runs on the interpolated curves instead of the rows.
    A model whose logits are all tied keeps temperature 1.
    """
    logits = F.col("logits")
    count_cols = ("n", "n_correct", "n_decisive")
    metric_cols = ("loss", "slope", "confidence")
    flagged_outputs = outputs.where(F.col("dataset").isin(DATASET_A, DATASET_B)).select(
        "model_id",
        "dataset",
        "true_grade",
        "logits",
        (class_prediction(logits) == F.col("true_grade")).alias("correct"),
        (F.array_min(logits) < F.array_max(logits)).alias("decisive"),
    )
    return (
        flagged_outputs.mapInArrow(
            _evaluate_grid_batches,
            "model_id bigint, dataset string, n bigint, n_correct bigint, n_decisive bigint, probe bigint, "
            "loss double, slope double, confidence double",
        )
        .groupBy("model_id", "dataset", "probe")
        .agg(*[F.sum(name).alias(name) for name in (*count_cols, *metric_cols)])
        .groupBy("model_id")
        .applyInPandas(
            _calibrate,
            "model_id bigint, temperature double, loss_a_before double, loss_a_after double, "
            "conf_b_before double, conf_b_after double, accuracy_b double",
        )
    )
