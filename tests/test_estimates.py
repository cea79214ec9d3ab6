"""Tests for parameter tuning, sketches and bootstrap intervals on model outputs, against brute-force references."""

import numpy as np
import pytest

from gradeflow.plans import confidence, metrics, scoring
from tests import brute
from tests.compare import assert_same_rows, index_by_key
from tests.tables import read_rows


def log_softmax(logits: np.ndarray, temperature: float) -> np.ndarray:
    shifted = (logits - logits.max(axis=1, keepdims=True)) / temperature
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def mean_loss(logits: np.ndarray, grades: np.ndarray, temperature: float) -> float:
    return -log_softmax(logits, temperature)[np.arange(len(grades)), grades].mean()


def kappa_at_cutoffs(outputs: tuple | None, cutoffs: list[float]) -> float | None:
    return (
        None
        if outputs is None
        else brute.quadratic_weighted_kappa(
            outputs[1], (outputs[0] > cutoffs).sum(axis=1)
        )
    )


def search_cutoffs(outputs: tuple) -> tuple[list[float], int]:
    cutoffs, n_sweeps, changed = [0.0] * 4, 0, True
    while changed:
        n_sweeps, changed = n_sweeps + 1, False
        for index in range(4):
            for value in np.arange(-2, 2.5, 0.5).tolist():
                candidate = cutoffs[:index] + [value] + cutoffs[index + 1 :]
                if round(kappa_at_cutoffs(outputs, candidate), 9) > round(
                    kappa_at_cutoffs(outputs, cutoffs), 9
                ):
                    cutoffs, changed = candidate, True
    return cutoffs, n_sweeps


def test_cutoffs_match_reference_coordinate_search(spark, data_dir):
    slices = brute.read_graded_outputs(data_dir, 4)
    expected = []
    for (model_id, dataset), outputs in slices.items():
        if dataset == "A" and len(set(outputs[1])) > 1:
            cutoffs, n_sweeps = search_cutoffs(outputs)
            kappas = {
                f"qwk_{eval_dataset.lower()}_{stage}": kappa_at_cutoffs(
                    slices.get((model_id, eval_dataset)), stage_cutoffs
                )
                for eval_dataset in "AB"
                for stage, stage_cutoffs in (("before", [0] * 4), ("after", cutoffs))
            }
            expected.append(
                {
                    "model_id": model_id,
                    "cutoffs": cutoffs,
                    "n_sweeps": n_sweeps,
                    **kappas,
                }
            )
    assert_same_rows(scoring.tune_decision_cutoffs(spark, data_dir), expected)


def test_temperature_scaling_minimizes_in_domain_loss(spark, data_dir):
    slices = brute.read_graded_outputs(data_dir, 5)
    rows = index_by_key(confidence.calibrate_confidence(spark, data_dir), "model_id")
    assert rows.keys() == {model_id for model_id, dataset in slices if dataset == "A"}
    for model_id, row in rows.items():
        in_domain, temperature = slices[model_id, "A"], row["temperature"]
        candidates = np.clip(
            [*np.geomspace(0.05, 20, 50), temperature * 0.9999, temperature * 1.0001],
            0.05,
            20,
        )
        assert (
            mean_loss(*in_domain, temperature)
            <= min(mean_loss(*in_domain, candidate) for candidate in candidates) + 1e-13
        )
        expected = {
            "loss_a_before": mean_loss(*in_domain, 1),
            "loss_a_after": mean_loss(*in_domain, temperature),
        }
        if (model_id, "B") in slices:
            logits, grades = slices[model_id, "B"]
            expected["conf_b_before"] = np.exp(
                log_softmax(logits, 1).max(axis=1)
            ).mean()
            expected["conf_b_after"] = np.exp(
                log_softmax(logits, temperature).max(axis=1)
            ).mean()
            expected["accuracy_b"] = (logits.argmax(axis=1) == grades).mean()
        non_null_fields = {
            name: value for name, value in row.items() if value is not None
        }
        assert non_null_fields == pytest.approx(
            {"model_id": model_id, "temperature": temperature, **expected},
            rel=1e-9,
            abs=1e-9,
        )


def test_temperatures_for_tied_always_correct_and_always_wrong_models(
    spark, awkward_dir
):
    rows = index_by_key(confidence.calibrate_confidence(spark, awkward_dir), "model_id")
    assert [rows[model_id]["temperature"] for model_id in (8, 10, 11)] == pytest.approx(
        [1, 0.05, 20], rel=1e-12
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    confidences_by_group = {}
    for key, (logits, grades) in brute.read_graded_outputs(data_dir, 5).items():
        for correct, value in zip(
            logits.argmax(axis=1) == grades, np.exp(log_softmax(logits, 1).max(axis=1))
        ):
            confidences_by_group.setdefault((*key, bool(correct)), []).append(value)
    rows = index_by_key(
        confidence.approx_confidence_quantiles(spark, data_dir),
        "model_id",
        "dataset",
        "correct",
    )
    assert {key: row["n"] for key, row in rows.items()} == {
        key: len(values) for key, values in confidences_by_group.items()
    }
    for key, row in rows.items():
        for percentile in (10, 50, 90):
            ranks = 1 + np.flatnonzero(
                np.isclose(
                    np.sort(confidences_by_group[key]),
                    row[f"p{percentile}"],
                    rtol=1e-12,
                    atol=0,
                )
            )
            assert (
                np.abs(ranks - percentile / 100 * row["n"]).min() <= 0.01 * row["n"] + 1
            )


def test_approx_distinct_image_counts_are_within_tolerance(spark, data_dir):
    images_by_day = {}
    for row in read_rows(data_dir, "model_outputs"):
        images_by_day.setdefault((row["dataset"], row["scored_at"].date()), []).append(
            row["id_code"]
        )
    rows = index_by_key(
        scoring.approx_images_scored(spark, data_dir), "dataset", "scored_on"
    )
    assert rows.keys() == images_by_day.keys()
    for (dataset, day), row in rows.items():
        cumulative_images = {
            image
            for key, images in images_by_day.items()
            if key[0] == dataset and key[1] <= day
            for image in images
        }
        assert row["n_rows"] == len(images_by_day[dataset, day])
        assert row["images_today"] == pytest.approx(
            len(set(images_by_day[dataset, day])), rel=0.03
        )
        assert row["images_so_far"] == pytest.approx(len(cumulative_images), rel=0.03)


def test_kappa_intervals_match_row_level_bootstrap(spark, data_dir):
    slices = {
        key: (grades, (z > 0).sum(axis=1))
        for key, (z, grades) in brute.read_graded_outputs(data_dir, 4).items()
    }
    for key, (logits, grades) in brute.read_graded_outputs(data_dir, 5).items():
        slices[key] = np.hstack(
            [slices.get(key, [[], []]), [grades, logits.argmax(axis=1)]]
        )
    result = metrics.kappa_bootstrap_interval(spark, data_dir)
    rows = index_by_key(result, "model_id", "dataset")
    rng = np.random.default_rng(0)
    assert rows.keys() == slices.keys()
    for key, (y_true, y_pred) in slices.items():
        row = rows[key]
        assert (row["n"], row["qwk"]) == pytest.approx(
            (len(y_true), brute.quadratic_weighted_kappa(y_true, y_pred))
        )
        if row["qwk"] is None:
            assert row["qwk_low"] is row["qwk_high"] is None
        elif len(y_true) >= 100:
            resamples = rng.integers(len(y_true), size=(2000, len(y_true)))
            bounds = np.percentile(
                [
                    brute.quadratic_weighted_kappa(y_true[indices], y_pred[indices])
                    for indices in resamples
                ],
                [0.5, 6, 94, 99.5],
            )
            assert (
                bounds[0] <= row["qwk_low"] <= bounds[1]
                and bounds[2] <= row["qwk_high"] <= bounds[3]
            )
    assert_same_rows(metrics.kappa_bootstrap_interval(spark, data_dir), result)
