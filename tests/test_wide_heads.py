"""Tests for training heads on features with the dimensionality of a real backbone."""

import pickle
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from gradeflow.operators.heads import add_bias_column
from gradeflow.plans import graders
from gradeflow.plans.heads import fit_ordinal_head
from gradeflow.plans.labels import prepare_training_set
from gradeflow.sources.tables import read_table
from gradeflow.storage import get_shared_folder
from gradeflow.training import newton
from gradeflow.training.epochs import CheckpointMismatchError
from gradeflow.training.heads import fit_to_convergence
from gradeflow.training.layers import ReluLayer
from gradeflow.training.losses import OrdinalLoss, SoftmaxLoss
from tests import brute
from tests.compare import collect_records
from tests.tables import START_TIME, write_tables
from tests.test_training import reached

N_ROWS = 900


def generate_backbone_output(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate imbalanced grades and highly correlated features that mimic ReLU activations."""
    rng = np.random.default_rng(0)
    grades = rng.choice(5, N_ROWS, p=[0.5, 0.1, 0.25, 0.07, 0.08])
    hidden = rng.normal(size=(N_ROWS, 40)) + np.outer(grades, rng.normal(0, 0.3, 40))
    return grades, np.maximum(hidden @ rng.normal(0, 0.2, (40, width)), 0).astype(
        np.float32
    )


def write_feature_tables(data_dir, grades: np.ndarray, vectors: np.ndarray) -> str:
    labels = [(key, f"eye{key}", int(grade)) for key, grade in enumerate(grades)]
    features = [
        (key, "A", f"eye{key}", None, vector, START_TIME)
        for key, vector in enumerate(vectors.tolist())
    ]
    features.append((len(features), "A", "eye0", None, [1.0] * 32, START_TIME))
    listing = [(f"a/images/{id_code}.png", 1, START_TIME) for _, id_code, _ in labels]
    return write_tables(
        data_dir,
        labels_a=[*labels, (-1, "eye0", 9)],
        image_features=features,
        file_listing=listing,
    )


def measure(
    loss,
    inputs: np.ndarray,
    grades: np.ndarray,
    coefficients: np.ndarray,
    directions: np.ndarray,
) -> dict:
    terms = loss.terms(inputs @ coefficients.T, loss.targets(grades))
    sums = newton.compute_curvature_sums(
        inputs, terms, np.ones(len(grades)), directions
    )
    return sums | {"train_loss": terms.cost.sum(), "train_weight": len(grades)}


def run_descent(loss, width: int, n_passes: int) -> tuple[list[float], int]:
    """Run the optimizer and return the training loss per pass and the serialized size of the last pass's sums."""
    grades, vectors = generate_backbone_output(width)
    inputs = add_bias_column(vectors)
    optimizer = newton.Optimizer.start(loss.width, width)
    losses = []
    coefficients = np.zeros_like(optimizer.step)
    for _ in range(n_passes):
        sums = measure(loss, inputs, grades, coefficients, optimizer.directions)
        optimizer = optimizer.planned(coefficients, sums, 1e-5)
        coefficients = optimizer.moved(coefficients)
        losses.append(optimizer.loss)
    return losses, len(pickle.dumps(sums))


@pytest.mark.parametrize("loss", [OrdinalLoss(), SoftmaxLoss()])
def test_payload_scales_linearly_with_width_and_loss_never_increases(loss):
    (_, narrow_bytes), (losses, wide_bytes) = (
        run_descent(loss, width, 22) for width in (512, 2048)
    )
    assert (
        wide_bytes - narrow_bytes
        == pytest.approx(3 * loss.width * 8 * (2048 - 512), abs=100)
        and wide_bytes < 500_000
    )
    assert losses == sorted(losses, reverse=True)


def test_subspace_newton_is_comparable_to_full_hessian(monkeypatch):
    subspace_losses, _ = run_descent(OrdinalLoss(), 200, 12)
    monkeypatch.setattr(newton, "MAX_DIRECTIONS", 201)
    full_hessian_losses, _ = run_descent(OrdinalLoss(), 200, 10)
    assert subspace_losses[-1] < 1.05 * full_hessian_losses[-1]


@pytest.mark.usefixtures("stop_at_third_checkpoint")
def test_wide_head_trains_resumes_and_saves_best_model(spark, tmp_path):
    grades, vectors = generate_backbone_output(2048)
    data_dir = write_feature_tables(tmp_path / "in", grades, vectors)
    out_dir = tmp_path / "out"
    with pytest.raises(InterruptedError):
        graders.train_wide_head(spark, data_dir, str(out_dir))
    rows = collect_records(
        graders.train_wide_head(spark, data_dir, str(out_dir)).orderBy("epoch")
    )
    assert rows == collect_records(
        graders.train_wide_head(spark, data_dir).orderBy("epoch")
    )

    splits = dict(
        prepare_training_set(spark, data_dir).select("row_no", "split").collect()
    )
    is_val = np.array([splits[key] == "val" for key in range(N_ROWS)])
    inverse_counts = 1 / np.bincount(grades[~is_val])
    pos_weights = [
        inverse_counts[threshold:].sum() / inverse_counts.sum()
        for threshold in (1, 2, 3, 4)
    ]
    for epoch, row in enumerate(rows, start=1):
        logits = vectors[is_val] @ np.transpose(row["weights"]) + row["bias"]
        costs = np.where(
            reached(grades[is_val]),
            pos_weights * np.logaddexp(0, -logits),
            np.logaddexp(0, logits),
        )
        expected = (
            epoch,
            (~is_val).sum(),
            is_val.sum(),
            costs.mean(),
            brute.quadratic_weighted_kappa(grades[is_val], (logits > 0).sum(axis=1)),
        )
        assert [
            row[name] for name in ("epoch", "n_train", "n_val", "val_loss", "val_qwk")
        ] == pytest.approx(expected)
    (best_row,) = [row for row in rows if row["best"]]
    assert len(rows) == 10 and best_row is min(rows, key=lambda row: row["val_loss"])
    centroids = np.array(
        [vectors[~is_val & (grades == grade)].mean(axis=0) for grade in range(5)]
    )
    baseline_preds = (
        ((vectors[is_val, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (
        best_row["val_qwk"]
        > brute.quadratic_weighted_kappa(grades[is_val], baseline_preds) - 0.05
    )

    assert_allclose(
        read_table(spark, str(out_dir), "saved_models").first().head_weights,
        best_row["weights"],
        rtol=1e-6,
    )
    losses = [row["val_loss"] for row in rows]
    n_improvements = sum(
        loss < min(losses[:index]) for index, loss in enumerate(losses) if index
    )
    assert (
        n_improvements
        <= len(list(out_dir.glob("_versions/saved_models.parquet/*")))
        <= n_improvements + 1
    )
    assert [
        row.reason for row in spark.read.parquet(str(out_dir / "quarantine")).collect()
    ] == ["bad_grade"]


def test_returns_no_epochs_without_training_rows(spark, tmp_path):
    assert graders.train_wide_head(
        spark, write_feature_tables(tmp_path, np.array([2]), np.ones((1, 32)))
    ).isEmpty()


def fit_in_memory(
    grades: np.ndarray, vectors: np.ndarray, weight_decay: float
) -> tuple[np.ndarray, list[int]]:
    """Fit on one in-memory block and return the minimized objectives and the serialized payload size per pass."""
    block = pa.table({"grade": grades, "features": list(vectors)})
    payload_sizes = []

    def aggregate_block(function, side: int) -> dict:
        sums = function(block)
        payload_sizes.append(len(pickle.dumps(sums)))
        return sums

    stub_blocks = SimpleNamespace(width=vectors.shape[1], sum=aggregate_block)
    return (
        fit_to_convergence(
            stub_blocks, OrdinalLoss(np.array([0.9, 0.7, 0.6, 0.3])), weight_decay
        )[1],
        payload_sizes,
    )


@pytest.mark.parametrize(
    ("outlier", "needs_hessians"), [(1, False), (1e6, False), (1e12, True)]
)
def test_limited_memory_fit_matches_full_hessian_minimum(
    monkeypatch, outlier, needs_hessians
):
    grades, vectors = generate_backbone_output(100)
    vectors[0], vectors[:, 1], vectors[:, 2] = outlier * vectors[0], 0, vectors[:, 3]
    expected, _ = fit_in_memory(grades, vectors, 1e-5)
    monkeypatch.setattr("gradeflow.training.heads.MAX_HESSIAN_WIDTH", 99)
    actual, payload_sizes = fit_in_memory(grades, vectors, 1e-5)
    assert actual == pytest.approx(expected, abs=1e-9) and len(payload_sizes) < 100
    assert (payload_sizes[-1] > payload_sizes[0]) == needs_hessians


def test_exact_fit_payload_scales_linearly_with_width():
    narrow_bytes, wide_bytes = (
        max(fit_in_memory(*generate_backbone_output(width), 10.0)[1])
        for width in (1024, 2048)
    )
    assert wide_bytes < 2 * narrow_bytes and wide_bytes < 4_500_000


def test_wide_head_converges_to_zero_gradient(spark, tmp_path):
    grades, vectors = (values[:150] for values in generate_backbone_output(2048))
    rows = [
        (key, "A", f"eye{key}", int(grades[key]), vector, START_TIME)
        for key, vector in enumerate(vectors.tolist())
    ]
    fits_df = fit_ordinal_head(
        spark,
        write_tables(tmp_path, image_features=rows),
        weight_decay=1.0,
        feature_width=2048,
    )
    fits = collect_records(fits_df.orderBy("threshold"))
    coefficients = np.array([[*fit["weights"], fit["bias"]] for fit in fits])
    inputs = add_bias_column(vectors)
    probs = 1 / (1 + np.exp(-inputs @ coefficients.T))
    logit_gradients = np.where(
        reached(grades), (probs - 1) * [fit["pos_weight"] for fit in fits], probs
    )
    assert np.abs(logit_gradients.T @ inputs / len(grades) + coefficients).max() < 1e-6


def test_frozen_layer_matches_precomputed_features_without_materializing_them(
    spark, tmp_path
):
    def get_checkpoint_bytes() -> int:
        return sum(
            file.stat().st_size
            for file in Path(get_shared_folder(spark)).glob("*/rdd-*/part-*")
        )

    # Use multiples of 1/8 so the layer's output is exactly representable in the stored float32 vectors.
    grades, vectors = generate_backbone_output(16)
    vectors = np.round(8 * vectors) / 8
    layer = ReluLayer(np.random.default_rng(1).integers(-4, 5, (16, 1024)) / 8)
    narrow_dir = write_feature_tables(tmp_path / "narrow", grades, vectors)
    out_dir = str(tmp_path / "out")
    bytes_before = get_checkpoint_bytes()
    layer_results = collect_records(
        graders.train_wide_head(spark, narrow_dir, out_dir, epochs=2, layer=layer)
    )
    assert get_checkpoint_bytes() - bytes_before < N_ROWS * layer.width

    wide_dir = write_feature_tables(
        tmp_path / "wide", grades, np.maximum(vectors @ layer.weights, 0)
    )
    precomputed_results = collect_records(
        graders.train_wide_head(spark, wide_dir, epochs=2)
    )
    assert len(layer_results) == 2
    for name in ("n_train", "n_val", "weights", "bias", "val_loss", "val_qwk"):
        assert_allclose(
            [row[name] for row in layer_results],
            [row[name] for row in precomputed_results],
            atol=1e-12,
        )
    with pytest.raises(CheckpointMismatchError):
        graders.train_wide_head(
            spark, narrow_dir, out_dir, epochs=2, layer=ReluLayer(-layer.weights)
        )
