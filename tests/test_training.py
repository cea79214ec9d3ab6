"""Tests for training on feature vectors: validation metrics, convergence, checkpointing and recovery."""

import json
import math
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from gradeflow.operators.heads import iter_head_pages, filter_models_with_valid_head
from gradeflow.plans import evaluation, graders, heads
from gradeflow.plans.labels import prepare_training_set
from gradeflow.sources.tables import read_table
from gradeflow.training import blocks
from gradeflow.training.epochs import CheckpointMismatchError
from gradeflow.training.losses import OrdinalLoss, SoftmaxLoss
from gradeflow.training.mixed_epochs import build_mixup_batches
from tests import brute
from tests.compare import assert_same_rows, index_by_key, collect_records
from tests.tables import START_TIME, generate_dirty_tables, read_rows, write_tables

GRADERS = [
    graders.train_ordinal_grader,
    graders.train_mixup_grader,
    graders.train_softmax_grader,
    graders.train_and_test_across_domains,
]


def read_labelled_vectors(data_dir: str) -> dict[tuple, dict]:
    """Join the valid labels of both datasets to their feature vectors, appending a 1 for the bias term."""
    vectors = brute.last_vectors(data_dir)
    examples = {}
    labels = [
        ("A", row["row_no"], None, row["id_code"], row["diagnosis"])
        for row in read_rows(data_dir, "labels_a")
    ]
    for row in read_rows(data_dir, "labels_b"):
        labels.append(
            (
                "B",
                row["row_no"],
                row["split"],
                (row["image_name"] or "").strip(),
                row["retinopathy_grade"],
            )
        )
    for dataset, row_no, split, id_code, grade in labels:
        if grade in range(5) and (dataset, id_code) in vectors:
            inputs = [*vectors[dataset, id_code]["features"], 1]
            examples[dataset, row_no] = {
                "split": split,
                "id_code": id_code,
                "grade": grade,
                "inputs": inputs,
            }
    return examples


def columns(rows: dict, *names: str) -> list[np.ndarray]:
    return [np.array([row[name] for row in rows.values()]) for name in names]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def reached(grades) -> np.ndarray:
    return np.array(
        [[grade >= threshold for threshold in (1, 2, 3, 4)] for grade in grades]
    )


def fit_reference_head(inputs: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Fit a head by minimizing the class-balanced, stage-weighted loss with Newton's method."""
    inverse_counts = 1 / np.bincount(grades)
    row_weights = inverse_counts[grades] / inverse_counts[grades].sum() / 4
    head = np.zeros((4, inputs.shape[1]))
    for threshold, coefficients in enumerate(head, start=1):
        is_positive = grades >= threshold
        weights = row_weights * np.where(
            is_positive, inverse_counts[threshold:].sum() / inverse_counts.sum(), 1
        )
        for _ in range(100):
            probs = sigmoid(inputs @ coefficients)
            gradient = (weights * (probs - is_positive)) @ inputs + 1e-5 * coefficients
            hessian = (
                inputs.T * weights * probs * (1 - probs)
            ) @ inputs + 1e-5 * np.eye(len(coefficients))
            coefficients -= np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-10
    return head


@pytest.mark.parametrize(
    "loss", [OrdinalLoss(np.array([0.9, 0.7, 0.5, 0.2])), SoftmaxLoss()]
)
def test_loss_gradients_match_finite_differences(loss):
    logits = np.random.default_rng(0).normal(size=(5, loss.width))
    targets = 0.7 * loss.targets(np.arange(5)) + 0.3 * loss.targets(np.arange(5)[::-1])
    for index, perturbation in enumerate(1e-6 * np.eye(loss.width)):
        cost_delta = (
            loss.terms(logits + perturbation, targets).cost
            - loss.terms(logits - perturbation, targets).cost
        )
        assert_allclose(
            loss.terms(logits, targets).slope[:, index],
            cost_delta.sum(axis=1) / 2e-6,
            atol=1e-8,
        )


def test_losses_match_known_values():
    logits = np.array([[2, -1, 0.5, -3]])
    targets = np.array([[1, 1, 0, 0]])
    assert OrdinalLoss().terms(logits, targets).cost.sum() == pytest.approx(
        0.615714, abs=1e-6
    )
    weighted_loss = OrdinalLoss(np.array([0.5, 0.5, 1, 1]))
    assert weighted_loss.terms(logits, targets).cost.sum() == pytest.approx(
        0.435690, abs=1e-6
    )
    cost = SoftmaxLoss().terms(np.array([[1, 2, 0, -1, 0.5]]), np.eye(5)[[1]]).cost
    assert cost.sum() == pytest.approx(0.574438, abs=1e-6)


def test_mixup_samples_rare_grade_uniformly_across_blocks(spark):
    grade = F.when(F.col("id") < 3, 4).when(F.col("id") < 2000, 1).otherwise(0)
    train_df = (
        spark.range(32_000)
        .select("id", grade, F.array(grade))
        .toDF("row_no", "grade", "features")
    )
    mixup_pdf = build_mixup_batches(train_df, 1, seed=0).orderBy("draw_no").toPandas()
    assert_allclose(np.bincount(mixup_pdf["row_no"])[:3], 32_000 / 9, rtol=0.06)
    targets = np.stack(mixup_pdf["targets"])
    assert_allclose(targets.mean(axis=0), [2 / 3, 1 / 3, 1 / 3, 1 / 3], atol=0.01)
    assert_allclose(np.concatenate(mixup_pdf["features"]), targets.sum(axis=1))
    batches = targets.reshape(-1, 32, 4)
    assert_allclose(batches.sum(axis=1), np.rint(batches.sum(axis=1)), atol=1e-9)
    assert (batches % 1).any(axis=(1, 2)).mean() == pytest.approx(0.5, abs=0.05)


def test_tree_sum_aggregates_partitions_over_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    df = spark.range(0, 100, numPartitions=11)
    assert blocks.tree_sum(
        df, lambda batches: {"n": sum(map(len, batches)), "tasks": 1}
    ) == {"n": 100, "tasks": 11}


@pytest.mark.parametrize("job", GRADERS)
def test_grader_is_comparable_to_nearest_centroid_baseline(
    spark, sample_dir, tmp_path, job
):
    rows = {
        (row.get("dataset", "A"), row["row_no"]): row
        for row in collect_records(job(spark, sample_dir, str(tmp_path)))
    }
    labels = read_labelled_vectors(sample_dir)
    if job is not graders.train_and_test_across_domains:
        labels = {key: label for key, label in labels.items() if key[0] == "A"}
    if job in (graders.train_ordinal_grader, graders.train_mixup_grader):
        listed_paths = {
            row["file_path"] for row in read_rows(sample_dir, "file_listing")
        }
        labels = {
            key: label
            for key, label in labels.items()
            if f"a/images/{label['id_code']}.png" in listed_paths
        }
    assert rows.keys() == labels.keys()

    inputs, grades = (
        np.array([labels[key][name] for key in rows]) for name in ("inputs", "grade")
    )
    splits, logits, preds = columns(rows, "split", "logits", "prediction")
    is_train = splits == "train"
    is_val = splits == "val"
    if job in (graders.train_ordinal_grader, graders.train_mixup_grader):
        expected_splits = dict(
            prepare_training_set(spark, sample_dir).select("row_no", "split").collect()
        )
        assert list(splits) == [expected_splits[row_no] for _, row_no in rows]
        reference_preds = (
            inputs[is_val] @ fit_reference_head(inputs[is_train], grades[is_train]).T
            > 0
        ).sum(axis=1)
        assert (
            brute.quadratic_weighted_kappa(grades[is_val], preds[is_val])
            > brute.quadratic_weighted_kappa(grades[is_val], reference_preds) - 0.05
        )
    else:
        assert is_val.sum() == math.ceil((is_train | is_val).sum() / 5)
        assert all(
            abs(
                (is_val & (grades == g)).sum()
                - ((is_train | is_val) & (grades == g)).sum() / 5
            )
            < 1.5
            for g in range(5)
        )
    assert np.array_equal(splits == "external", [dataset == "B" for dataset, _ in rows])
    centroids = np.array(
        [inputs[is_train & (grades == grade)].mean(axis=0) for grade in range(5)]
    )
    baseline_preds = (
        ((inputs[is_val, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (
        brute.quadratic_weighted_kappa(grades[is_val], preds[is_val])
        > brute.quadratic_weighted_kappa(grades[is_val], baseline_preds) - 0.03
    )

    best_model = json.loads((tmp_path / "best_model.json").read_text())
    assert_allclose(
        logits, inputs @ np.transpose(best_model["coefficients"]), atol=1e-9
    )
    assert best_model["val_acc"] == pytest.approx((preds == grades)[is_val].mean())
    epoch_log = sorted(
        collect_records(spark.read.parquet(str(tmp_path / "epoch_log"))),
        key=lambda entry: entry["epoch"],
    )
    select_by_loss = job in (graders.train_ordinal_grader, graders.train_mixup_grader)
    assert (
        best_model["epoch"]
        == min(
            epoch_log,
            key=lambda entry: (
                entry["val_loss"] if select_by_loss else -entry["val_acc"]
            ),
        )["epoch"]
    )
    assert (
        len(epoch_log)
        == len(list((tmp_path / "checkpoints").glob("0*.json")))
        == (10 if job is GRADERS[0] else 15)
    )
    n_labels = sum(
        len(read_rows(sample_dir, f"labels_{dataset.lower()}"))
        for dataset in {key[0] for key in rows}
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == n_labels - len(
        rows
    )


@pytest.mark.usefixtures("stop_at_third_checkpoint")
@pytest.mark.parametrize("job", [*GRADERS[:2], heads.adapt_heads_to_external])
def test_resumed_training_matches_uninterrupted_run(spark, awkward_dir, tmp_path, job):
    with pytest.raises(InterruptedError):
        job(spark, awkward_dir, str(tmp_path), epochs=5)
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("checkpoints/**/0*.json")
    }
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path), epochs=5),
        job(spark, awkward_dir, epochs=5),
    )
    assert len(checkpoint_mtimes) == 2 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in checkpoint_mtimes.items()
    )


def test_trained_grader_can_be_evaluated_from_output_dir(spark, awkward_dir, tmp_path):
    predictions_df = graders.train_and_test_across_domains(
        spark, awkward_dir, str(tmp_path), epochs=2
    )
    (summary,) = collect_records(
        evaluation.evaluate_full_external(spark, awkward_dir, models_dir=str(tmp_path))
    )
    external_keys = {
        key
        for key, label in read_labelled_vectors(awkward_dir).items()
        if label["split"] in ("train", "test")
    }
    rows = {
        key: row
        for key, row in index_by_key(predictions_df, "dataset", "row_no").items()
        if key in external_keys
    }
    assert summary["qwk_b"] == pytest.approx(
        brute.quadratic_weighted_kappa(*columns(rows, "diagnosis", "prediction"))
    )


def test_rejects_checkpoints_from_different_data(spark, awkward_dir, tmp_path):
    graders.train_softmax_grader(spark, awkward_dir, str(tmp_path / "out"), epochs=1)
    with pytest.raises(CheckpointMismatchError):
        graders.train_softmax_grader(
            spark,
            write_tables(tmp_path / "in", **generate_dirty_tables(1)),
            str(tmp_path / "out"),
        )


def test_validation_and_external_rows_do_not_leak_into_training(spark, tmp_path):
    rng = np.random.default_rng(0)
    labels_a = [(key, f"eye{key}", key % 5) for key in range(60)]
    labels_b = [(key, "test", f"eye{key}", key % 5) for key in range(10)]
    images = [("A", key) for key in range(60)] + [("B", key) for key in range(10)]
    vectors = {image: rng.normal(image[1] % 5, 2, 32).tolist() for image in images}

    def train(run_name: str):
        features = [
            (n, image[0], f"eye{image[1]}", None, vectors[image], START_TIME)
            for n, image in enumerate(images)
        ]
        data_dir = write_tables(
            tmp_path / run_name,
            labels_a=labels_a,
            labels_b=labels_b,
            image_features=features,
        )
        return graders.train_and_test_across_domains(spark, data_dir, epochs=1)

    baseline_df = train("first")
    for row in baseline_df.where("split <> 'train'").collect():
        vectors[row.dataset, row.row_no] = [9.0] * 32
    assert_same_rows(
        train("second").where("split = 'train'"), baseline_df.where("split = 'train'")
    )


def test_mixup_learns_grade_with_fewer_rows_than_blocks(spark, tmp_path):
    rng = np.random.default_rng(0)
    grades = [4] * 3 + [0, 1] * 8000
    labels = [(key, f"eye{key}", grade) for key, grade in enumerate(grades)]
    features = [
        (key, "A", id_code, grade, rng.normal(grade, 1, 32).tolist(), START_TIME)
        for key, id_code, grade in labels
    ]
    listing = [(f"a/images/{id_code}.png", 1, START_TIME) for _, id_code, _ in labels]
    data_dir = write_tables(
        tmp_path, labels_a=labels, image_features=features, file_listing=listing
    )
    rows = index_by_key(graders.train_mixup_grader(spark, data_dir, epochs=6), "row_no")
    assert len(rows) == len(grades)
    assert [rows[key]["prediction"] for key in range(3)] == [4] * 3


def test_ordinal_head_converges_and_is_saved_for_scoring(spark, data_dir, tmp_path):
    train_rows = [
        row
        for row in read_rows(data_dir, "image_features")
        if row["dataset"] == "A"
        and row["true_grade"] in range(5)
        and brute.is_finite_list(row["features"], 32)
    ]
    inputs = np.array([[*row["features"], 1] for row in train_rows])
    grades = np.array([row["true_grade"] for row in train_rows])
    inverse_counts = {grade: 1 / n for grade, n in Counter(grades).items()}
    fits = index_by_key(
        heads.fit_ordinal_head(spark, data_dir, str(tmp_path)), "threshold"
    )
    assert sorted(fits) == [1, 2, 3, 4]
    for threshold, fit in fits.items():
        pos_weight = sum(
            value for grade, value in inverse_counts.items() if grade >= threshold
        ) / sum(inverse_counts.values())
        coefficients = np.array([*fit["weights"], fit["bias"]])
        logits = inputs @ coefficients
        is_positive = grades >= threshold
        costs = np.where(
            is_positive, pos_weight * np.logaddexp(0, -logits), np.logaddexp(0, logits)
        )
        logit_gradients = np.where(
            is_positive, -pos_weight * sigmoid(-logits), sigmoid(logits)
        )
        expected = (
            len(train_rows),
            pos_weight,
            costs.mean() + 5e-6 * coefficients @ coefficients,
        )
        assert (fit["n"], fit["pos_weight"], fit["objective"]) == pytest.approx(
            expected, rel=1e-9
        )
        assert (
            np.abs(
                logit_gradients @ inputs / len(train_rows) + 1e-5 * coefficients
            ).max()
            < 1e-6
        )

    ((saved_head,),) = iter_head_pages(
        filter_models_with_valid_head(read_table(spark, str(tmp_path), "saved_models"))
    )
    assert_allclose(
        saved_head.coefficients[:, -1],
        [fits[threshold]["bias"] for threshold in (1, 2, 3, 4)],
        rtol=1e-6,
    )


def test_fit_is_insensitive_to_outlier_magnitude(spark, tmp_path):
    def compute_objectives(outlier_scale: float) -> list[float]:
        vectors = np.random.default_rng(0).normal(
            0.2 * (np.arange(400)[:, None] % 5), 1, (400, 32)
        )
        vectors[0] *= outlier_scale
        features = [
            (key, "A", f"eye{key}", key % 5, vector.tolist(), START_TIME)
            for key, vector in enumerate(vectors)
        ]
        fits_df = heads.fit_ordinal_head(
            spark, write_tables(tmp_path / str(outlier_scale), image_features=features)
        )
        return [fit.objective for fit in fits_df.orderBy("threshold").collect()]

    assert compute_objectives(1e12) == pytest.approx(compute_objectives(1e6), abs=1e-5)


def test_adaptation_matches_plain_gradient_descent(spark, data_dir, tmp_path):
    labels = [
        label
        for (dataset, _), label in read_labelled_vectors(data_dir).items()
        if dataset == "B"
    ]
    (train_inputs, train_grades), (test_inputs, test_grades) = (
        [
            np.array([label[name] for label in labels if label["split"] == split])
            for name in ("inputs", "grade")
        ]
        for split in ("train", "test")
    )
    expected, final_heads = [], {}
    for model in read_rows(data_dir, "saved_models"):
        head_weights = model["head_weights"] or []
        has_valid_weights = [brute.is_finite_list(row, 32) for row in head_weights] == [
            True
        ] * 4
        if has_valid_weights and brute.is_finite_list(model["head_bias"], 4):
            head = np.column_stack([head_weights, model["head_bias"]])
            for epoch in range(16):
                final_heads[model["model_id"]], entry = head, {
                    "model_id": model["model_id"],
                    "epoch": epoch,
                }
                for name, inputs, grades in (
                    ("train_loss", train_inputs, train_grades),
                    ("test_loss", test_inputs, test_grades),
                ):
                    entry[name] = float(
                        np.logaddexp(
                            0, np.where(reached(grades), -1, 1) * (inputs @ head.T)
                        ).mean()
                    )
                expected.append(
                    entry
                    | {
                        "test_qwk": brute.quadratic_weighted_kappa(
                            test_grades, (test_inputs @ head.T > 0).sum(axis=1)
                        )
                    }
                )
                head = head - (
                    sigmoid(train_inputs @ head.T) - reached(train_grades)
                ).T @ train_inputs / (4 * len(train_inputs))
    assert_same_rows(
        heads.adapt_heads_to_external(spark, data_dir, str(tmp_path)), expected
    )

    adapted_models = index_by_key(
        spark.read.parquet(str(tmp_path / "adapted_models")), "model_id"
    )
    assert adapted_models.keys() == final_heads.keys()
    for model_id, head in final_heads.items():
        assert_allclose(
            adapted_models[model_id]["head_weights"], head[:, :-1], rtol=1e-5, atol=1e-7
        )


def test_domain_classifier_is_comparable_to_mean_difference_baseline(
    spark, sample_dir, tmp_path
):
    vectors = brute.last_vectors(sample_dir)
    rows = index_by_key(
        heads.domain_classifier(spark, sample_dir, str(tmp_path)), "dataset", "id_code"
    )
    assert {key: row["feature_id"] for key, row in rows.items()} == {
        key: v["feature_id"] for key, v in vectors.items()
    }
    inputs = np.array([vectors[key]["features"] for key in rows])
    in_b = np.array([key[0] == "B" for key in rows])
    splits, scores = columns(rows, "split", "prob_b")
    is_val = splits == "val"
    assert [(is_val & mask).sum() for mask in (in_b, ~in_b)] == [
        math.ceil(mask.sum() / 5) for mask in (in_b, ~in_b)
    ]
    mean_difference = inputs[~is_val & in_b].mean(axis=0) - inputs[
        ~is_val & ~in_b
    ].mean(axis=0)
    val_auc = brute.auc(scores[is_val], in_b[is_val])
    assert val_auc > brute.auc(inputs[is_val] @ mean_difference, in_b[is_val]) - 0.02
    assert spark.read.parquet(
        str(tmp_path / "held_out_auc")
    ).first().auc == pytest.approx(val_auc, abs=1e-4)


def test_domain_classifier_returns_null_unless_both_datasets_have_training_rows(
    spark, tmp_path
):
    features = [
        (key, dataset, f"eye{key}", 0, [float(key)] * 32, START_TIME)
        for key, dataset in enumerate("AAABC")
    ]
    rows = collect_records(
        heads.domain_classifier(spark, write_tables(tmp_path, image_features=features))
    )
    assert [row["prob_b"] for row in rows] == [None] * 4
