"""Tests for random sampling, splits, resampling and mixup: exact results, distributions and reproducibility."""

import math
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from gradeflow.functions.draws import KeyedRandom
from gradeflow.operators.sampling import proportional_quotas
from gradeflow.plans import sampling
from tests import brute
from tests.compare import assert_same_rows, index_by_key, collect_records
from tests.tables import generate_dirty_tables, read_rows, write_tables


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({}, {}),
        ({3: 1}, {3: 1}),
        ({0: 50, 1: 30, 2: 20}, {0: 10, 1: 6, 2: 4}),
        ({0: 2, 1: 2, 4: 2}, {0: 1, 1: 1, 4: 0}),
        ({0: 7, 1: 1, 2: 3}, {0: 2, 1: 0, 2: 1}),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(sizes, quotas):
    assert proportional_quotas(sizes) == quotas


@pytest.mark.parametrize("alpha", [0.2, 1.0, 4.0])
def test_symmetric_beta_matches_reference_distribution(spark, alpha):
    samples = (
        spark.range(40_000)
        .select(KeyedRandom(78, "id").symmetric_beta("lam", alpha))
        .toArrow()[0]
        .to_numpy()
    )
    reference = np.sort(np.random.default_rng(0).beta(alpha, alpha, 1_000_000))
    assert (
        brute.ks_statistic(
            samples, lambda x: np.searchsorted(reference, x) / len(reference)
        )
        < 0.01
    )


def test_random_values_are_uncorrelated_across_names_and_seeds(spark):
    exprs = [
        KeyedRandom(78, "id").uniform("x"),
        KeyedRandom(78, "id").uniform("y"),
        KeyedRandom(79, "id").uniform("x"),
        F.col("id"),
    ]
    columns = (
        spark.range(40_000).select(*exprs).toDF("a", "b", "c", "d").toArrow().columns
    )
    assert_allclose(
        np.corrcoef([column.to_numpy() for column in columns]), np.eye(4), atol=0.02
    )


def test_resampling_balances_grades(spark, data_dir):
    labels = read_rows(data_dir, "labels_a")
    pool = {
        row["row_no"]: row
        for row in labels
        if row["diagnosis"] in range(5) and row["id_code"] is not None
    }
    class_sizes = Counter(row["diagnosis"] for row in pool.values())
    samples = index_by_key(
        sampling.balanced_resample(spark, data_dir), "epoch", "draw_no"
    )
    assert samples.keys() == {
        (epoch, draw_no) for epoch in range(1, 11) for draw_no in range(len(pool))
    }
    for sample in samples.values():
        assert sample["batch_no"] == sample["draw_no"] // 32
        assert pool[sample["row_no"]].items() <= sample.items()

    n_per_grade = len(pool) / len(class_sizes)
    grade_counts = Counter(
        (sample["epoch"], sample["diagnosis"]) for sample in samples.values()
    )
    assert all(
        abs(grade_counts[epoch, grade] - n_per_grade) < 4 * math.sqrt(n_per_grade)
        for epoch in range(1, 11)
        for grade in class_sizes
    )
    observed = Counter(sample["row_no"] for sample in samples.values())
    expected = {
        key: 10 * n_per_grade / class_sizes[row["diagnosis"]]
        for key, row in pool.items()
    }
    chi_square = sum(
        (observed[key] - mean) ** 2 / mean for key, mean in expected.items()
    )
    assert abs(chi_square - len(pool)) < 4 * math.sqrt(2 * len(pool))


def test_batch_grade_counts_match_resampled_rows(spark, awkward_dir):
    samples = collect_records(sampling.balanced_resample(spark, awkward_dir))
    counts = Counter(
        (sample["epoch"], sample["batch_no"], sample["diagnosis"]) for sample in samples
    )
    batches = index_by_key(
        sampling.resampled_batch_grade_counts(spark, awkward_dir), "epoch", "batch_no"
    )
    assert sum(batch["batch_size"] for batch in batches.values()) == len(samples)
    for key, batch in batches.items():
        assert batch["grade_counts"] == [counts[*key, grade] for grade in range(5)]


def test_mixup_interpolates_row_pairs_within_each_batch(spark, data_dir):
    input_vectors = {
        row["feature_id"]: np.array(
            row["features"] + [row["true_grade"] >= t for t in (1, 2, 3, 4)]
        )
        for row in read_rows(data_dir, "image_features")
        if row["dataset"] == "A"
        and row["true_grade"] in range(5)
        and brute.is_finite_list(row["features"], 32)
    }
    rows = index_by_key(
        sampling.mixup_batches(spark, data_dir, batch_size=8), "feature_id"
    )
    assert rows.keys() == input_vectors.keys()
    for key, row in rows.items():
        expected = (
            row["lam"] * input_vectors[key]
            + (1 - row["lam"]) * input_vectors[row["partner_id"]]
        )
        assert_allclose(
            row["mixed_features"] + row["soft_thresholds"], expected, atol=1e-12
        )
        assert row["soft_grade"] == (expected[32:] > 0.5).sum()
        assert row["mixed"] or (row["lam"], row["partner_id"]) == (1, key)

    batches = [
        sorted(input_vectors)[start : start + 8]
        for start in range(0, len(input_vectors), 8)
    ]
    for batch_no, feature_ids in enumerate(batches):
        assert sorted(rows[key]["partner_id"] for key in feature_ids) == feature_ids
        assert {(rows[key]["batch_no"], rows[key]["lam"]) for key in feature_ids} == {
            (batch_no, rows[feature_ids[0]]["lam"])
        }
    assert abs(
        np.mean([rows[feature_ids[0]]["mixed"] for feature_ids in batches]) - 0.5
    ) < 1.5 / math.sqrt(len(batches))
    assert (
        np.mean([row["partner_id"] != key for key, row in rows.items() if row["mixed"]])
        > 0.6
    )


def test_review_sample_is_subset_of_pool_and_capped_at_pool_size(spark, awkward_dir):
    listed_paths = {row["file_path"] for row in read_rows(awkward_dir, "file_listing")}
    paths = {
        ("A", row["row_no"]): f"a/images/{row['id_code']}.png"
        for row in read_rows(awkward_dir, "labels_a")
    }
    for row in read_rows(awkward_dir, "labels_b"):
        if row["split"] == "test" and row["image_name"] is not None:
            paths["B", row["row_no"]] = f"b/test/{row['image_name'].strip()}.jpg"
    pool = {key: path for key, path in paths.items() if path in listed_paths}

    sample = index_by_key(
        sampling.sample_for_review(spark, awkward_dir), "dataset", "row_no"
    )
    assert all(pool[key] == row["file_path"] for key, row in sample.items())
    assert (
        sorted(f"{row['dataset']}{row['pick_no']}" for row in sample.values())
        == "A1 A2 A3 A4 B1 B2 B3".split()
    )
    assert (
        index_by_key(
            sampling.sample_for_review(spark, awkward_dir, seed=1), "dataset", "row_no"
        ).keys()
        != sample.keys()
    )
    full_sample_df = sampling.sample_for_review(
        spark, awkward_dir, from_a=2000, from_b=2000
    )
    assert index_by_key(full_sample_df, "dataset", "row_no").keys() == pool.keys()


@pytest.mark.parametrize(
    "job",
    [sampling.balanced_resample, sampling.mixup_batches, sampling.sample_for_review],
)
def test_sampling_is_independent_of_input_order(spark, awkward_dir, tmp_path, job):
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in generate_dirty_tables().items()}
    )
    assert_same_rows(job(spark, reversed_dir), job(spark, awkward_dir))
