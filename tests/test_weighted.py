"""Tests for sampling with per-row weights: distribution, determinism and partition skew."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradeflow.operators import weighted
from gradeflow.operators.weighted import InvalidWeightError, sample_weighted
from gradeflow.plans.labels import prepare_training_set
from gradeflow.plans.sampling import resample_by_row_weight
from tests import brute
from tests.compare import index_by_key, collect_records
from tests.tables import read_rows
from tests.test_scale import get_max_partition_fraction, get_query_plan, settings


def create_weights_df(spark, weights: list):
    return spark.createDataFrame(
        pa.table(
            {"row_no": range(len(weights)), "weight": pa.array(weights, pa.float64())}
        )
    )


def assert_sample_matches_weights(
    sampled_keys: list[int], weights: dict[int, float]
) -> None:
    """Assert that the empirical and expected CDFs agree, ordered both by key and by weight."""
    for sorted_keys in (sorted(weights), sorted(weights, key=weights.get)):
        ranks = {key: rank for rank, key in enumerate(sorted_keys)}
        empirical_cdf = np.bincount(
            [ranks[key] for key in sampled_keys], minlength=len(sorted_keys)
        ).cumsum() / len(sampled_keys)
        cumulative_weights = np.cumsum([weights[key] for key in sorted_keys])
        assert np.abs(
            empirical_cdf - cumulative_weights / cumulative_weights[-1]
        ).max() < 2 / math.sqrt(len(sampled_keys))
    assert all(weights[key] > 0 for key in sampled_keys)


@pytest.mark.parametrize(
    "group_size", [weighted.GROUP_SIZE, 16], ids=["one level", "three levels"]
)
def test_sample_matches_weights_and_is_independent_of_row_order(
    spark, monkeypatch, group_size
):
    monkeypatch.setattr(weighted, "GROUP_SIZE", group_size)
    weights = np.random.default_rng(0).lognormal(0, 1.5, 3000) * (
        np.arange(3000) % 7 > 0
    )
    weights_df = create_weights_df(spark, weights)
    samples = index_by_key(sample_weighted(weights_df, 20), "epoch", "draw_no")
    assert samples.keys() == {
        (epoch, draw_no) for epoch in range(1, 21) for draw_no in range(3000)
    }
    sampled_keys = [samples[key]["row_no"] for key in sorted(samples)]
    assert_sample_matches_weights(sampled_keys, dict(enumerate(weights)))
    expected = len(sampled_keys) * weights / weights.sum()
    chi_square_terms = (np.bincount(sampled_keys, minlength=3000) - expected)[
        expected > 5
    ] ** 2 / expected[expected > 5]
    assert (
        chi_square_terms.mean() == pytest.approx(1, abs=0.15)
        and sampled_keys[:3000] != sampled_keys[3000:6000]
    )
    assert (
        index_by_key(
            sample_weighted(weights_df.orderBy(F.desc("row_no")).repartition(5), 20),
            "epoch",
            "draw_no",
        )
        == samples
    )


def test_dominant_weight_does_not_cause_partition_skew(spark, capsys):
    weights_df = (
        spark.range(20_000)
        .select("id", F.when(F.col("id") == 7, 1e5).otherwise(1.0))
        .toDF("row_no", "weight")
    )
    with settings(
        spark, autoBroadcastJoinThreshold=-1, adaptive_coalescePartitions_enabled=False
    ):
        samples_df = sample_weighted(weights_df, 2)
        assert get_max_partition_fraction(
            samples_df
        ) < 0.2 and "SinglePartition" not in get_query_plan(samples_df, capsys)
        assert samples_df.filter("row_no = 7").count() == pytest.approx(
            40_000 / 1.2, rel=0.02
        )


def test_handles_extreme_weights_zero_weights_and_empty_input(spark):
    assert {
        row.row_no
        for row in sample_weighted(
            create_weights_df(spark, [1e308, 1e308, 5e-324]), 30
        ).collect()
    } == {0, 1}
    assert sample_weighted(create_weights_df(spark, [0.0, -0.0]), 3).isEmpty()
    assert sample_weighted(create_weights_df(spark, [1.0]).limit(0), 3).isEmpty()


@pytest.mark.parametrize("weight", [None, -1e-9, math.nan, math.inf])
def test_rejects_invalid_weight(spark, weight):
    with pytest.raises(InvalidWeightError, match="row_no=1"):
        sample_weighted(create_weights_df(spark, [1.0, weight]), 1)


def test_oversamples_rare_grades_and_misclassified_images(spark, data_dir):
    predictions = defaultdict(dict)
    for row in sorted(
        read_rows(data_dir, "model_outputs"), key=lambda row: row["output_id"]
    ):
        if row["dataset"] == "A" and any(
            brute.is_finite_list(row["logits"], length) for length in (4, 5)
        ):
            logits = np.array(row["logits"])
            predictions[row["id_code"]][row["model_id"]] = (
                logits.argmax() if len(logits) == 5 else (logits > 0).sum()
            )
    weights = {}
    for row in collect_records(
        prepare_training_set(spark, data_dir).filter("split = 'train'")
    ):
        abs_errors = [
            abs(row["diagnosis"] - grade)
            for grade in predictions[row["id_code"]].values()
        ]
        weights[row["row_no"]] = row["sample_weight"] * np.mean(abs_errors or [1])
    samples = collect_records(resample_by_row_weight(spark, data_dir))
    assert len(samples) == 10 * len(weights) and all(
        row["batch_no"] == row["draw_no"] // 32 for row in samples
    )
    assert [row["weight"] for row in samples] == pytest.approx(
        [weights[row["row_no"]] for row in samples]
    )
    assert_sample_matches_weights([row["row_no"] for row in samples], weights)


def test_resamples_with_custom_weights(spark, awkward_dir, tmp_path):
    row_nos = [row["row_no"] for row in read_rows(awkward_dir, "labels_a")]
    path = str(tmp_path / "weights.parquet")
    pq.write_table(
        pa.table(
            {
                "row_no": row_nos,
                "odd": [key % 2 for key in row_nos],
                "lost": [math.nan] * 150,
            }
        ),
        path,
    )
    samples = resample_by_row_weight(
        spark, awkward_dir, weight_column="odd", weights_path=path
    ).collect()
    assert {row.row_no % 2 for row in samples} == {1}
    with pytest.raises(InvalidWeightError):
        resample_by_row_weight(
            spark, awkward_dir, weight_column="lost", weights_path=path
        )
