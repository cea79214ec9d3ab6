"""Tests for feature extraction, grading and metrics using an ONNX backbone or the spot descriptor."""

from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose

from gradeflow.imaging.spots import DESCRIPTOR_WIDTH, extract_spot_features
from gradeflow.plans import graders, labels, metrics, networks, scoring
from tests import brute
from tests.compare import index_by_key, collect_records
from tests.tables import read_rows


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    encoded = b""
    for field_number, value in fields:
        payload = value.encode() if isinstance(value, str) else value
        if isinstance(payload, int):
            encoded += encode_varint(8 * field_number) + encode_varint(payload)
        else:
            encoded += (
                encode_varint(8 * field_number + 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_onnx_backbone(weights: np.ndarray) -> bytes:
    """Build a serialized ONNX model that multiplies an image's channel means by a 3 x N weight matrix."""
    nodes = [
        [(1, "image"), (2, "means"), (4, "GlobalAveragePool")],
        [(1, "means"), (2, "flat"), (4, "Flatten")],
        [(1, "flat"), (1, "weights"), (2, "features"), (4, "MatMul")],
    ]
    initializer = encode_protobuf(
        (1, 3),
        (1, weights.shape[1]),
        (2, 1),
        (8, "weights"),
        (9, weights.astype("<f4").tobytes()),
    )
    float_type = encode_protobuf((1, encode_protobuf((1, 1))))
    io_fields = [
        (11, encode_protobuf((1, "image"), (2, float_type))),
        (12, encode_protobuf((1, "features"), (2, float_type))),
    ]
    graph = encode_protobuf(
        *[(1, encode_protobuf(*node)) for node in nodes],
        (2, "backbone"),
        (5, initializer),
        *io_fields,
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_inference_applies_per_model_preprocessing(spark, awkward_dir, tmp_path):
    weights = np.random.default_rng(0).normal(size=(3, 32))
    (tmp_path / "backbone.onnx").write_bytes(build_onnx_backbone(weights))
    graded_df = networks.grade_photos_with_network(
        spark, awkward_dir, backbone_path=str(tmp_path / "backbone.onnx")
    )
    rows = index_by_key(graded_df, "model_id", "file_path")
    images = brute.read_images(awkward_dir)
    models = index_by_key(read_rows(awkward_dir, "saved_models"), "model_id")
    assert rows.keys() == {
        (model_id, path) for model_id in (1, 2, 3, 4, 5) for path in images
    }
    for (model_id, path), row in rows.items():
        model = models[model_id]
        assert row["prep"] == model["prep"]
        assert_allclose(
            row["logits"],
            np.dot(model["head_weights"], row["features"]) + model["head_bias"],
            atol=1e-9,
        )
        logits = np.array(row["logits"])
        assert row["prediction"] == (
            logits.argmax() if len(logits) == 5 else (logits > 0).sum()
        )
        if model["prep"] != "equalize":
            padded = brute.pad_to_square(
                brute.crop_image(images[path])
                if model["prep"] == "crop_pad"
                else images[path]
            )
            channel_means = brute.normalize(brute.resize(padded)).mean(axis=(1, 2))
            assert_allclose(row["features"], channel_means @ weights, atol=5e-3)


def test_custom_feature_width_works_in_metric_and_training_jobs(
    spark, tinted_dir, tmp_path
):
    backbone_path, output_dir, regraded_dir = (
        str(tmp_path / name) for name in ("backbone.onnx", "out", "regraded")
    )
    Path(backbone_path).write_bytes(
        build_onnx_backbone(np.random.default_rng(0).normal(size=(3, 768)))
    )
    rows = index_by_key(
        networks.evaluate_from_photos(
            spark, tinted_dir, output_dir, backbone_path=backbone_path, epochs=5
        ),
        "file_path",
    )
    assert len(rows) == 119 and all(
        row["prediction"] == row["diagnosis"] and row["qwk"] == 1
        for row in rows.values()
    )
    assert sorted(
        row.reason for row in spark.read.parquet(f"{output_dir}/quarantine").collect()
    ) == ["bad_grade", "no_photo"]
    n_val = sum(row["split"] == "val" for row in rows.values())
    metric_rows = (
        metrics.overall_metrics(spark, output_dir)
        .select("dataset", "n", "qwk")
        .collect()
    )
    assert sorted(metric_rows) == [
        ("A", n_val, 1),
        ("B", 20, 1),
        ("all", n_val + 20, 1),
    ]

    networks.grade_photos_with_network(
        spark,
        tinted_dir,
        regraded_dir,
        backbone_path=backbone_path,
        models_dir=output_dir,
    )
    assert metrics.overall_metrics(spark, regraded_dir).filter(
        "dataset = 'all'"
    ).select("n", "qwk").first() == (119, 1)
    assert scoring.score_features(spark, output_dir, feature_width=768).count() == 119
    retrained_df = graders.train_ordinal_grader(
        spark, tinted_dir, epochs=1, feature_width=768, features_dir=output_dir
    )
    assert retrained_df.count() == 99


def count_spots(image: np.ndarray) -> int:
    green = image[..., 1].astype(int)
    height, width = green.shape
    neighbourhood = [
        green[y : height - 2 + y, x : width - 2 + x] for y in range(3) for x in range(3)
    ]
    return (
        int((np.abs(neighbourhood[4] - np.median(neighbourhood, axis=0)) > 25).sum())
        if min(height, width) > 2
        else 0
    )


def test_spots_are_counted_by_contrast_and_sign():
    image = np.full((9, 9, 3), 100, np.uint8)
    image[[0, 2, 2, 6], [0, 2, 6, 4], 1] = [255, 70, 30, 120]
    assert np.expm1(extract_spot_features(image)[:9]) == pytest.approx(
        [2, 1, 3, 2, 0, 2, 1, 0, 1]
    )
    assert extract_spot_features(image[:1]).shape == (DESCRIPTOR_WIDTH,)


def test_spot_descriptor_qwk_is_comparable_to_nearest_centroid_baseline(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = collect_records(networks.evaluate_from_photos(spark, data_dir))
    images = brute.read_images(data_dir)
    expected_splits = dict(
        labels.prepare_training_set(spark, data_dir).select("row_no", "split").collect()
    )
    assert all(
        row["split"]
        == (expected_splits[row["row_no"]] if row["dataset"] == "A" else "external")
        for row in rows
    )
    splits, grades, predictions = (
        np.array([row[name] for row in rows])
        for name in ("split", "diagnosis", "prediction")
    )
    spot_counts = np.array([count_spots(images[row["file_path"]]) for row in rows])
    val_mask = splits == "val"
    centroids = [
        spot_counts[(splits == "train") & (grades == grade)].mean()
        for grade in range(5)
    ]
    val_qwk = brute.quadratic_weighted_kappa(grades[val_mask], predictions[val_mask])
    assert (
        val_qwk
        > brute.quadratic_weighted_kappa(
            grades[val_mask],
            np.abs(spot_counts[val_mask, None] - centroids).argmin(axis=1),
        )
        - 0.1
    )
    assert rows[val_mask.argmax()]["qwk"] == pytest.approx(val_qwk)
