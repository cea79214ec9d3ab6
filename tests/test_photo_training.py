"""Tests for mixup batches, training on augmented photos and grading uploads. All files are synthetic."""

import json
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gradeflow.imaging.colour import to_tensor
from gradeflow.imaging.spots import describe_blobs
from gradeflow.operators import photo_batches
from gradeflow.plans import networks
from gradeflow.sources.tables import read_table
from gradeflow.storage import Journal
from gradeflow.streaming.runner import StreamOptions
from gradeflow.streaming.uploads import stream_grade_uploads
from tests import brute
from tests.compare import index_by_key, collect_records
from tests.encoders import encode_jpeg, encode_png
from tests.tables import START_TIME, make_photo_row, read_rows, write_tables
from tests.test_networks import build_onnx_backbone, count_spots
from tests.test_sources import write_files
from tests.test_streaming import append_input_file


def test_samples_are_augmented_independently_and_mixed_without_shuffling_tensors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(photo_batches, "BATCHES_PER_GROUP", 2)
    rng = np.random.default_rng(0)
    data_dir = write_tables(
        tmp_path,
        photos=[
            make_photo_row(path, rng.integers(20, 256, (9, 7, 3))) for path in "01"
        ],
    )
    pool_df = spark.range(7).selectExpr(
        "id AS row_no", "int(id % 2 * 4) AS diagnosis", "string(id % 2) AS file_path"
    )
    samples_df = photo_batches.with_augmentation(
        photo_batches.sample_batches(pool_df, 2, batch_size=3)
    )
    preprocessed_df = photo_batches.preprocess_photos(
        read_table(spark, data_dir, "photos"), "pad"
    )
    mixup_df = photo_batches.build_mixup_tensors(
        samples_df, preprocessed_df, samples_df.columns
    )
    rows = index_by_key(mixup_df, "epoch", "draw_no")
    images = brute.read_images(data_dir)

    def build_augmented_tensor(row: dict) -> np.ndarray:
        augmentation = row["augmentation"]
        resized = brute.resize(brute.pad_to_square(images[row["file_path"]]))
        rotated = brute.flip_and_rotate(
            resized,
            augmentation["flip_h"],
            augmentation["flip_v"],
            augmentation["angle"],
        )
        return brute.normalize(brute.jitter_and_blur(rotated, augmentation)).ravel()

    augmented = {key: build_augmented_tensor(row) for key, row in rows.items()}
    assert len({row["augmentation"]["angle"] for row in rows.values()}) == 14
    assert any(
        row["lam"] < 1 and row["partner_draw_no"] != row["draw_no"]
        for row in rows.values()
    )
    for (epoch, draw_no), row in rows.items():
        expected = (
            row["lam"] * augmented[epoch, draw_no]
            + (1 - row["lam"]) * augmented[epoch, row["partner_draw_no"]]
        )
        assert_allclose(row["tensor"], expected, atol=1e-3)
    plan = mixup_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert "tensor#" in plan[0] and not any("tensor#" in line for line in plan[1:])


def test_mixup_does_not_copy_the_batch():
    partners = [0, 2, 1, *range(4, 32), 3]
    samples = [
        {
            "draw_no": draw_no,
            "batch_no": 0,
            "lam": 0.75,
            "partner_draw_no": partners[draw_no],
        }
        for draw_no in range(32)
    ]
    photos = [
        {"height": 2, "rgb": bytes([8 * sample["draw_no"]] * 12), "draws": [sample]}
        for sample in samples
    ]
    tracemalloc.start()
    ((_, batch),) = photo_batches._iter_mixup_batches(photos)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.25 * batch.nbytes
    for draw_no, partner in enumerate(partners):
        assert_allclose(
            batch[draw_no],
            brute.normalize(np.full((224, 224, 3), 6.0 * draw_no + 2 * partner)),
            atol=1e-5,
        )


def test_blobs_are_counted_per_tensor_in_a_batch():
    cells = np.full((3, 56, 56, 3), 100.0, np.float32)
    cells[0, 3, 3] = cells[0, 52, 52] = cells[0, 53, 20] = 50
    cells[2, 20, 30], cells[2, 0, 9] = 110, 200
    batch = np.stack(
        [to_tensor(image) for image in cells.repeat(4, axis=1).repeat(4, axis=2)]
    )
    expected = [
        [2, 2, 2, 0, 0, 0, 2, 2, 2] * 2,
        [0] * 18,
        [0, 0, 0, 1, 0, 0, 1, 0, 0] * 2,
    ]
    assert_allclose(np.expm1(describe_blobs(batch)), expected)


def test_batch_groups_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(photo_batches, "BATCHES_PER_GROUP", 1)
    pool_df = spark.range(100).selectExpr(
        "id AS row_no", "0 AS diagnosis", "'eye' AS file_path"
    )
    preprocessed_df = spark.createDataFrame(
        [("eye", 1, bytes(3))], "file_path string, height int, rgb binary"
    )
    samples_df = photo_batches.sample_batches(pool_df, 1, batch_size=1)
    features_df = photo_batches.map_mixup_batches(
        samples_df, preprocessed_df, lambda: describe_blobs, "features", ["draw_no"]
    )
    partition_sizes = [
        size
        for _, size in features_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 100 and max(partition_sizes) - min(partition_sizes) <= 1
    )


def test_augmented_training_qwk_is_comparable_to_nearest_centroid_baseline(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = collect_records(networks.train_on_augmented_photos(spark, data_dir))
    images = brute.read_images(data_dir)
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


def test_upload_stream_matches_batch_grades_after_restart(
    spark, tinted_dir, tmp_path, monkeypatch
):
    expected = collect_records(
        networks.evaluate_from_photos(spark, tinted_dir).filter("dataset = 'B'")
    )
    images = [brute.read_images(tinted_dir)[row["file_path"]] for row in expected]
    jpeg = encode_jpeg(images[0])
    corrupt_payloads = [
        jpeg[:-60] + jpeg[-2:],
        encode_png(images[0])[:-1],
        b"text",
        b"",
        None,
    ]
    payloads = [*map(encode_png, images), jpeg, *corrupt_payloads]
    uploads = [
        (key, "x.png", f"cam{key}" if key % 2 else None, START_TIME, payload)
        for key, payload in enumerate(payloads)
    ]
    stream_dir = tmp_path / "live"
    for table in ("labels_a", "file_listing", "photos"):
        append_input_file(
            stream_dir,
            table,
            [tuple(row.values()) for row in read_rows(tinted_dir, table)],
        )
    for batch in (uploads[::2] * 2, uploads[:9], uploads[::-1]):
        append_input_file(stream_dir, "uploads", batch)

    def run_stream():
        return stream_grade_uploads(
            spark,
            str(stream_dir),
            str(stream_dir / "out"),
            options=StreamOptions(files_per_batch=1),
        )

    def fail_on_second_commit(journal, commit_id, record):
        if commit_id == 1 and "parts" in record:
            raise InterruptedError
        original_append(journal, commit_id, record)

    original_append = Journal.append
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Journal, "append", fail_on_second_commit)
        run_stream()
    append_input_file(
        stream_dir, "labels_a", [(1000 + key, f"eye{key}", 0) for key in range(100)]
    )
    rows = index_by_key(run_stream(), "upload_id")
    assert [rows[key]["status"] for key in range(len(uploads))] == ["graded"] * 21 + [
        "unreadable"
    ] * 5
    assert [rows[key]["camera"] for key in range(len(uploads))] == [
        upload[2] for upload in uploads
    ]
    assert_allclose(
        [rows[key]["logits"] for key in range(20)],
        [row["logits"] for row in expected],
        atol=1e-9,
    )
    assert [rows[key]["prediction"] for key in range(20)] == [
        row["prediction"] for row in expected
    ]
    assert (rows[20]["width"], rows[20]["height"]) == (12, 12) and list(
        rows[21].values()
    )[3:] == [None] * 4
    assert index_by_key(
        spark.read.parquet(str(stream_dir / "out/quarantine")), "upload_id"
    ).keys() == set(range(21, 26))


def test_folder_uploads_are_graded_with_custom_backbone_and_head(
    spark, awkward_dir, tmp_path
):
    weights = np.random.default_rng(0).normal(size=(3, 32))
    image = np.full((8, 8, 3), [200, 100, 30])
    head_weights = np.random.default_rng(1).normal(size=(4, 32)).astype(np.float32)
    model = (
        1,
        "mine",
        "resnet",
        "pad",
        False,
        head_weights.tolist(),
        [0.5] * 4,
        START_TIME,
    )
    (tmp_path / "backbone.onnx").write_bytes(build_onnx_backbone(weights))
    source_paths = {
        "upload_folder": write_files(
            tmp_path / "sent", {"day 1/a.jpg": encode_png(image), "b.png": b"text"}
        ),
        "models_dir": write_tables(tmp_path / "models", saved_models=[model]),
        "backbone_path": str(tmp_path / "backbone.onnx"),
    }
    rows = index_by_key(
        stream_grade_uploads(spark, awkward_dir, **source_paths), "status"
    )
    assert rows.keys() == {"graded", "unreadable"}
    assert_allclose(
        rows["graded"]["logits"],
        head_weights @ (brute.normalize(image)[:, 0, 0] @ weights) + 0.5,
        atol=0.02,
    )
