"""Tests for photo preprocessing, augmentation, mixup and attention maps against brute-force references."""

import itertools

import numpy as np
import pytest
from numpy.testing import assert_allclose
from gradeflow.plans import attention, labels
from tests import brute
from tests.compare import index_by_key, collect_records
from tests.tables import make_photo_row, read_rows, write_tables


def pair_rows_with_images(result, data_dir):
    """Return a (result row, decoded image) pair for each readable photo."""
    rows = index_by_key(result, "file_path")
    images = brute.read_images(data_dir)
    assert rows.keys() == images.keys()
    return [(rows[path], image) for path, image in images.items()]


def decode_rgb(rgb: bytes, reference_image: np.ndarray) -> np.ndarray:
    return np.frombuffer(rgb, np.uint8).reshape(reference_image.shape)


def assert_uniform(values, low, high):
    assert low <= min(values) and max(values) <= high
    assert brute.ks_statistic(values, lambda x: (x - low) / (high - low)) < 2 / np.sqrt(
        len(values)
    )


def test_gradcam_heatmaps_match_reference(spark, data_dir, tmp_path):
    raw_heatmaps = {
        row["capture_id"]: brute.raw_heat(row)
        for row in read_rows(data_dir, "layer_captures")
    }
    rows = index_by_key(
        attention.gradcam_heatmaps(spark, data_dir, str(tmp_path), keep_maps=True),
        "capture_id",
    )
    assert rows.keys() == {
        capture_id
        for capture_id, heatmap in raw_heatmaps.items()
        if heatmap is not None
    }
    assert (
        index_by_key(
            spark.read.parquet(str(tmp_path / "quarantine")), "capture_id"
        ).keys()
        == raw_heatmaps.keys() - rows.keys()
    )
    for capture_id, row in rows.items():
        expected = brute.heat_map(raw_heatmaps[capture_id])
        assert (row["peak_row"], row["peak_col"]) == np.unravel_index(
            raw_heatmaps[capture_id].argmax(), raw_heatmaps[capture_id].shape
        )
        assert_allclose(row["heat_map"], expected.ravel(), atol=1e-6)
        assert_allclose(
            [row["mean_heat"], *row["pooled"]],
            [expected.mean(), *brute.pooled(expected)],
            atol=1e-10,
        )


def test_gradcam_overlay_is_red_at_high_activation_and_blue_at_low(spark, tmp_path):
    photos = [
        make_photo_row(path, np.full((8, 8, 3), intensity), id_code="eye")
        for path, intensity in [("a", 100), ("b", 0)]
    ]
    captures = [
        (capture_id, 1, "A", id_code, 1, 2, [1.0, 0.0, 0.0, 0.0], [1.0] * 4)
        for capture_id, id_code in enumerate(["eye", "other"])
    ]
    (row,) = collect_records(
        attention.gradcam_overlays(
            spark, write_tables(tmp_path, photos=photos, layer_captures=captures)
        )
    )
    overlay = np.frombuffer(row["rgb"], np.uint8).reshape(224, 224, 3)
    assert overlay[0, 0].tolist() == [114, 50, 50]
    assert overlay[-1, -1].tolist() == [50, 50, 114]
