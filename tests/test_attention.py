"""Tests for Grad-CAM overlays, the labelled attention panel and attention spread metrics."""

import numpy as np
import pytest

from gradeflow.plans import attention
from tests import brute
from tests.compare import assert_same_rows, index_by_key, collect_records
from tests.tables import START_TIME, make_photo_row, read_rows, write_tables

TOP_LEFT = [1.0, 0.0, 0.0, 0.0]
BOTTOM_RIGHT = [0.0, 0.0, 0.0, 1.0]


def decode_rgb(rgb: bytes) -> np.ndarray:
    return np.frombuffer(rgb, np.uint8).reshape(224, 224, 3)


@pytest.mark.parametrize("side", [224, 225])
def test_overlay_is_consistent_at_and_above_model_input_size(spark, tmp_path, side):
    bgr_image = np.random.default_rng(0).integers(0, 256, (side, side, 3))
    captures = [(1, 1, "A", "eye", 1, 1, [1.0], [1.0])]
    data_dir = write_tables(
        tmp_path, photos=[make_photo_row("eye.png", bgr_image)], layer_captures=captures
    )
    (row,) = collect_records(attention.gradcam_overlays(spark, data_dir))
    expected = (brute.resize(bgr_image[..., ::-1]) + [0, 0, 127.5]) / 2
    assert np.abs(decode_rgb(row["rgb"]) - expected).max() <= 0.751


def test_panel_selects_first_samples_with_photo_and_valid_capture(spark, tmp_path):
    names = ["no_capture", "no_photo", "one", "two", "three", "four", "wrong"]
    captures = [
        (key, 7, "B", name, 1, 2, BOTTOM_RIGHT, [1.0] * 4)
        for key, name in enumerate(names[1:])
    ]
    captures += [
        (20, 7, "B", "wrong", 1, 2, TOP_LEFT, [1.0] * 4),
        (21, 7, "B", "wrong", 1, 2, None, [1.0] * 4),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        labels_b=[
            (key, "test", f" {name}", 4 if name == "wrong" else 0)
            for key, name in enumerate(names)
        ],
        model_outputs=[
            (key, 7, "B", name, None, None, [-1.0] * 4, START_TIME)
            for key, name in enumerate(names)
        ],
        layer_captures=captures,
        photos=[
            make_photo_row(f"{name}.jpg", np.full((8, 8, 3), 100), "B")
            for name in names
            if name != "no_photo"
        ],
    )
    rows = index_by_key(
        attention.attention_panel(spark, data_dir, str(tmp_path / "out")),
        "correct",
        "pick_no",
    )
    expected = {
        (True, 1): "one",
        (True, 2): "two",
        (True, 3): "three",
        (False, 1): "wrong",
    }
    assert {key: row["id_code"] for key, row in rows.items()} == expected
    misclassified = rows[False, 1]
    assert (misclassified["capture_id"], misclassified["caption"]) == (
        20,
        "True: Prolif | Pred: Normal",
    )
    assert decode_rgb(misclassified["rgb"])[[0, -1], [0, -1]].tolist() == [
        [112, 55, 55],
        [55, 55, 112],
    ]
    saved_rows = collect_records(
        spark.read.parquet(str(tmp_path / "out/panels/model_id=7/split=test"))
    )
    assert [set(row["photo"]) for row in saved_rows] == [{100}] * 4


def test_attention_spread_matches_brute_force(spark, data_dir):
    outcomes, areas_by_group = {}, {}
    for row in sorted(
        read_rows(data_dir, "model_outputs"), key=lambda row: row["output_id"]
    ):
        logits = row["logits"]
        if row["true_grade"] in range(5) and (
            brute.is_finite_list(logits, 4) or brute.is_finite_list(logits, 5)
        ):
            predicted = (
                np.argmax(logits)
                if len(logits) == 5
                else sum(logit > 0 for logit in logits)
            )
            outcomes[row["model_id"], row["dataset"], row["id_code"]] = (
                predicted == row["true_grade"]
            )
    for row in read_rows(data_dir, "layer_captures"):
        if (raw_heatmap := brute.raw_heat(row)) is not None:
            is_correct = outcomes.get((row["model_id"], row["dataset"], row["id_code"]))
            key = (
                row["model_id"],
                row["dataset"],
                {True: "right", False: "wrong", None: "unknown"}[is_correct],
            )
            areas_by_group.setdefault(key, []).append(
                float((brute.heat_map(raw_heatmap) > 0.6).mean())
            )
    columns = ["model_id", "dataset", "outcome", "n", "mean_hot_area", "max_hot_area"]
    expected = [
        dict(zip(columns, [*key, len(areas), sum(areas) / len(areas), max(areas)]))
        for key, areas in areas_by_group.items()
    ]
    assert_same_rows(attention.attention_spread(spark, data_dir), expected)
