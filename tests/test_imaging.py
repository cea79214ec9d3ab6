"""Unit tests for the single-image helpers. These run without Spark."""

import numpy as np
import pytest
from hypothesis import settings

from gradeflow.imaging import colour
from gradeflow.imaging.geometry import flip_and_rotate, pad_to_square

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def make_image_from_ascii(*rows: str) -> np.ndarray:
    return np.array(
        [[[200 * (char == "#")] * 3 for char in row] for row in rows], np.uint8
    )


def make_gradient_image(height: int, width: int) -> np.ndarray:
    y, x = np.mgrid[:height, :width]
    return np.dstack([60 + 3 * x, 200 - 2 * y, 90 + x + y]).astype(np.uint8)


def test_odd_padding_adds_extra_pixel_at_bottom_and_right():
    assert pad_to_square(make_image_from_ascii("#####", "#####"))[:, 0, 0].tolist() == [
        0,
        200,
        200,
        0,
        0,
    ]
    assert pad_to_square(make_image_from_ascii(*["##"] * 5))[0, :, 0].tolist() == [
        0,
        200,
        200,
        0,
        0,
    ]


def test_90_degree_rotation_is_counter_clockwise():
    image = make_gradient_image(6, 6)
    assert np.array_equal(flip_and_rotate(image, False, False, 90), np.rot90(image))


def test_identity_lightness_mapping_preserves_image():
    image = np.random.default_rng(0).integers(0, 256, (50, 60, 3), np.uint8)
    assert np.array_equal(
        colour.map_lightness(image, lambda lightness: lightness), image
    )


def test_lightness_matches_cie_lab():
    captured = []
    primaries = np.array(
        [[[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255]]], np.uint8
    )
    colour.map_lightness(
        primaries, lambda lightness: captured.append(lightness) or lightness
    )
    assert captured[0].ravel().tolist() == [
        round(2.55 * value) for value in (53.24, 87.73, 32.30, 100)
    ]


def test_clahe_matches_tile_equalization_at_centres_and_smooths_boundaries():
    y, x = np.mgrid[:168, :168]
    intensities = (100 + 25 * np.sin(x / 17) + 25 * np.cos(y / 23)).astype(np.uint8)
    blended = colour.apply_clahe(intensities)
    tiled = colour.equalize_tiles(intensities).astype(float)
    assert blended[10::21, 10::21] == pytest.approx(tiled[10::21, 10::21])
    assert np.abs(np.diff(blended)).max() < np.abs(np.diff(tiled)).max() / 3
