"""Grad-CAM (Selvaraju et al., 2017) attention heatmaps, computed from captured activations and gradients."""

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import BORDER_LUMA_THRESHOLD, IMAGE_KEY, INPUT_SIZE
from gradeflow.functions.numeric import all_finite
from gradeflow.imaging.colour import luma, to_bytes
from gradeflow.imaging.geometry import block_means, grid_cell_indices, resize_planes
from gradeflow.operators.arrow import map_rows
from gradeflow.operators.joins import salted_join, prefilter_by_keys
from gradeflow.operators.photos import PHOTO_KEY, map_pictures, readable
from gradeflow.operators.ranking import earliest_per_key
from gradeflow.operators.tensors import POOL_BLOCK, from_input_size, to_input_size

CAPTURE_KEY = ("capture_id", "model_id", *IMAGE_KEY)
_CAPTURE_COLUMNS = ("side", "activations", "gradients")

# Avoids division by zero in min-max normalization, so a constant heatmap becomes all zeros.
_NORMALIZATION_EPSILON = 1e-8

# Heatmap opacity for a standalone overlay, and for one shown next to the original photo.
OVERLAY_OPACITY = 0.5
PANEL_OPACITY = 0.45

# Pixels with a heatmap value above this threshold count as attended to by the model.
HOT_THRESHOLD = 0.6


def _capture_rejection_reason() -> Column:
    expected_size = F.col("n_maps").cast("double") * F.col("side") * F.col("side")
    has_valid_shape = (
        (F.least("n_maps", "side") > 0)
        & (F.array_size("activations") == expected_size)
        & (F.array_size("gradients") == expected_size)
    )
    is_finite = all_finite(F.col("activations")) & all_finite(F.col("gradients"))
    return F.when(~has_valid_shape.eqNullSafe(True), "wrong_shape").when(
        ~is_finite, "not_finite"
    )


def filter_valid_captures(captures: DataFrame) -> DataFrame:
    """Return captures whose activations and gradients each contain n_maps x side x side finite values."""
    return captures.filter(_capture_rejection_reason().isNull())


def filter_invalid_captures(captures: DataFrame) -> DataFrame:
    """Return captures that fail validation, with the rejection `reason`."""
    return captures.withColumn("reason", _capture_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def _compute_grad_cam(
    side: int, activations: np.ndarray, gradients: np.ndarray
) -> np.ndarray:
    """Sum the activation maps weighted by their mean gradients and apply ReLU. Cells are in row-major order."""
    channel_weights = gradients.reshape(-1, side * side).mean(
        axis=1, keepdims=True, dtype=np.float64
    )
    return (
        (activations.reshape(-1, side * side) * channel_weights).sum(axis=0).clip(min=0)
    )


def _build_heatmap(side: int, raw_heat: np.ndarray) -> np.ndarray:
    """Resize a raw Grad-CAM map to the input size and normalize it to [0, 1].

    Subtracting the minimum before resizing prevents rounding noise in a constant map.
    """
    heatmap = resize_planes(
        (raw_heat - raw_heat.min()).reshape(side, side), INPUT_SIZE, antialias=False
    )
    heatmap -= heatmap.min()
    return heatmap / (heatmap.max() + _NORMALIZATION_EPSILON)


def heat_maps(captures: DataFrame, *, full: bool = True) -> DataFrame:
    """Compute each valid capture's peak cell, `mean_heat`, `pooled` block means and, if `full`, its `heat_map`."""

    def summarize_heatmap(
        side: int, activations: np.ndarray, gradients: np.ndarray
    ) -> dict:
        raw_heat = _compute_grad_cam(side, activations, gradients)
        heatmap = _build_heatmap(side, raw_heat)
        peak_row, peak_col = divmod(int(raw_heat.argmax()), side)
        return {
            "peak_row": peak_row,
            "peak_col": peak_col,
            "mean_heat": heatmap.mean(),
            "pooled": block_means(heatmap, POOL_BLOCK).ravel(),
            "heat_map": heatmap.astype(np.float32).ravel() if full else None,
        }

    schema = "peak_row int, peak_col int, mean_heat double, pooled array<double>"
    schema += ", heat_map array<float>" if full else ""
    return map_rows(captures, summarize_heatmap, _CAPTURE_COLUMNS, schema, CAPTURE_KEY)


def compute_hot_areas(captures: DataFrame) -> DataFrame:
    """Compute each valid capture's `hot_area`, the fraction of its heatmap above `HOT_THRESHOLD`."""

    def compute_hot_area(
        side: int, activations: np.ndarray, gradients: np.ndarray
    ) -> dict:
        return {
            "hot_area": (
                _build_heatmap(side, _compute_grad_cam(side, activations, gradients))
                > HOT_THRESHOLD
            ).mean()
        }

    return map_rows(
        captures, compute_hot_area, _CAPTURE_COLUMNS, "hot_area double", CAPTURE_KEY
    )


def prefilter_captured_photos(captures: DataFrame, photos: DataFrame) -> DataFrame:
    """Return the readable photos of captured images without shuffling them. A few false positives may remain."""
    return readable(prefilter_by_keys(photos, captures, IMAGE_KEY))


def _with_first_photo(captures: DataFrame, photo_summaries: DataFrame) -> DataFrame:
    """Join each capture's `raw_heat` to the summary of its image's first photo by file path.

    Captures are reduced to raw Grad-CAM maps and photos to summaries before the join, to limit shuffle size.
    """
    first_photos = earliest_per_key(photo_summaries, IMAGE_KEY, "file_path")
    raw_heatmaps = map_rows(
        captures,
        lambda *capture_values: {"raw_heat": _compute_grad_cam(*capture_values)},
        _CAPTURE_COLUMNS,
        "raw_heat array<double>",
        [*CAPTURE_KEY, "side"],
    )
    return salted_join(
        raw_heatmaps,
        first_photos,
        IMAGE_KEY,
        spread_by=["capture_id"],
        keys_like=captures,
    )


def _pack_border_mask(picture: np.ndarray) -> dict:
    return {
        "border": zlib.compress(np.packbits(luma(picture) <= BORDER_LUMA_THRESHOLD), 1)
    }


def _border_shares(
    side: int, raw_heat: np.ndarray, height: int, width: int, border: bytes
) -> dict:
    is_border = np.unpackbits(
        np.frombuffer(zlib.decompress(border), np.uint8), count=height * width
    )
    heatmap = raw_heat[grid_cell_indices(height, width, side).ravel()]
    return (
        {
            "heat_share": heatmap @ is_border / heatmap.sum(),
            "area_share": is_border.mean(),
        }
        if heatmap.any()
        else {}
    )


def compute_border_attention(captures: DataFrame, photos: DataFrame) -> DataFrame:
    """Compute the dark border's `heat_share` and `area_share` per valid capture with a photo and a nonzero map."""
    keep = [*PHOTO_KEY, "height", "width"]
    borders = map_pictures(
        prefilter_captured_photos(captures, photos),
        _pack_border_mask,
        "border binary",
        keep=keep,
    )
    shares = map_rows(
        _with_first_photo(captures, borders),
        _border_shares,
        ["side", "raw_heat", "height", "width", "border"],
        "heat_share double, area_share double",
        CAPTURE_KEY,
    )
    return shares.filter(F.col("heat_share").isNotNull())


def render_overlays(
    captures: DataFrame, photos: DataFrame, opacity: float = OVERLAY_OPACITY
) -> DataFrame:
    """Return the `file_path`, input-sized `photo` and `rgb` heatmap overlay for each valid capture with a photo."""

    def blend_heatmap(side: int, raw_heat: np.ndarray, photo: bytes) -> dict:
        picture = from_input_size(photo)
        # The "jet" colormap: red, green and blue peak at heatmap values of 0.75, 0.5 and 0.25.
        peaks = np.array([3, 2, 1])[:, None, None]
        colours = 255 * (1.5 - np.abs(4 * _build_heatmap(side, raw_heat) - peaks)).clip(
            0, 1
        ).transpose(1, 2, 0)
        return {"rgb": to_bytes(picture + opacity * (colours - picture)).tobytes()}

    captured_photos = prefilter_captured_photos(captures, photos)
    resized = map_pictures(
        captured_photos,
        lambda picture: {"photo": to_input_size(picture)},
        "photo binary",
        keep=PHOTO_KEY,
    )
    keep = [*CAPTURE_KEY, "file_path", "photo"]
    return map_rows(
        _with_first_photo(captures, resized),
        blend_heatmap,
        ["side", "raw_heat", "photo"],
        "rgb binary",
        keep,
    )
