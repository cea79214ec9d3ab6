"""Luma, colour jitter, blur, contrast equalization and channel normalization."""

import math
from collections.abc import Callable

import numpy as np

from gradeflow.constants import (
    CHANNEL_MEANS,
    CHANNEL_STDS,
    EQUALIZE_CLIP_LIMIT,
    EQUALIZE_TILES,
)
from gradeflow.imaging.geometry import grid_cell_indices

LEVELS = 256

# ITU-R BT.601 luma weights of red, green and blue, in thousandths.
LUMA_WEIGHTS = (299, 587, 114)

# Linear sRGB to CIE XYZ. Dividing each row by its sum makes XYZ relative to the D65 white point.
_SRGB_TO_XYZ = np.array(
    [
        [0.412453, 0.357580, 0.180423],
        [0.212671, 0.715160, 0.072169],
        [0.019334, 0.119193, 0.950227],
    ],
    np.float32,
)
_TO_RELATIVE_XYZ = _SRGB_TO_XYZ / _SRGB_TO_XYZ.sum(axis=1, keepdims=True)
_LAB_DELTA = 6 / 29


def _weighted_channel_sum(image: np.ndarray) -> np.ndarray:
    total = LUMA_WEIGHTS[0] * image[..., 0]
    for channel in (1, 2):
        total += LUMA_WEIGHTS[channel] * image[..., channel]
    return total


def luma(image: np.ndarray) -> np.ndarray:
    """Compute the per-pixel luma of a uint8 image, rounded half up."""
    return (_weighted_channel_sum(image.astype(np.int32)) + 500) // 1000


def to_bytes(image: np.ndarray) -> np.ndarray:
    """Convert an image to uint8, rounding and clipping values to [0, 255]."""
    return (
        image
        if image.dtype == np.uint8
        else np.rint(image).clip(0, 255).astype(np.uint8)
    )


def to_tensor(image: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Convert a float image to a channels-first tensor, scaling each channel to [0, 1] and standardizing it.

    Writes to `out` if provided, otherwise modifies the image in place.
    """
    planes = image.transpose(2, 0, 1)
    tensor = planes if out is None else out
    for plane, out_plane, mean, std in zip(planes, tensor, CHANNEL_MEANS, CHANNEL_STDS):
        np.subtract(plane, 255 * mean, out=out_plane)
        out_plane *= 1 / (255 * std)
    return tensor


def color_jitter(
    image: np.ndarray,
    brightness: float,
    contrast: float,
    saturation: float,
    order: str,
    *,
    copy: bool = True
) -> np.ndarray:
    """Adjust brightness, contrast and saturation in the sequence given by their initials in `order`, e.g. "bcs".

    The adjustments blend with black, mean luma and per-pixel luma, respectively.
    If `copy` is False, the input may be modified in place.
    """
    pixels = image.astype(np.float32, copy=copy)
    for op in order:
        if op == "b":
            factor, offset = brightness, None
        elif op == "c":
            factor = contrast
            offset = (1 - contrast) * (_weighted_channel_sum(pixels).mean() / 1000)
        else:
            factor = saturation
            offset = _weighted_channel_sum(pixels)
            offset /= 1000
            offset *= 1 - saturation
        for plane in pixels.transpose(2, 0, 1):
            plane *= factor
            if offset is not None:
                plane += offset
            plane.clip(0, 255, out=plane)
    return pixels


def _blur_axis(
    plane: np.ndarray, axis: int, outer_weight: float, out: np.ndarray
) -> None:
    """Blur a contiguous plane along one axis by summing over the flattened array, then correcting the borders."""
    flat = plane.ravel()
    stride = 1 if axis else plane.shape[1]
    np.add(flat[: -2 * stride], flat[2 * stride :], out=out.ravel()[stride:-stride])
    lines = plane.swapaxes(0, axis)
    sums = out.swapaxes(0, axis)
    sums[0], sums[-1] = 2 * lines[1], 2 * lines[-2]
    out *= outer_weight
    out += plane
    out *= 1 / (1 + 2 * outer_weight)


def blur(image: np.ndarray, sigma: float, *, copy: bool = True) -> np.ndarray:
    """Apply a 3x3 Gaussian blur with reflect padding to a float image.

    Images one pixel high or wide are returned unchanged. If `copy` is False, the input may be modified in place.
    """
    if min(image.shape[:2]) == 1:
        return image
    outer_weight = math.exp(-0.5 / sigma**2)
    planes = image.transpose(2, 0, 1).astype(image.dtype, order="C", copy=copy)
    vertical_blur = np.empty_like(planes[0])
    for plane in planes:
        _blur_axis(plane, 0, outer_weight, vertical_blur)
        _blur_axis(vertical_blur, 1, outer_weight, plane)
    return planes.transpose(1, 2, 0)


def _compute_tile_luts(levels: np.ndarray, tile_ids: np.ndarray) -> np.ndarray:
    """Build each tile's lookup table from the CDF of its clipped histogram, redistributing the excess uniformly.

    Counts are scaled by the number of levels so that redistribution and rounding use integer arithmetic.
    """
    counts = np.bincount(
        (tile_ids * LEVELS + levels).ravel(), minlength=EQUALIZE_TILES**2 * LEVELS
    ).reshape(-1, LEVELS)
    tile_sizes = counts.sum(axis=1, keepdims=True).clip(min=1)
    clipped_cdf = np.minimum(
        counts, (EQUALIZE_CLIP_LIMIT * tile_sizes // LEVELS).clip(min=1)
    ).cumsum(axis=1)
    scaled_cdf = clipped_cdf * LEVELS + (tile_sizes - clipped_cdf[:, -1:]) * np.arange(
        1, LEVELS + 1
    )
    return (
        (2 * 255 * scaled_cdf + tile_sizes * LEVELS) // (2 * tile_sizes * LEVELS)
    ).astype(np.uint8)


def equalize_tiles(levels: np.ndarray) -> np.ndarray:
    """Apply contrast-limited histogram equalization to each tile independently."""
    tile_ids = grid_cell_indices(*levels.shape, EQUALIZE_TILES)
    return _compute_tile_luts(levels, tile_ids)[tile_ids, levels]


def _tile_interpolation_weights(
    length: int, padded_length: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the indices and weights of the two tiles whose centres bracket each pixel along one axis."""
    tile_coords = (
        (np.arange(length) + 0.5) * EQUALIZE_TILES / padded_length - 0.5
    ).clip(0, EQUALIZE_TILES - 1)
    lower = np.minimum(tile_coords.astype(np.intp), EQUALIZE_TILES - 2)
    upper_weight = (tile_coords - lower).astype(np.float32)
    return [(lower, 1 - upper_weight), (lower + 1, upper_weight)]


def apply_clahe(levels: np.ndarray) -> np.ndarray:
    """Apply CLAHE (Zuiderveld, 1994): like `equalize_tiles`, but interpolate the LUTs of the four nearest tiles."""
    padded = np.pad(
        levels, [(0, -length % EQUALIZE_TILES) for length in levels.shape], "reflect"
    )
    luts = _compute_tile_luts(padded, grid_cell_indices(*padded.shape, EQUALIZE_TILES))
    rows, columns = map(_tile_interpolation_weights, levels.shape, padded.shape)
    return sum(
        np.outer(row_weight, column_weight)
        * luts[np.add.outer(row * EQUALIZE_TILES, column), levels]
        for row, row_weight in rows
        for column, column_weight in columns
    )


def _to_lab_axes(image: np.ndarray) -> np.ndarray:
    """Convert sRGB to the nonlinear components f(X), f(Y) and f(Z) that combine linearly into L, a and b."""
    levels = np.arange(LEVELS, dtype=np.float32) / 255
    linear = np.where(
        levels > 0.04045, ((levels + 0.055) / 1.055) ** 2.4, levels / 12.92
    )
    xyz = linear[image] @ _TO_RELATIVE_XYZ.T
    return np.where(
        xyz > _LAB_DELTA**3, np.cbrt(xyz), xyz / (3 * _LAB_DELTA**2) + 4 / 29
    )


def _from_lab_axes(f_xyz: np.ndarray) -> np.ndarray:
    xyz = np.where(
        f_xyz > _LAB_DELTA, f_xyz * f_xyz * f_xyz, 3 * _LAB_DELTA**2 * (f_xyz - 4 / 29)
    )
    linear = (xyz @ np.linalg.inv(_TO_RELATIVE_XYZ).T).clip(0, 1)
    return to_bytes(
        255
        * np.where(
            linear > 0.0031308, 1.055 * linear ** (1 / 2.4) - 0.055, 12.92 * linear
        )
    )


def map_lightness(
    image: np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `func` to the CIE Lab lightness (scaled to 0-255), preserving a and b.

    Since a and b depend only on differences between f(X), f(Y) and f(Z), all three are shifted by the same amount.
    """
    f_xyz = _to_lab_axes(image)
    lightness = to_bytes((116 * f_xyz[..., 1] - 16) * 2.55)
    f_xyz += (func(lightness) - lightness.astype(np.float32))[..., None] / (116 * 2.55)
    return _from_lab_axes(f_xyz)
