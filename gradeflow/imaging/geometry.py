"""Image padding, resizing, flipping and rotation."""

import math

import numpy as np

_ROWS_PER_STRIP = 64
_COLUMNS_PER_STRIP = 32

# Weight strips for recent sizes. A `functools.lru_cache` wrapper cannot be pickled by value for the executors.
_STRIP_CACHE: dict[tuple, list] = {}
_MAX_STRIP_CACHE_SIZE = 128


def pad_to_square(image: np.ndarray) -> np.ndarray:
    """Zero-pad an image to a square, keeping it centred. Odd padding adds the extra pixel on the right or bottom."""
    height, width = image.shape[:2]
    size = max(height, width)
    top = (size - height) // 2
    left = (size - width) // 2
    padded = np.zeros_like(image, shape=(size, size, 3))
    padded[top : top + height, left : left + width] = image
    return padded


def _triangle_weights(src_size: int, dst_size: int, antialias: bool) -> np.ndarray:
    """Build the (dst_size, src_size) resampling matrix for one axis, using half-pixel centres."""
    scale = src_size / dst_size
    radius = max(scale, 1.0) if antialias else 1.0
    distances = np.subtract.outer(
        (np.arange(dst_size) + 0.5) * scale, np.arange(src_size) + 0.5
    )
    weights = np.maximum(1 - np.abs(distances) / radius, 0)
    return weights / weights.sum(axis=1, keepdims=True)


def _get_weight_strips(
    src_size: int, dst_size: int, antialias: bool, num_strips: int
) -> list[tuple[slice, slice, np.ndarray]]:
    """Split `_triangle_weights` into (destination slice, source slice, weights) strips, trimming all-zero columns."""
    key = src_size, dst_size, antialias, num_strips
    if cached := _STRIP_CACHE.get(key):
        return cached
    strips, start = [], 0
    for strip in np.array_split(
        _triangle_weights(src_size, dst_size, antialias), min(num_strips, dst_size)
    ):
        first, last = np.flatnonzero(strip.any(axis=0))[[0, -1]]
        strips.append(
            (
                slice(start, start + len(strip)),
                slice(first, last + 1),
                strip[:, first : last + 1].copy(),
            )
        )
        start += len(strip)
    if len(_STRIP_CACHE) >= _MAX_STRIP_CACHE_SIZE:
        _STRIP_CACHE.clear()
    _STRIP_CACHE[key] = strips
    return strips


def resize_planes(
    planes: np.ndarray, size: int, *, antialias: bool = True, dtype: type = np.float64
) -> np.ndarray:
    """Resize the last two axes to (size, size) using bilinear interpolation, without rounding.

    `antialias` widens the filter when downsampling. Sums use double precision regardless of the output float `dtype`.
    """
    *batch_dims, height, width = planes.shape
    intermediate = np.empty((*batch_dims, size, width))
    resized = np.empty((math.prod(batch_dims) * size, size), dtype)
    for dst, src, weights in _get_weight_strips(
        height, size, antialias, math.ceil(height / _ROWS_PER_STRIP)
    ):
        np.matmul(
            weights,
            np.ascontiguousarray(planes[..., src, :], np.float64),
            out=intermediate[..., dst, :],
        )
    for dst, src, weights in _get_weight_strips(
        width, size, antialias, math.ceil(size / _COLUMNS_PER_STRIP)
    ):
        resized[:, dst] = intermediate.reshape(-1, width)[:, src] @ weights.T
    return resized.reshape(*batch_dims, size, size)


def resize(image: np.ndarray, size: int, dtype: type = np.float64) -> np.ndarray:
    """Resize an image to (size, size), returning unrounded floats."""
    return resize_planes(image.transpose(2, 0, 1), size, dtype=dtype).transpose(1, 2, 0)


def block_means(planes: np.ndarray, block_size: int) -> np.ndarray:
    """Average-pool square planes over non-overlapping `block_size` x `block_size` blocks."""
    weights = (
        np.repeat(
            np.eye(planes.shape[-1] // block_size, dtype=planes.dtype),
            block_size,
            axis=1,
        )
        / block_size
    )
    return weights @ np.ascontiguousarray(planes) @ weights.T


def grid_cell_indices(height: int, width: int, grid_size: int) -> np.ndarray:
    """Return each pixel's row-major cell index in a `grid_size` x `grid_size` grid over the image."""
    return np.add.outer(
        np.arange(height) * grid_size // height * grid_size,
        np.arange(width) * grid_size // width,
    )


def _source_indices(
    row_offsets: np.ndarray, column_offsets: np.ndarray, length: int, flipped: bool
) -> np.ndarray:
    """Map summed row and column offsets to 1-based source indices on one axis. 0 and `length` + 1 are out of bounds."""
    coords = np.add.outer(row_offsets, column_offsets)
    indices = np.floor(coords, out=coords).astype(np.int32)
    indices.clip(np.int32(-1), np.int32(length), out=indices)
    return (
        np.subtract(length, indices, out=indices)
        if flipped
        else np.add(indices, 1, out=indices)
    )


def flip_and_rotate(
    image: np.ndarray, flip_h: bool, flip_v: bool, angle: float
) -> np.ndarray:
    """Flip an image, then rotate it counter-clockwise by `angle` degrees about its centre.

    Preserves the image size, uses nearest-neighbour sampling and fills out-of-bounds pixels with black.
    """
    height, width = image.shape[:2]
    sin = math.sin(math.radians(angle))
    cos = math.cos(math.radians(angle))
    y = np.arange(height) + 0.5 - height / 2
    x = np.arange(width) + 0.5 - width / 2
    src_indices = _source_indices(cos * y + height / 2, sin * x, height, flip_v)
    src_indices *= width + 2
    src_indices += _source_indices(width / 2 - sin * y, cos * x, width, flip_h)
    src_indices = src_indices.astype(np.intp)
    padded = np.zeros((height + 2, width + 2), image.dtype)
    rotated = np.empty((3, height, width), image.dtype)
    for channel, plane in enumerate(rotated):
        padded[1:-1, 1:-1] = image[..., channel]
        # All indices are in range; mode="wrap" only avoids an extra copy in NumPy.
        padded.take(src_indices, out=plane, mode="wrap")
    return rotated.transpose(1, 2, 0)
