"""Handcrafted features for retinal images and their tensors, based mainly on counts of small spots."""

import itertools
import math
from functools import reduce

import numpy as np

from gradeflow.constants import CHANNEL_MEANS, CHANNEL_STDS

# Contrast thresholds: a pixel is a spot if its green value differs from the local median by more than the threshold.
SPOT_CONTRASTS = (15, 25, 40)

# Dark, bright and total counts per threshold, plus the mean and standard deviation of each channel.
DESCRIPTOR_WIDTH = 3 * len(SPOT_CONTRASTS) + 6

# Blob detection on tensors: cell size in pixels, blob radii in cells, and relative contrast thresholds.
_BLOB_CELL_SIZE = 4
BLOB_RADII = (2, 3)
BLOB_CONTRASTS = (0.08, 0.14, 0.22)
_MIN_DISC_BRIGHTNESS = 0.05


def _subtract_local_median(plane: np.ndarray) -> np.ndarray:
    """Subtract the median of its 3x3 neighbourhood from each pixel, excluding border pixels."""
    if min(plane.shape) < 3:
        return np.zeros(0)
    windows = np.lib.stride_tricks.sliding_window_view(plane, (3, 3)).reshape(-1, 9)
    return windows[:, 4].astype(np.int16) - np.partition(windows, 4, axis=1)[:, 4]


def extract_spot_features(image: np.ndarray) -> np.ndarray:
    """Extract log spot counts and channel statistics from an image of any size.

    Spots are detected in the green channel, where haemorrhages (dark) and exudates (bright) are most visible.
    """
    residuals = _subtract_local_median(image[..., 1])
    features = []
    for threshold in SPOT_CONTRASTS:
        dark_count = np.count_nonzero(residuals < -threshold)
        bright_count = np.count_nonzero(residuals > threshold)
        features += [dark_count, bright_count, dark_count + bright_count]
    pixels = image.reshape(-1, 3)
    return np.concatenate(
        [np.log1p(features), pixels.mean(axis=0) / 255, pixels.std(axis=0) / 255]
    )


def _cell_means(plane: np.ndarray) -> np.ndarray:
    row_sums = reduce(
        np.add, (plane[start::_BLOB_CELL_SIZE] for start in range(_BLOB_CELL_SIZE))
    )
    return (
        reduce(
            np.add,
            (row_sums[:, start::_BLOB_CELL_SIZE] for start in range(_BLOB_CELL_SIZE)),
        )
        / _BLOB_CELL_SIZE**2
    )


def _ring_offsets(radius: int, grid_size: int) -> np.ndarray:
    """Return flat offsets to the eight cells approximately `radius` away from a cell in a row-major square grid."""
    diagonal = max(round(radius / math.sqrt(2)), 1)
    offsets = [
        (0, radius),
        (0, -radius),
        (radius, 0),
        (-radius, 0),
        *itertools.product((diagonal, -diagonal), repeat=2),
    ]
    return np.array(offsets) @ (grid_size, 1)


def _find_local_extrema(
    grids: np.ndarray, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices of the local minima and maxima (including ties) at least `margin` cells from any edge."""
    grid_size = grids.shape[-1]
    cells = grids.ravel()
    interior_mask = np.zeros(grids.shape, bool)
    interior_mask[:, margin:-margin, margin:-margin] = True
    start = grid_size + 1
    end = len(cells) - grid_size - 1
    centre = cells[start:end]
    is_interior = interior_mask.ravel()[start:end]
    neighbours = [
        cells[start + offset : end + offset] for offset in _ring_offsets(1, grid_size)
    ]
    is_minimum = centre <= reduce(np.minimum, neighbours)
    is_maximum = centre >= reduce(np.maximum, neighbours)
    return start + np.flatnonzero(is_minimum & is_interior), start + np.flatnonzero(
        is_maximum & is_interior
    )


def describe_blobs(tensors: np.ndarray) -> np.ndarray:
    """Extract log blob counts from a normalized tensor or a batch of tensors.

    Resizing spreads each spot into a blob: a local extremum in the green channel that contrasts with its entire
    surrounding ring, which excludes vessels and the edge of the retinal disc. Contrast is relative to the disc's
    brightness, so the features are largely invariant to flips, rotation and colour jitter.
    """
    if tensors.ndim == 3:
        return describe_blobs(tensors[None])[0]
    green = (
        np.stack([_cell_means(tensor[1]) for tensor in tensors]) * CHANNEL_STDS[1]
        + CHANNEL_MEANS[1]
    )
    brightness = (
        np.quantile(green.reshape(len(green), -1), 0.75, axis=1)
        .astype(np.float64)
        .clip(min=_MIN_DISC_BRIGHTNESS)
    )
    ring_threshold, brightness = (brightness / 3).astype(
        green.dtype
    ), brightness.astype(green.dtype)
    cells, (minima, maxima) = green.ravel(), _find_local_extrema(green, max(BLOB_RADII))

    def count_blobs(indices: np.ndarray, radius: int, *, dark: bool) -> np.ndarray:
        image_ids = indices // green[0].size
        ring = cells.take(np.add.outer(_ring_offsets(radius, green.shape[-1]), indices))
        ring_min = ring.min(axis=0)
        contrasts = (
            ring_min - cells[indices] if dark else cells[indices] - ring.max(axis=0)
        ) / brightness[image_ids]
        is_blob = np.less.outer(BLOB_CONTRASTS, contrasts) & (
            ring_min > ring_threshold[image_ids]
        )
        return np.column_stack(
            [np.bincount(image_ids[mask], minlength=len(green)) for mask in is_blob]
        )

    counts = []
    for radius in BLOB_RADII:
        dark_counts = count_blobs(minima, radius, dark=True)
        bright_counts = count_blobs(maxima, radius, dark=False)
        counts += [dark_counts, bright_counts, dark_counts + bright_counts]
    return np.log1p(np.hstack(counts))
