"""Brute-force reference implementations for checking the library's optimized code."""

import itertools
import math
from fractions import Fraction

import numpy as np

from tests.tables import read_rows

MEANS = np.array([0.485, 0.456, 0.406])
STDS = np.array([0.229, 0.224, 0.225])
_CLOCKWISE_OFFSETS = [
    (0, 1),
    (1, 1),
    (1, 0),
    (1, -1),
    (0, -1),
    (-1, -1),
    (-1, 0),
    (-1, 1),
]


def is_finite_list(values: list | None, length: int) -> bool:
    return (
        values is not None
        and len(values) == length
        and all(v is not None and math.isfinite(v) for v in values)
    )


def read_graded_outputs(
    data_dir: str, n_logits: int
) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Return the logits and true grades of valid, deduplicated outputs, grouped by model and dataset."""
    groups = {}
    for row in {
        row["output_id"]: row for row in read_rows(data_dir, "model_outputs")
    }.values():
        if row["true_grade"] in range(5) and is_finite_list(row["logits"], n_logits):
            groups.setdefault((row["model_id"], row["dataset"]), []).append(
                (row["logits"], row["true_grade"])
            )
    return {key: tuple(map(np.array, zip(*rows))) for key, rows in groups.items()}


def last_vectors(data_dir: str) -> dict[tuple, dict]:
    rows = sorted(
        read_rows(data_dir, "image_features"), key=lambda row: row["feature_id"]
    )
    return {
        (row["dataset"], row["id_code"]): row
        for row in rows
        if is_finite_list(row["features"], 32)
    }


def quadratic_weighted_kappa(y_true, y_pred) -> float | None:
    observed = np.zeros((5, 5))
    np.add.at(observed, (np.array(y_true, int), np.array(y_pred, int)), 1)
    penalty = np.array(
        [[(row - column) ** 2 for column in range(5)] for row in range(5)]
    )
    expected = (penalty * np.outer(observed.sum(1), observed.sum(0))).sum()
    return (
        float(1 - (penalty * observed).sum() * observed.sum() / expected)
        if expected
        else None
    )


def auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return float(
        (
            np.sign(np.subtract.outer(scores[is_positive], scores[~is_positive])).mean()
            + 1
        )
        / 2
    )


def ks_statistic(values, cdf) -> float:
    expected = cdf(np.sort(values))
    ecdf = np.arange(len(expected) + 1) / len(expected)
    return max((ecdf[1:] - expected).max(), (expected - ecdf[:-1]).max())


def read_images(data_dir: str) -> dict[str, np.ndarray]:
    """Return each readable photo as an RGB array, keyed by file path."""
    images = {}
    for row in read_rows(data_dir, "photos"):
        shape = (row["height"] or 0, row["width"] or 0, row["channels"] or 0)
        if (
            min(shape) > 0
            and shape[2] in (1, 3, 4)
            and len(row["pixels"] or b"") == math.prod(shape)
        ):
            pixels = np.array(list(row["pixels"])).reshape(shape)
            images[row["file_path"]] = (
                np.dstack([pixels] * 3) if shape[2] == 1 else pixels[..., 2::-1]
            )
    return images


def to_luma(image: np.ndarray) -> np.ndarray:
    return (image.astype(int) @ [299, 587, 114] + 500) // 1000


def pad_to_square(image: np.ndarray) -> np.ndarray:
    padding = [max(image.shape[:2]) - length for length in image.shape[:2]]
    return np.pad(image, [*((pad // 2, pad - pad // 2) for pad in padding), (0, 0)])


def _resample_rows(values: np.ndarray) -> np.ndarray:
    scale, rows = len(values) / 224, []
    for target in range(224):
        centre, radius = (target + 0.5) * scale, max(1, scale)
        support = [
            source
            for source in range(len(values))
            if abs(source + 0.5 - centre) < radius
        ]
        weights = [1 - abs(source + 0.5 - centre) / radius for source in support]
        rows.append(
            sum(weight * values[source] for weight, source in zip(weights, support))
            / sum(weights)
        )
    return np.array(rows)


def resize(image: np.ndarray) -> np.ndarray:
    return _resample_rows(_resample_rows(image).swapaxes(0, 1)).swapaxes(0, 1)


def normalize(image: np.ndarray) -> np.ndarray:
    return ((image / 255 - MEANS) / STDS).transpose(2, 0, 1)


def pooled(channels: np.ndarray) -> np.ndarray:
    return channels.reshape(-1, 7, 32, 7, 32).mean(axis=(2, 4)).ravel()


def find_connected_components(mask: np.ndarray) -> list[set]:
    """Find the 8-connected components by flood fill, in row-major order of their first pixels."""
    unvisited = set(zip(*(axis.tolist() for axis in np.nonzero(mask))))
    components = []
    while unvisited:
        region, frontier = set(), {min(unvisited)}
        while frontier:
            region |= frontier
            unvisited -= frontier
            frontier = {
                (y + dy, x + dx) for y, x in frontier for dy, dx in _CLOCKWISE_OFFSETS
            } & unvisited
        components.append(region)
    return components


def outline_area(region: set) -> float:
    """Trace a region's outer contour and compute its area with the shoelace formula."""
    pixel, direction, edges = min(region), 7, {}
    while len(region) > 1:
        for turn in range(-2, 6):
            dy, dx = _CLOCKWISE_OFFSETS[(direction + turn) % 8]
            if (next_pixel := (pixel[0] + dy, pixel[1] + dx)) in region:
                break
        if (pixel, next_pixel) in edges:
            break
        edges[pixel, next_pixel] = pixel[0] * next_pixel[1] - pixel[1] * next_pixel[0]
        pixel, direction = next_pixel, direction + turn
    return abs(sum(edges.values())) / 2


def compute_crop_box(image: np.ndarray) -> dict:
    regions = find_connected_components(to_luma(image) > 10)
    if not regions:
        return {
            "n_regions": 0,
            **dict.fromkeys(["box_x", "box_y", "box_w", "box_h", "fill_ratio"]),
            "crop": False,
        }
    largest_region = max(regions, key=outline_area)
    rows, columns = zip(*largest_region)
    width = max(columns) - min(columns) + 1
    height = max(rows) - min(rows) + 1
    box = {"box_x": min(columns), "box_y": min(rows), "box_w": width, "box_h": height}
    should_crop = width > image.shape[1] / 2 and height > image.shape[0] / 2
    return {
        "n_regions": len(regions),
        **box,
        "fill_ratio": len(largest_region) / (width * height),
        "crop": should_crop,
    }


def crop_image(image: np.ndarray) -> np.ndarray:
    box = compute_crop_box(image)
    return (
        image[box["box_y"] :, box["box_x"] :][: box["box_h"], : box["box_w"]]
        if box["crop"]
        else image
    )


def equalize_tiles(levels: np.ndarray) -> np.ndarray:
    height, width = levels.shape
    tiles, result = {}, np.zeros_like(levels)
    for y, x in itertools.product(range(height), range(width)):
        tiles.setdefault((8 * y // height, 8 * x // width), []).append((y, x))
    for pixels in tiles.values():
        histogram = np.bincount([levels[pixel] for pixel in pixels], minlength=256)
        clipped = np.minimum(histogram, max(1, 2 * len(pixels) // 256)).tolist()
        excess_per_bin = Fraction(len(pixels) - sum(clipped), 256)
        for pixel in pixels:
            end = int(levels[pixel]) + 1
            result[pixel] = math.floor(
                255 * (sum(clipped[:end]) + excess_per_bin * end) / len(pixels)
                + Fraction(1, 2)
            )
    return result


def flip_and_rotate(
    image: np.ndarray, flip_h: bool, flip_v: bool, angle: float
) -> np.ndarray:
    flipped = np.flip(
        image, [axis for axis, flip in enumerate([flip_v, flip_h]) if flip]
    )
    height, width, _ = image.shape
    inverse_rotation = complex(
        math.cos(math.radians(angle)), -math.sin(math.radians(angle))
    )
    result = np.zeros_like(image)
    for y, x in itertools.product(range(height), range(width)):
        source_point = (
            complex(x + 0.5 - width / 2, height / 2 - y - 0.5) * inverse_rotation
        )
        row = math.floor(height / 2 - source_point.imag)
        column = math.floor(width / 2 + source_point.real)
        if 0 <= row < height and 0 <= column < width:
            result[y, x] = flipped[row, column]
    return result


def jitter_and_blur(image: np.ndarray, params: dict) -> np.ndarray:
    values = image.astype(float)
    for op_code in params["jitter_order"]:
        gray = (values @ [0.299, 0.587, 0.114])[..., None]
        name, base = {
            "b": ("brightness", 0),
            "c": ("contrast", gray.mean()),
            "s": ("saturation", gray),
        }[op_code]
        values = np.clip(params[name] * values + (1 - params[name]) * base, 0, 255)
    height, width, _ = image.shape
    if 1 in (height, width):
        return values
    padded = values[[1, *range(height), -2]][:, [1, *range(width), -2]]
    kernel = {
        (y, x): math.exp(-((y - 1) ** 2 + (x - 1) ** 2) / (2 * params["sigma"] ** 2))
        for y in range(3)
        for x in range(3)
    }
    blurred = sum(
        weight * padded[y : y + height, x : x + width]
        for (y, x), weight in kernel.items()
    )
    return blurred / sum(kernel.values())


def raw_heat(capture: dict) -> np.ndarray | None:
    n_maps, side = capture["n_maps"], capture["side"]
    tensors = [capture["activations"], capture["gradients"]]
    if min(n_maps, side) <= 0 or not all(
        is_finite_list(tensor, n_maps * side * side) for tensor in tensors
    ):
        return None
    activations, gradients = np.reshape(tensors, (2, n_maps, side, side))
    return np.maximum(
        sum(
            activation * gradient.mean()
            for activation, gradient in zip(activations, gradients)
        ),
        0,
    )


def heat_map(cam: np.ndarray) -> np.ndarray:
    centres = (np.arange(224) + 0.5) * len(cam) / 224 - 0.5
    for _ in range(2):
        cam = np.array([np.interp(centres, range(len(row)), row) for row in cam]).T
    return (cam - cam.min()) / (cam.max() - cam.min() + 1e-8)
