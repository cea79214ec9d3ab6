"""Operators for the photos table: validation, per-image transforms and pixel statistics.

Pixels make up most of the data, so they are aggregated in the task that reads them and never exploded.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import BORDER_LUMA_THRESHOLD, CHANNEL_NAMES, IMAGE_KEY
from gradeflow.functions.images import (
    is_readable_photo,
    normalize_std,
    normalize_value,
    restore_value,
)
from gradeflow.imaging.colour import luma
from gradeflow.operators.arrow import map_rows

PHOTO_KEY = ("file_path", *IMAGE_KEY)
PICTURE_COLUMNS = ("height", "width", "channels", "pixels")
STATS = ("brightness", "contrast", "r_mean", "g_mean", "b_mean")


def readable(photos: DataFrame) -> DataFrame:
    """Keep photos with positive dimensions, 1, 3 or 4 channels, and a pixel buffer of the expected length."""
    return photos.filter(is_readable_photo())


def decode_picture(height: int, width: int, channels: int, pixels: bytes) -> np.ndarray:
    """Decode a readable photo's grayscale, BGR or BGRA pixel buffer into an RGB array."""
    raw = np.frombuffer(pixels, np.uint8).reshape(height, width, channels)
    return raw.transpose(2, 0, 1)[[0, 0, 0] if channels == 1 else [2, 1, 0]].transpose(
        1, 2, 0
    )


def map_pictures(
    photos: DataFrame,
    func: Callable[..., dict],
    schema: str,
    *,
    keep: Sequence[str] = ("file_path",),
    arguments: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply `func` to each photo, returning the `keep` columns followed by the result fields in `schema`.

    `func` receives a uint8 RGB array of shape (height, width, 3), followed by the photo's `arguments`. It is
    not called for unreadable photos, whose result fields are null; pass `readable(photos)` to drop those.
    """

    def apply(
        is_readable: bool, height: int, width: int, channels: int, pixels: bytes, *args
    ) -> dict:
        return (
            func(decode_picture(height, width, channels, pixels), *args)
            if is_readable
            else {}
        )

    return map_rows(
        photos, apply, [is_readable_photo(), *PICTURE_COLUMNS, *arguments], schema, keep
    )


def _compute_stats(picture: np.ndarray) -> dict:
    """Compute `STATS` using integer arithmetic until the last step, so a solid-colour photo has exactly 0 contrast."""
    planes = picture.transpose(2, 0, 1).reshape(3, -1)
    n = planes.shape[1]
    red, green, blue = planes.sum(axis=1, dtype=np.int64).tolist()
    pixel_sums = planes.sum(axis=0, dtype=np.int64)
    scaled_std = math.sqrt(n * int(pixel_sums @ pixel_sums) - (red + green + blue) ** 2)
    return dict(
        zip(
            STATS,
            (
                (red + green + blue) / (3 * n),
                scaled_std / (3 * n),
                red / n,
                green / n,
                blue / n,
            ),
        )
    )


def measure(photos: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute `STATS` per photo. Brightness and contrast are the mean and standard deviation of (R + G + B) / 3."""
    return map_pictures(
        photos, _compute_stats, ", ".join(f"{stat} double" for stat in STATS), keep=keep
    )


def stat_values(photo_stats: DataFrame) -> DataFrame:
    """Unpivot photo statistics to `dataset, stat, value`, dropping unreadable photos."""
    return photo_stats.filter(F.col(STATS[0]).isNotNull()).unpivot(
        "dataset", list(STATS), "stat", "value"
    )


def _border_sums(picture: np.ndarray) -> dict:
    luma_values = luma(picture)
    border = luma_values[luma_values <= BORDER_LUMA_THRESHOLD]
    return {
        "n_border": border.size,
        "border_sum": int(border.sum()),
        "luma_sum": int(luma_values.sum()),
    }


def border_profile(photos: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the mean aspect ratio, dark border fraction, and border and foreground luma per group of readable photos."""
    schema = "n_border bigint, border_sum bigint, luma_sum bigint"
    sums = map_pictures(
        photos, _border_sums, schema, keep=[*group_by, "height", "width"]
    )
    n_pixels = F.col("height") * F.col("width")
    n_border = F.col("n_border")
    border_sum = F.col("border_sum")
    return sums.groupBy(*group_by).agg(
        F.count("*").alias("n_photos"),
        F.avg(F.col("width") / F.col("height")).alias("mean_aspect"),
        F.avg(n_border / n_pixels).alias("border_share"),
        F.try_divide(F.sum(border_sum), F.sum(n_border)).alias("border_luma"),
        F.try_divide(
            F.sum(F.col("luma_sum") - border_sum), F.sum(n_pixels - n_border)
        ).alias("lit_luma"),
    )


def _channel_sums(picture: np.ndarray) -> dict:
    planes = picture.transpose(2, 0, 1).reshape(3, -1)
    sum_squares = np.square(planes, dtype=np.uint16).sum(axis=1)
    channel_stats = (
        planes.sum(axis=1),
        sum_squares,
        planes.min(axis=1),
        planes.max(axis=1),
    )
    return {
        "n": planes.shape[1],
        "sums": list(zip(*(stat.tolist() for stat in channel_stats))),
    }


def normalization_profile(photos: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Summarize the distribution of normalized pixel values per group of readable photos and `channel`.

    Normalization is linear, so it is applied to exact aggregates of the raw values rather than to each pixel.
    """
    schema = "n bigint, sums array<struct<total: bigint, squares: bigint, low: int, high: int>>"
    per_photo = map_pictures(photos, _channel_sums, schema, keep=group_by)
    n, total, sum_squares = (
        F.sum(F.col(name).cast("decimal(28, 0)"))
        for name in ("n", "sums.total", "sums.squares")
    )
    channel = F.col("channel_no")
    mean = normalize_value(total.cast("double") / F.sum("n"), channel)
    return (
        per_photo.select(
            *group_by, "n", F.posexplode("sums").alias("channel_no", "sums")
        )
        .groupBy(*group_by, "channel_no")
        .agg(
            F.get(F.lit(list(CHANNEL_NAMES)), channel).alias("channel"),
            F.sum("n").alias("n_pixels"),
            mean.alias("norm_mean"),
            normalize_std(
                F.sqrt(n * sum_squares - total * total) / F.sum("n"), channel
            ).alias("norm_std"),
            normalize_value(F.min("sums.low"), channel).alias("norm_min"),
            normalize_value(F.max("sums.high"), channel).alias("norm_max"),
            restore_value(mean, channel).alias("restored_mean"),
        )
        .drop("channel_no")
    )
