"""JVM-native expressions for photo validation, file format detection and tensor normalization."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeflow.constants import CHANNEL_MEANS, CHANNEL_NAMES, CHANNEL_STDS
from gradeflow.imaging import framing


def photo_validation_error() -> Column:
    """Return the first validation error for a row's `height`, `width`, `channels` and `pixels`, or null if valid."""
    height = F.col("height")
    width = F.col("width")
    channels = F.col("channels")
    checks = {
        "bad_size": (height > 0) & (width > 0),
        "bad_channels": channels.isin(1, 3, 4),
        "wrong_byte_count": F.octet_length("pixels")
        == height.cast("double") * width * channels,
    }
    return F.coalesce(
        *[
            F.when(~is_valid.eqNullSafe(True), error_code)
            for error_code, is_valid in checks.items()
        ]
    )


def has_valid_dimensions() -> Column:
    """Check whether a row has valid image dimensions. Does not read `pixels` and supports predicate pushdown."""
    return (
        (F.col("height") > 0) & (F.col("width") > 0) & F.col("channels").isin(1, 3, 4)
    )


def is_readable_photo() -> Column:
    """Check whether a row of the photos table contains a complete image. Never returns null."""
    return photo_validation_error().isNull()


def starts_with_bytes(content: Column, prefix: bytes) -> Column:
    """Check whether binary content starts with the given bytes."""
    return F.substring(content, 1, len(prefix)) == F.lit(prefix)


def _has_prefix_and_suffix(content: Column, prefix: bytes, suffix: bytes) -> Column:
    return starts_with_bytes(content, prefix) & (
        F.substring(content, -len(suffix), len(suffix)) == F.lit(suffix)
    )


def detect_file_format(content: Column) -> Column:
    """Return 'png' or 'jpg' if both the file signature and trailer match that format, otherwise null."""
    is_png = _has_prefix_and_suffix(content, framing.PNG_SIGNATURE, framing.PNG_END)
    is_jpeg = _has_prefix_and_suffix(content, framing.JPEG_START, framing.JPEG_END)
    return F.when(is_png, "png").when(is_jpeg, "jpg")


def _get_channel_constant(constants: tuple[float, ...], channel: Column) -> Column:
    return F.get(F.lit(list(constants)), channel)


def normalize_value(value: Column, channel: Column) -> Column:
    """Normalize a 0-255 pixel value of channel 0 (red), 1 (green) or 2 (blue) for model input."""
    return (
        value / 255 - _get_channel_constant(CHANNEL_MEANS, channel)
    ) / _get_channel_constant(CHANNEL_STDS, channel)


def normalize_std(std: Column, channel: Column) -> Column:
    """Rescale a standard deviation of 0-255 pixel values to match `normalize_value`."""
    return std / 255 / _get_channel_constant(CHANNEL_STDS, channel)


def restore_value(normalized: Column, channel: Column) -> Column:
    """Invert `normalize_value` for display, returning an intensity clipped to [0, 1]."""
    restored = normalized * _get_channel_constant(
        CHANNEL_STDS, channel
    ) + _get_channel_constant(CHANNEL_MEANS, channel)
    return F.when(restored < 0, 0.0).when(restored > 1, 1.0).otherwise(restored)


def _map_channels(tensor: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(value, channel)` to each element of a tensor.

    The tensor is referenced outside the lambda so that Spark does not re-evaluate it for every element.
    """
    channel_size = (F.array_size(tensor) / len(CHANNEL_NAMES)).cast("int")
    channels = F.concat(
        *[
            F.array_repeat(F.lit(channel), channel_size)
            for channel in range(len(CHANNEL_NAMES))
        ]
    )
    return F.zip_with(tensor, channels, func)


def normalize_tensor(tensor: Column) -> Column:
    """Normalize a flattened, channels-first RGB tensor of any size."""
    return _map_channels(tensor, normalize_value)


def restore_tensor(tensor: Column) -> Column:
    """Invert `normalize_tensor` for display."""
    return _map_channels(tensor, restore_value)
