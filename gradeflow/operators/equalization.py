"""Clip-limited histogram equalization of whole groups of photos, such as all that one camera took.

Equalizing each photo on its own also evens out what differs between eyes. One curve per group removes only what
the group has in common. A photo is reduced to its 256 counts where it is read, and the curves are made in SQL.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.constants import EQUALIZE_CLIP_LIMIT
from gradeflow.imaging.colour import LEVELS, luma
from gradeflow.operators.joins import join_summary
from gradeflow.operators.photos import map_pictures, readable
from gradeflow.storage import materialize


def count_luma_levels(photos: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Per group of readable photos and each of the 256 luma values `level`, the number `n` of its pixels."""

    def count(picture: np.ndarray) -> dict:
        return {"counts": np.bincount(luma(picture).ravel(), minlength=LEVELS)}

    counted = map_pictures(
        readable(photos), count, "counts array<bigint>", keep=group_by
    )
    by_level = counted.select(*group_by, F.posexplode("counts").alias("level", "n"))
    return by_level.groupBy(*group_by, "level").agg(F.sum("n").alias("n"))


def compute_equalization_curves(
    counts: DataFrame, group_by: Sequence[str], clip_limit: int = EQUALIZE_CLIP_LIMIT
) -> DataFrame:
    """Per group of `level_counts`, its `curve`: 256 bytes that give each level's new one.

    Counts are clipped at `clip_limit` times their mean, rounded down but at least 1, and the excess is spread
    evenly. A new level is 255 times the share up to the old one, rounded half up. All arithmetic is exact.
    """
    group = Window.partitionBy(*group_by)
    size, kept = F.col("size"), F.col("kept")
    limit = F.greatest(
        F.call_function("div", clip_limit * size, F.lit(LEVELS)), F.lit(1)
    )
    so_far = F.sum(kept).over(group.orderBy("level"))
    excess = size - F.sum(kept).over(group)
    refilled = so_far * LEVELS + excess * (F.col("level") + 1)
    in_order = F.sort_array(
        F.collect_list(
            F.struct("level", F.lpad(F.hex("new_level"), 2, "0").alias("digits"))
        )
    )
    return (
        counts.withColumn("size", F.sum("n").over(group).cast("decimal(20, 0)"))
        .withColumn("kept", F.least("n", limit).cast("decimal(20, 0)"))
        .withColumn(
            "new_level",
            F.call_function(
                "div", 2 * 255 * refilled + size * LEVELS, 2 * size * LEVELS
            ),
        )
        .groupBy(*group_by)
        .agg(F.unhex(F.array_join(in_order["digits"], "")).alias("curve"))
    )


def _apply_curve(picture: np.ndarray, curve: bytes) -> dict:
    before = luma(picture)
    after = np.frombuffer(curve, np.uint8)[before]
    return {
        "equalized": after.tobytes(),
        "std_before": before.std(),
        "std_after": after.std(),
    }


def equalize_photos(
    photos: DataFrame, group_by: Sequence[str], clip_limit: int = EQUALIZE_CLIP_LIMIT
) -> DataFrame:
    """Each readable photo's luma as `equalized` bytes, by the curve of its group. Null is a group like any other.

    The pixels are read twice, and not shuffled unless there are too many groups to broadcast their curves.
    """
    grouped = readable(photos).withColumn("_group", F.struct(*group_by))
    curves = materialize(
        compute_equalization_curves(
            count_luma_levels(grouped, ["_group"]), ["_group"], clip_limit
        )
    )
    schema = "equalized binary, std_before double, std_after double"
    keep = ["file_path", *group_by]
    return map_pictures(
        join_summary(grouped, curves, ["_group"]),
        _apply_curve,
        schema,
        keep=keep,
        arguments=["curve"],
    )
