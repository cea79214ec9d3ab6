"""Weighted sampling with replacement, using per-row weights.

A global cumulative sum of the weights would run in a single task. Instead, rows are hashed into buckets, and
buckets are grouped into a tree. Each member of a group gets a CDF interval whose width is its fraction of the
group's weight, and each draw descends the tree using one uniform random value per level.

To look up a value's interval with an equi-join, the unit interval is also divided into equal slots, and each member
is replicated to every slot it overlaps (Chen and Asau, 1974). A draw then joins to two members on average. This
also limits skew, since the draws for a heavily weighted row are spread over the many slots it covers.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.constants import SEED
from gradeflow.functions.draws import KeyedRandom
from gradeflow.functions.numeric import is_finite
from gradeflow.operators import joins
from gradeflow.storage import materialize

# The mean number of rows per bucket, the maximum fan-out of higher tree levels, and the number of slots.
GROUP_SIZE = 4096


class InvalidWeightError(ValueError):
    """Raised when a weight is null, negative or non-finite."""


def _bucket_index(point: Column) -> Column:
    return F.least(F.floor(point * GROUP_SIZE), F.lit(GROUP_SIZE - 1))


def _build_cdf_intervals(members: DataFrame) -> DataFrame:
    """Compute the CDF interval [`low`, `high`) of each `member` in its `group`, and the group's `total` weight.

    Each `high` exactly equals the next `low` and the last is 1, so every point falls in exactly one interval.
    """
    window = Window.partitionBy("group").orderBy("place")
    running_sum = F.sum("weight").over(window.rowsBetween(Window.unboundedPreceding, 0))
    cumulative = members.withColumn("so_far", running_sum).withColumn(
        "total", F.max("so_far").over(Window.partitionBy("group"))
    )
    low = F.zeroifnull(F.lag("so_far").over(window)) / F.col("total")
    high = F.col("so_far") / F.col("total")
    return materialize(
        cumulative.select(
            "group", "member", "total", low.alias("low"), high.alias("high")
        )
    )


def _sample_next_level(
    draws: DataFrame, intervals: DataFrame, use_broadcast: bool, point: Column
) -> DataFrame:
    """For each `draw`, select the member of its `group` whose interval contains `point` as the next `group`."""
    slots = intervals.withColumn(
        "slot",
        F.explode(
            F.sequence(_bucket_index(F.col("low")), _bucket_index(F.col("high")))
        ),
    )
    joined = draws.withColumn("slot", _bucket_index(point)).join(
        F.broadcast(slots) if use_broadcast else slots, ["group", "slot"]
    )
    return joined.filter((F.col("low") <= point) & (point < F.col("high"))).select(
        "draw", F.col("member").alias("group")
    )


def sample_weighted(
    df: DataFrame,
    epochs: int,
    *,
    weight: str = "weight",
    key: str = "row_no",
    seed: int = SEED,
) -> DataFrame:
    """Sample one row per `epoch` (1-based) and `draw_no` (0-based), with probability proportional to `weight`.

    Each epoch has as many independent draws as there are input rows. Zero-weight rows are never sampled, and
    the result is empty if all weights are 0. `key` must be unique; the sample then depends only on the keys,
    weights and seed, not on input order. A null, negative or non-finite weight raises `InvalidWeightError`.
    """
    df = materialize(df)
    row_weight = F.col(weight).cast("double")
    invalid = F.min(
        F.when(~(is_finite(row_weight) & (row_weight >= 0)), F.struct(key, weight))
    )
    epoch_size, max_weight, first_invalid = df.agg(
        F.count("*"), F.max(row_weight), invalid
    ).first()
    if first_invalid:
        raise InvalidWeightError(
            f"weights must be finite and not negative, unlike that of {first_invalid}"
        )

    n_groups = max(math.ceil(epoch_size / GROUP_SIZE), 1)
    # Normalize by the maximum weight so that sums cannot overflow.
    normalized_weight = row_weight / (max_weight or 1.0)
    bucket = KeyedRandom(seed, key).index("bucket", n_groups)
    members = df.filter(normalized_weight > 0).select(
        bucket, key, F.struct("*"), normalized_weight
    )
    levels = [
        (
            _build_cdf_intervals(members.toDF("group", "place", "member", "weight")),
            False,
        )
    ]
    while n_groups > 1:
        child_totals = levels[-1][0].select("group", "total").distinct()
        n_groups = math.ceil(n_groups / GROUP_SIZE)
        members = child_totals.select(
            F.col("group") % n_groups, "group", "group", "total"
        )
        # After exploding by slot, each group has at most (members + slots) rows.
        use_broadcast = 2 * GROUP_SIZE * n_groups <= joins.BROADCAST_ROWS
        levels.append(
            (
                _build_cdf_intervals(
                    members.toDF("group", "place", "member", "weight")
                ),
                use_broadcast,
            )
        )

    draw = F.col("draw")
    draws = (
        df.sparkSession.range(epochs * epoch_size if max_weight else 0)
        .toDF("draw")
        .withColumn("group", F.lit(0))
    )
    for depth, (intervals, use_broadcast) in enumerate(reversed(levels)):
        draws = _sample_next_level(
            draws,
            intervals,
            use_broadcast,
            KeyedRandom(seed, draw).uniform(f"point {depth}"),
        )
    epoch = F.call_function("div", draw, F.lit(epoch_size or 1)) + 1
    return draws.select(
        epoch.cast("int").alias("epoch"),
        (draw % (epoch_size or 1)).alias("draw_no"),
        "group.*",
    )
