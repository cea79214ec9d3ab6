"""Latest row per key, top N per group and exact row numbering, without shuffling a whole group to one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.operators.joins import materialize_if_small
from gradeflow.storage import materialize

# Number of buckets per group in the first ranking stage of `top_n_per_group`.
PRESELECTION_BUCKETS = 256


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest `order_by` value for each key. Tied rows must be exact duplicates.

    This uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    aggregates = [
        F.max_by(column, order_by).alias(column)
        for column in df.columns
        if column not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*aggregates)


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Like `latest_per_key`, but return the row with the lowest `order_by` value."""
    aggregates = [
        F.min_by(column, order_by).alias(column)
        for column in df.columns
        if column not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*aggregates)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `rank_col`.

    Spark applies the limit within each task before the shuffle. The remaining rows are then ranked and
    limited per bucket, so the input to the final ranking is bounded regardless of the number of tasks.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    bucketed = df.withColumn("_share", F.spark_partition_id() % PRESELECTION_BUCKETS)
    return keep_top_n(
        keep_top_n(bucketed, *group_by, "_share").drop("_share"), *group_by
    )


@dataclass(frozen=True)
class NumberedRows:
    """Result of `number_rows`: `rows` adds the 0-based group `position` and `group_size`; `sizes` has one row per group."""

    rows: DataFrame
    sizes: DataFrame

    def group_sizes(self) -> dict:
        """Collect the group sizes into a dict. Expects a single low-cardinality grouping column, such as the grade."""
        return dict(sorted(self.sizes.collect()))


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> NumberedRows:
    """Number the rows of each group consecutively. `order_by` must be unique and `group_by` non-null.

    A `row_number` window would sort a whole grade or label file in one task. Instead, rows are range-partitioned
    and numbered locally, then shifted using an offset table with one row per partition and group.
    Range boundaries come from sampling, so the partitioned rows are materialized before use.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_by)
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first_serial"))
        .withColumn(
            "_start",
            F.sum("_rows").over(group_window.orderBy("_range")) - F.col("_rows"),
        )
        .withColumn("group_size", F.sum("_rows").over(group_window))
    )
    local_offsets = materialize_if_small(offsets)
    joined = partitioned.join(
        offsets if local_offsets is None else F.broadcast(local_offsets),
        [*group_by, "_range"],
    )
    first_ranges = (offsets if local_offsets is None else local_offsets).filter(
        F.col("_start") == 0
    )
    position = F.col("_start") + F.col("_serial") - F.col("_first_serial")
    return NumberedRows(
        joined.select(*df.columns, position.alias("position"), "group_size"),
        first_ranges.select(*group_by, "group_size"),
    )
