"""Balanced range partitioning by document id, for operations that depend on id order."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.columns import typed_literal, or_empty
from gradeflow.llm.tables import stored

# Once this limit is reached, ranges grow in size rather than in number.
MAX_RANGES = 1 << 17
# A text's weight, in documents, is its size divided by this value, with a minimum of one.
BYTES_PER_DOCUMENT = 8 << 10
_SAMPLED_IDS_PER_RANGE = 32


@dataclass(frozen=True)
class IdRanges:
    """Contiguous id ranges, each defined by the smallest id it contains.

    Unlike with `repartitionByRange`, the boundaries are fixed values, so they are stable across task retries.
    """

    starts: list[int]

    @property
    def count(self) -> int:
        """The number of ranges."""
        return len(self.starts)

    def start_of(self, index: Column) -> Column:
        """Return the first id of the range at `index`, or null if the index is out of bounds."""
        return F.get(typed_literal(self.starts, "array<bigint>"), index)

    def index_of(self, doc_id: Column) -> Column:
        """Find the index of the range containing `doc_id` by binary search. Null ids map to range 0."""
        steps = [1 << bit for bit in reversed(range(self.count.bit_length()))]
        return F.aggregate(
            F.lit(steps),
            F.lit(0),
            lambda index, step: F.when(
                self.start_of(index + step) <= doc_id, index + step
            ).otherwise(index),
        )


def _compute_balanced_ranges(
    weighted_ids: DataFrame, min_ranges: int, weight_per_range: float
) -> IdRanges:
    """Compute `doc_id` ranges with roughly equal total `weight`.

    Boundaries come from threshold sampling: a row is sampled with probability weight / threshold, and its weight
    is then raised to at least the threshold. This bounds the sample size and always includes heavy rows.
    """
    weighted_ids = weighted_ids.dropna(subset="doc_id")
    total_weight, min_id = weighted_ids.agg(F.sum("weight"), F.min("doc_id")).first()
    if not total_weight:
        return IdRanges([0])
    n_ranges = min(
        max(min_ranges, math.ceil(total_weight / weight_per_range)), MAX_RANGES
    )
    threshold = max(1, int(total_weight / (n_ranges * _SAMPLED_IDS_PER_RANGE)))
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(threshold)) < F.round("weight")
    ) | (F.col("doc_id") == min_id)
    sample = (
        weighted_ids.filter(is_sampled)
        .groupBy("doc_id")
        .agg(F.sum(F.greatest("weight", F.lit(threshold))))
    )
    ids, weights = (
        column.to_numpy() for column in sample.toArrow().sort_by("doc_id").columns
    )
    range_indices = np.arange(min(n_ranges, len(ids)))
    boundaries = np.searchsorted(
        weights.cumsum() - weights, range_indices * weights.sum() / len(range_indices)
    )
    # Shift apart boundaries that land on the same heavy row, so that no range collapses.
    shifts = np.minimum(
        np.maximum.accumulate(boundaries - range_indices), len(ids) - len(range_indices)
    )
    return IdRanges(ids[range_indices + shifts].tolist())


def compute_id_ranges(
    docs: DataFrame, min_ranges: int, docs_per_range: float = math.inf
) -> IdRanges:
    """Compute ranges of about `docs_per_range` documents each.

    Returns at least `min_ranges` ranges if there are enough distinct ids. Only the id column is read.
    """
    return _compute_balanced_ranges(
        docs.select("doc_id", F.lit(1.0).alias("weight")), min_ranges, docs_per_range
    )


def compute_size_weighted_ranges(
    docs: DataFrame, min_ranges: int, docs_per_range: float
) -> IdRanges:
    """Like `compute_id_ranges`, but weight documents by text size so that consecutive long texts do not cause skew.

    Scans the texts once to measure their sizes.
    """
    weight = F.greatest(F.octet_length("text") / BYTES_PER_DOCUMENT, F.lit(1.0))
    return _compute_balanced_ranges(
        stored(docs.select("doc_id", weight.alias("weight")), "text-sizes"),
        min_ranges,
        docs_per_range,
    )


def with_next_document(
    docs: DataFrame, derived_cols: Mapping[str, Column], docs_per_range: int = 4096
) -> DataFrame:
    """Return `doc_id`, `text` and `derived_cols`, plus the next document's text and derived values as `next_<name>`.

    Documents are ordered by doc_id, wrapping from the last to the first. Null texts are treated as empty. Texts
    are shuffled once, into id ranges. The first document of each range is replicated to the previous range, so
    no task needs rows from another partition. Derived columns are computed in order after the shuffle, so they
    are never shuffled.
    """
    ranges = compute_size_weighted_ranges(
        docs, 2 * docs.sparkSession.sparkContext.defaultParallelism, docs_per_range
    )
    with_range = docs.select(
        "doc_id",
        or_empty("text").alias("text"),
        ranges.index_of(F.col("doc_id")).alias("home"),
    )
    is_range_start = F.col("doc_id").eqNullSafe(ranges.start_of(F.col("home")))
    partitioned = (
        with_range.withColumn(
            "visits", F.explode(F.sequence(F.lit(0), is_range_start.cast("int")))
        )
        .withColumn(
            "range", F.pmod(F.col("home") - F.col("visits"), F.lit(ranges.count))
        )
        .repartitionById(ranges.count, "range")
        .sortWithinPartitions("range", "visits", "doc_id", "text")
    )
    for name, column in derived_cols.items():
        partitioned = partitioned.withColumn(name, column)
    window = Window.partitionBy("range").orderBy("visits", "doc_id", "text")
    lead_cols = {
        f"next_{name}": F.lead(name).over(window) for name in ("text", *derived_cols)
    }
    return (
        partitioned.withColumns(lead_cols)
        .filter(F.col("visits") == 0)
        .drop("home", "visits", "range")
    )
