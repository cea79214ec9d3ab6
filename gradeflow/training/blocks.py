"""Training data packed into Arrow blocks for repeated passes, with distributed aggregation over the blocks."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.storage import materialize

# Named arrays that can be summed across tasks, such as a loss and its gradient.
Sums = dict[str, np.ndarray | float]

# Target number of feature vectors per block, reduced if the block would exceed VALUES_PER_BLOCK values.
ROWS_PER_BLOCK = 4096
VALUES_PER_BLOCK = 1 << 19

# Minimum number of tasks (given enough blocks) and maximum number of blocks per task.
MIN_TASKS = 8
BLOCKS_PER_TASK = 64

# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 64

# Sums may contain square curvature matrices. Multiple partial sums are only collected to the driver if
# their combined size, counting one matrix each, is at most this many values.
FETCHED_VALUES = 1 << 20


def merge_sums(parts: Iterable[Sums]) -> Sums:
    """Merge partial sums by key, treating missing keys as zero."""
    sums = {}
    for part in parts:
        for name, value in part.items():
            sums[name] = sums.get(name, 0) + value
    return sums


def _serialize_sums(sums: Sums) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"sums": [pickle.dumps(sums)]})


def _merge_serialized_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _serialize_sums(
        merge_sums(
            pickle.loads(sums)
            for batch in batches
            for sums in batch["sums"].to_pylist()
        )
    )


def tree_sum(
    df: DataFrame, map_fn: Callable[[Iterator[pa.RecordBatch]], Sums], side: int = 1
) -> Sums:
    """Apply `map_fn` to each partition's batches and sum the results, using tree aggregation on executors if needed.

    `side` is the dimension of the largest square matrix in the sums.
    """
    n_partitions = df.rdd.getNumPartitions()
    partial_sums = df.mapInArrow(
        lambda batches: _serialize_sums(map_fn(batches)), "sums binary"
    )
    while n_partitions > max(1, min(FAN_IN, FETCHED_VALUES // side**2)):
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            _merge_serialized_sums, "sums binary"
        )
    return merge_sums(pickle.loads(row.sums) for row in partial_sums.collect())


def filter_by_split(block: pa.Table, split: str) -> pa.Table:
    """Return the rows of a block that belong to the given split."""
    return block.filter(pc.equal(block["split"], split))


@dataclass(frozen=True)
class Census:
    """Dataset fingerprint: [split, grade, row count, checksum] per group. Must match to resume from a checkpoint."""

    groups: list[list]

    @classmethod
    def of(cls, df: DataFrame) -> "Census":
        """Compute the row count and checksum for each `split` and `grade`."""
        checksum = F.bit_xor(F.xxhash64(*df.columns))
        return cls(
            sorted(
                map(
                    list,
                    df.groupBy("split", "grade").agg(F.count("*"), checksum).collect(),
                )
            )
        )

    def grade_counts(self, split: str) -> dict[int, int]:
        """Return the row count for each grade present in the given split."""
        return {
            grade: n for group_split, grade, n, _ in self.groups if group_split == split
        }


class Blocks:
    """Rows with a `split`, a `grade` and `width` features, packed once into Arrow blocks and reused in every epoch.

    Block membership, row order and task assignment are all determined by `key`, so training is reproducible
    on any cluster. Blocks are materialized to shared storage, so losing an executor only costs one task's
    work.
    """

    def __init__(self, df: DataFrame, key: str, width: int):
        def serialize_block(block: pa.Table) -> pa.Table:
            return pa.table(
                {"block": [pickle.dumps(block.sort_by(key).combine_chunks())]}
            )

        self.census, self.width = Census.of(df), width
        rows_per_block = min(ROWS_PER_BLOCK, VALUES_PER_BLOCK / width)
        n_blocks = max(
            math.ceil(sum(n for _, _, n, _ in self.census.groups) / rows_per_block), 1
        )
        n_tasks = min(n_blocks, max(MIN_TASKS, math.ceil(n_blocks / BLOCKS_PER_TASK)))
        partitioned = df.withColumn(
            "block_no", F.pmod(F.hash(key), F.lit(n_blocks))
        ).repartitionById(n_tasks, "block_no")
        self._packed = materialize(
            partitioned.groupBy("block_no").applyInArrow(
                serialize_block, "block binary"
            )
        )

    def sum(self, map_fn: Callable[[pa.Table], Sums], side: int = 1) -> Sums:
        """Apply `map_fn` to each block and sum the results. See `tree_sum`."""

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> Sums:
            return merge_sums(
                map_fn(pickle.loads(block.as_buffer()))
                for batch in batches
                for block in batch["block"]
            )

        return tree_sum(self._packed, sum_partition, side)
