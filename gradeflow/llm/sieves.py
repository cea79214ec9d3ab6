"""Approximate detection of frequent hashes using fixed-size counter shards.

Colliding hashes share a counter, and the result is stored in a Bloom filter. Both can cause false positives but
never false negatives, so prefiltering saves work without changing the result of a subsequent exact count.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradeflow.llm.buffers import to_binary_array
from gradeflow.llm.chunk_words import mix_bits

# The filter uses two bytes per frequent hash, up to this limit. Beyond it, the false positive rate rises.
MAX_FILTER_BYTES = 64 << 20
MAX_SHARDS = 1 << 16

_COUNTER_BITS = 22
_COUNT_BITS = 8
_HASHES_PER_WORD = 4
_BIT_PATTERNS = np.bitwise_or.reduce(
    np.uint64(1) << np.random.default_rng(0).integers(0, 64, (5, 1 << 14), np.uint64)
)


def _counter_indices(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a counter index, whose upper bits identify the shard."""
    return (hashes >> 32) * np.uint64(n_shards) >> 32 << _COUNTER_BITS | hashes & (
        1 << _COUNTER_BITS
    ) - 1


def _filter_bits(
    counters: np.ndarray, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each counter to the index of a 64-bit word in its shard's filter and a mask of up to five bits."""
    mixed = mix_bits(counters)
    return (mixed >> 32) * np.uint64(n_words) >> 32, _BIT_PATTERNS[
        (mixed & len(_BIT_PATTERNS) - 1).view(np.int64)
    ]


@dataclass(frozen=True)
class ShardedBloomFilter:
    """Per-shard Bloom filters concatenated in `words`, with the shard offsets in `limits`."""

    words: np.ndarray
    limits: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. True for every frequent hash, with occasional false positives."""
        counters = _counter_indices(hashes, len(self.limits) - 1)
        shards = (counters >> _COUNTER_BITS).view(np.int64)
        word_indices, masks = _filter_bits(counters, np.diff(self.limits)[shards])
        return (
            self.words[(self.limits[shards] + word_indices).view(np.int64)] & masks
            == masks
        )


def _aggregate_by_shard(
    hashes: np.ndarray, weights: np.ndarray, n_shards: int, threshold: int
) -> pa.RecordBatch:
    """Sum the weights per counter, capped at `threshold`, and return one row of packed counts per shard."""
    packed = np.sort(
        _counter_indices(hashes, n_shards) << _COUNT_BITS
        | np.minimum(weights, threshold).astype(np.uint64)
    )
    counter_starts = np.flatnonzero(np.append(True, np.diff(packed >> _COUNT_BITS)))
    counters = packed[counter_starts] >> _COUNT_BITS
    counts = np.minimum(
        np.add.reduceat(packed & (1 << _COUNT_BITS) - 1, counter_starts), threshold
    )
    shards, shard_starts = np.unique(counters >> _COUNTER_BITS, return_index=True)
    entries = (counters & (1 << _COUNTER_BITS) - 1) << _COUNT_BITS | counts
    blocks = to_binary_array(
        entries.astype(np.uint32), np.append(shard_starts, len(entries))
    ).cast(pa.binary())
    return pa.record_batch({"shard": shards.astype(np.int32), "entries": blocks})


def _build_shard_filter(
    shard: int, blocks: Iterable[pa.Buffer], threshold: int, max_words: int
) -> bytes:
    counts = np.zeros(1 << _COUNTER_BITS, np.uint8)
    for block in blocks:
        entries = np.frombuffer(block, np.uint32)
        indices = entries >> _COUNT_BITS
        counts[indices] = np.minimum(
            counts[indices] + (entries & (1 << _COUNT_BITS) - 1), threshold
        )
    frequent = np.flatnonzero(counts >= threshold).astype(np.uint64) | np.uint64(
        shard << _COUNTER_BITS
    )
    words = np.zeros(min(len(frequent) // _HASHES_PER_WORD + 1, max_words), np.uint64)
    np.bitwise_or.at(words, *_filter_bits(frequent, len(words)))
    return words.tobytes()


def build_bloom_filter(
    df: DataFrame,
    extract_weighted_hashes: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]
    ],
    n_hashes: int,
    min_count: int,
) -> ShardedBloomFilter:
    """Build a Bloom filter that matches every hash with a total weight of at least `min_count`.

    `extract_weighted_hashes` turns a partition into blocks of (hashes, weights), and `n_hashes` estimates the
    total number of hashes. Each block is pre-aggregated before the shuffle, so a hot hash does not skew its
    shard: like any other hash, it costs four bytes per block.
    """
    n_shards = min(max(math.ceil(2 * n_hashes / (1 << _COUNTER_BITS)), 1), MAX_SHARDS)
    threshold = min(min_count, (1 << _COUNT_BITS) - 1)
    max_words = max(MAX_FILTER_BYTES // 8 // n_shards, 1)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = extract_weighted_hashes(batches)
        return (
            _aggregate_by_shard(hashes, weights, n_shards, threshold)
            for hashes, weights in blocks
            if len(hashes)
        )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_blocks = (
            pair
            for batch in batches
            for pair in zip(batch["shard"].to_pylist(), batch["entries"])
        )
        for shard, group in itertools.groupby(shard_blocks, lambda pair: pair[0]):
            words = _build_shard_filter(
                shard, (block.as_buffer() for _, block in group), threshold, max_words
            )
            yield pa.record_batch(
                {"shard": pa.array([shard], pa.int32()), "words": [words]}
            )

    sharded = df.mapInArrow(pre_aggregate, "shard int, entries binary").repartitionById(
        n_shards, "shard"
    )
    by_shard = dict(
        sharded.sortWithinPartitions("shard")
        .mapInArrow(build_filters, "shard int, words binary")
        .collect()
    )
    filters = [by_shard.get(shard, bytes(8)) for shard in range(n_shards)]
    offsets = np.cumsum([0, *(len(words) // 8 for words in filters)], dtype=np.uint64)
    return ShardedBloomFilter(np.frombuffer(b"".join(filters), np.uint64), offsets)
