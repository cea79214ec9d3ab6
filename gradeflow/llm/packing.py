"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of squared piece
lengths, assuming intra-document attention). Pieces are processed longest first. Each is assigned to the
sequence that satisfies all three limits and minimizes the weighted norm of the remaining capacity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeflow.llm.buffers import to_binary_array
from gradeflow.llm.columns import unpack_result
from gradeflow.llm.shared import PortableBroadcast
from gradeflow.llm.tables import repartition_if_small
from gradeflow.llm.tokenizing import TextEncoder

# Target documents per packing pool. Larger pools slow down the search and barely improve packing.
DOCS_PER_POOL = 16_384
# Size target for pools of long documents: roughly DOCS_PER_POOL pieces of 1,024 tokens.
BYTES_PER_POOL = 64 << 20
_POOL_SHIFT = 32


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. Unset limits default to the maximum that `tokens` allows.

    `weights` scale the unused fractions of tokens, documents and attention cost in the best-fit norm.
    Tokens dominate by default, because unused tokens become padding and waste compute.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention cost limits."""
        return (
            self.tokens,
            self.documents or self.tokens,
            self.attention or self.tokens**2,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum length of a single piece, in tokens."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result into pieces of at most `max_tokens`.

    The first piece holds the remainder. Returns `doc_id`, `piece` (zero-based), `start` (token offset in
    the document), `length` and `ids` (little-endian uint32). Null or empty text yields only `end_id`.
    Rows are split independently, even if doc_id is duplicated or null. Other columns are ignored.
    Empty input produces empty output.
    """
    encoder = PortableBroadcast(docs.sparkSession, TextEncoder(tokenizer_path, end_id))

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, doc_offsets in encoder.value.encode_batches(batches):
            piece_counts = -(-np.diff(doc_offsets) // max_tokens)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            pieces_after = (
                np.cumsum(piece_counts)[doc_idx] - 1 - np.arange(len(doc_idx))
            )
            piece_offsets = np.append(
                0, doc_offsets[doc_idx + 1] - pieces_after * max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_idx),
                    "piece": (piece_counts[doc_idx] - 1 - pieces_after).astype(
                        np.int32
                    ),
                    "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids.astype("<u4"), piece_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    texts = repartition_if_small(docs).select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _OpenSequences:
    """Tracks the remaining capacity of each sequence in a pool that can accept more pieces."""

    def __init__(self, pool: int, capacity: SequenceCapacity):
        self.pool = pool
        self._next_id = pool << _POOL_SHIFT
        self._longest_piece = capacity.longest_piece
        self._limits = np.array(capacity.limits)
        self._weights = (np.array(capacity.weights) / self._limits.astype(float) ** 2)[
            :, None
        ]
        self._spare = np.zeros((3, 64), np.int64)
        self._ids: list[int] = []

    def place(self, length: int | None) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one, and return the sequence id and token offset."""
        if length is None or not 0 <= length <= self._longest_piece:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        required = np.array([length, 1, length * length])
        candidates = np.flatnonzero(self._spare[0, : len(self._ids)] >= length)
        slack = self._spare.take(candidates, axis=1) - required[:, None]
        fits = slack.min(axis=0) >= 0
        if not fits.any():
            return self._open(self._limits - required), 0
        best = candidates[
            np.where(
                fits,
                (self._weights * np.square(slack, dtype=float)).sum(axis=0),
                np.inf,
            ).argmin()
        ]
        offset = self._limits[0] - self._spare[0, best]
        self._spare[:, best] -= required
        return self._ids[best], offset

    def _open(self, remaining: np.ndarray) -> int:
        if remaining.all():
            if len(self._ids) == self._spare.shape[1]:
                self._spare = np.hstack([self._spare, np.zeros_like(self._spare)])
            self._spare[:, len(self._ids)] = remaining
            self._ids.append(self._next_id)
        self._next_id += 1
        return self._next_id - 1


def estimate_pool_count(n_documents: int, text_bytes: int) -> int:
    """Estimate the number of packing pools from the document count and total text size."""
    return max(
        1,
        math.ceil(n_documents / DOCS_PER_POOL),
        math.ceil(text_bytes / BYTES_PER_POOL),
    )


def pack_pieces(
    pieces: DataFrame, n_pools: int, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset`, packed contiguously from 0.

    Pieces are hash-partitioned into `n_pools` pools to avoid skew by source, length or long documents.
    Each pool is streamed in sorted order, keeping only the remaining capacities in memory.
    The result is deterministic across clusters and retries.

    Length ties are broken by doc_id and piece; best-fit ties go to the oldest sequence. Duplicate rows
    are all packed. Other columns pass through unless they collide with an output column. A length that
    is null or exceeds `capacity.longest_piece` raises an error; `tokenize_and_split` produces no such
    lengths when given that limit. Empty input produces empty output.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            for row_idx, (pool, length) in enumerate(
                zip(batch["pool"].to_pylist(), batch["length"].to_pylist())
            ):
                if sequences is None or sequences.pool != pool:
                    sequences = _OpenSequences(pool, capacity)
                assignments[:, row_idx] = sequences.place(length)
            result = pa.StructArray.from_arrays(
                list(assignments), ["sequence_id", "offset"]
            )
            yield pa.record_batch({"row": batch["row"], "result": result})

    pool = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_pools)).cast("int")
    pooled = pieces.select(pool.alias("pool"), "length", F.struct("*").alias("row"))
    n_partitions = min(
        n_pools, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    ordered = pooled.repartitionById(n_partitions, "pool").sortWithinPartitions(
        "pool", F.desc("length"), "row.doc_id", "row.piece"
    )
    schema = StructType([pooled.schema["row"]]).add(
        "result", StructType.fromDDL("sequence_id bigint, offset bigint")
    )
    return unpack_result(ordered.mapInArrow(pack_batches, schema))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, concatenated `ids`, and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )
