"""Blockwise top-k inner product search, and merging of the per-block results."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.operators.arrow import as_matrix

# Scores are negated so that an ascending sort puts the best hit first and breaks ties by vec_id.
HITS_SCHEMA = "query_id bigint, slot int, hits array<struct<negated_score: double, vec_id: bigint>>"
# Maximum number of slots combined in a single merge group.
MERGE_FAN_IN = 1024

_QUERIES_AT_ONCE = 1024
_VECTORS_AT_ONCE = 2048
_PAIRS_AT_ONCE = 1024


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. `group_ids` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _prune_duplicate_vectors(
    ids: np.ndarray, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `count` + 1 lowest ids in each group of identical vectors, since the rest can never be hits."""
    _, group_ids = np.unique(
        matrix.view(f"V{matrix.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    keep_indices = order[_rank_within_groups(group_ids[order]) <= count]
    return ids[keep_indices], matrix[keep_indices]


def _rows_by_list(block: pa.Table | pa.RecordBatch) -> dict[int, np.ndarray]:
    """Map each list id in the `lists` column to the indices of the rows that contain it."""
    list_ids = pc.list_flatten(block["lists"]).to_numpy()
    rows = np.repeat(
        np.arange(block.num_rows), pc.list_value_length(block["lists"]).to_numpy()
    )
    order = np.argsort(list_ids, kind="stable")
    unique_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(rows[order], starts[1:])))


class _TopKAccumulator:
    """Tracks the top `count` vectors for each query in a block. The k-th score is the threshold for new candidates."""

    def __init__(self, queries: pa.Table, count: int):
        self._ids = queries["vec_id"].to_numpy()
        self._matrix = as_matrix(queries["embedding"])
        self._count = count
        self._floors, self._norms = np.full(len(self._ids), -np.inf), np.linalg.norm(
            self._matrix, axis=1
        )
        self._hits = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        self._unsorted = 0

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, matrix: np.ndarray
    ) -> None:
        """Score the queries at `query_rows` against a batch of vectors.

        Candidates are selected by matrix multiplication. Its floating-point rounding depends on the block, so they
        are rescored with a sequential sum, which gives a pair the same score in every block.
        """
        queries = self._matrix.take(query_rows, axis=0)
        approx_scores = queries @ matrix.T
        tolerance = (
            1e-12 * self._norms[query_rows] * np.linalg.norm(matrix, axis=1).max()
        )
        thresholds = self._floors[query_rows] - tolerance
        # Keep one extra candidate, since a query may match itself.
        k = min(self._count + 1, len(ids))
        exceeds_k = np.count_nonzero(approx_scores >= thresholds[:, None], axis=1) > k
        thresholds[exceeds_k] = (
            np.partition(approx_scores[exceeds_k], -k, axis=1)[:, -k]
            - tolerance[exceeds_k]
        )
        rows, columns = np.divmod(
            np.flatnonzero(approx_scores >= thresholds[:, None]), len(ids)
        )
        negated = np.zeros(len(rows))
        for start in range(0, len(rows), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            negated[chunk] -= (queries[rows[chunk]] * matrix[columns[chunk]]).cumsum(
                axis=1
            )[:, -1]
        self._hits.append((query_rows[rows], negated, ids[columns]))
        self._unsorted += len(rows)
        if self._unsorted > len(self._ids) * self._count:
            self._keep_best()

    def as_batch(self, slot: int) -> pa.RecordBatch:
        """Return the top hits as a record batch with one `HITS_SCHEMA` row per query."""
        self._keep_best()
        ((rows, negated, ids),) = self._hits
        offsets = np.searchsorted(rows, np.arange(len(self._ids) + 1)).astype(np.int32)
        hits = pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays([negated, ids], ["negated_score", "vec_id"]),
        )
        return pa.record_batch(
            {
                "query_id": self._ids,
                "slot": np.full(len(self._ids), slot, np.int32),
                "hits": hits,
            }
        )

    def _keep_best(self) -> None:
        rows, negated, ids = map(np.concatenate, zip(*self._hits))
        order = np.lexsort((ids, negated, rows))
        keep_mask = ids[order] != self._ids[rows[order]]
        keep_mask[1:] &= (np.diff(rows[order]) != 0) | (np.diff(ids[order]) != 0)
        order = order[keep_mask]
        ranks = _rank_within_groups(rows[order])
        top_k = order[ranks < self._count]
        kth = order[ranks == self._count - 1]
        self._floors[rows[kth]] = -negated[kth]
        self._hits, self._unsorted = [(rows[top_k], negated[top_k], ids[top_k])], 0


def find_top_hits(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, count: int, slot: int
) -> pa.RecordBatch:
    """Return each query's top `count` vectors among those that share a list with it, as `HITS_SCHEMA` rows.

    Self-matches are excluded. Both blocks must be non-empty and have `vec_id` (unique), `embedding` and `lists`.
    """
    ids = vectors["vec_id"].to_numpy()
    matrix = as_matrix(vectors["embedding"])
    accumulator = _TopKAccumulator(queries, count)
    members = _rows_by_list(vectors)
    for list_id, query_rows in _rows_by_list(queries).items():
        if list_id not in members:
            continue
        vec_ids, embeddings = _prune_duplicate_vectors(
            ids[members[list_id]], matrix[members[list_id]], count
        )
        for vec_start in range(0, len(vec_ids), _VECTORS_AT_ONCE):
            chunk = slice(vec_start, vec_start + _VECTORS_AT_ONCE)
            for start in range(0, len(query_rows), _QUERIES_AT_ONCE):
                accumulator.offer(
                    query_rows[start : start + _QUERIES_AT_ONCE],
                    vec_ids[chunk],
                    embeddings[chunk],
                )
    return accumulator.as_batch(slot)


def merge_hits(
    hits: DataFrame, n_slots: int, count: int, max_repeats: int = 1
) -> DataFrame:
    """Merge the hits of all slots into the top `count` per query, as `query_id`, `rank`, `vec_id` and `score`.

    The same hit may appear up to `max_repeats` times in the input and is deduplicated.
    """
    merged = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, count * max_repeats
    )
    top_hits = F.slice(F.array_distinct(merged), 1, count).alias("hits")
    for _ in range(max(1, math.ceil(math.log(max(n_slots, 1), MERGE_FAN_IN)))):
        hits = hits.groupBy(
            "query_id", F.floor(F.col("slot") / MERGE_FAN_IN).alias("slot")
        ).agg(top_hits)
    return hits.select("query_id", F.posexplode("hits").alias("place", "hit")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0.0 - F.col("hit.negated_score")).alias("score"),
    )
