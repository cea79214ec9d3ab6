"""Approximate maximum inner product search with balanced posting lists (Chen et al., 2021).

Each vector is assigned to its nearest centroid's posting list, and boundary vectors are replicated to several.
A query traverses an in-memory centroid graph, probes the lists within a distance ratio of the nearest, and
is scored exactly against their vectors. The ratio is calibrated to the smallest value that reaches the target
recall on a sample of queries, using brute-force search over all vectors as ground truth.
"""

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeflow.llm.centroids import CentroidGraph, lift_queries, lift_vectors
from gradeflow.llm.columns import typed_literal, indices
from gradeflow.llm.shared import PortableBroadcast
from gradeflow.llm.tables import stored
from gradeflow.llm.top_products import HITS_SCHEMA, merge_hits, find_top_hits
from gradeflow.operators.arrow import as_matrix

LISTS_PER_SQRT_N = 4
SAMPLED_VECTORS_PER_LIST = 32
CALIBRATION_QUERIES = 256
# Total vector components per task: approximate for indexed vectors, an upper bound for queries (32 MB each).
TILE_COMPONENTS = 1 << 22

_PRUNING_RATIOS = 1 + np.geomspace(1e-12, 1e7, 1024)


def _filter_valid_rows(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to finite, non-zero vectors and deduplicate by `vec_id`, keeping the greatest `embedding`."""
    return (
        _filter_valid_rows(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _pad_or_truncate(vectors: DataFrame, dim: int) -> DataFrame:
    zero = F.lit(0).cast(vectors.schema["embedding"].dataType.elementType)
    padded = F.concat("embedding", F.array_repeat(zero, dim - F.size("embedding")))
    return vectors.withColumn("embedding", F.slice(padded, 1, dim))


def _sample(vectors: DataFrame, n_vectors: int, sample_size: int) -> pa.Table:
    """Sample up to `sample_size` of `n_vectors` rows by hash, prefiltering to keep the sort small."""
    candidates = vectors.where(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n_vectors // (2 * sample_size)))) == 0
    )
    return (
        candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    )


def _histogram(df: DataFrame, bin_ids: Column, n_bins: int) -> np.ndarray:
    """Count the occurrences of each id in `range(n_bins)` across the array column `bin_ids`."""
    counts = dict(df.select(F.explode(bin_ids)).groupBy("col").count().collect())
    return np.array([counts.get(bin_id, 0) for bin_id in range(n_bins)])


@dataclass(frozen=True)
class PruningCalibration:
    """A distance `ratio` with its `recall` and `work` (inner products relative to brute force) on sampled queries."""

    ratio: float
    recall: float
    work: float


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index: materialized `entries` (`vec_id`, `embedding`, `lists`), a centroid `graph` and list sizes.

    `home_sizes` excludes replicas, counting each vector only in its nearest list.
    """

    entries: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray
    home_sizes: np.ndarray
    max_replicas: int

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return self.graph.centroids.shape[1] - 1

    def brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact top `k` neighbours for a small set of queries in a single scan of all vectors."""
        placeholder_lists = pa.array([[0]] * queries.num_rows)
        broadcast_queries = PortableBroadcast(
            self.entries.sparkSession, queries.append_column("lists", placeholder_lists)
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield find_top_hits(
                    broadcast_queries.value, batch, k, TaskContext.get().partitionId()
                )

        vectors = self.entries.withColumn("lists", F.lit([0]))
        return merge_hits(
            vectors.mapInArrow(scan_partition, HITS_SCHEMA),
            vectors.rdd.getNumPartitions(),
            k,
        )

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float
    ) -> PruningCalibration:
        """Find the smallest pruning ratio that reaches `target_recall` on a sample of the queries."""
        queries = _pad_or_truncate(get_valid_vectors(queries), self.width)
        sample = _sample(queries, queries.count(), CALIBRATION_QUERIES)
        if not sample.num_rows:
            return PruningCalibration(1.0, 1.0, 0.0)
        exact_hits = F.broadcast(self.brute_force(sample, k))
        ground_truth = (
            self.entries.join(exact_hits, "vec_id")
            .select("query_id", "lists")
            .collect()
        )
        query_points = dict(
            zip(
                sample["vec_id"].to_pylist(),
                lift_queries(as_matrix(sample["embedding"])),
            )
        )

        def evaluate_ratio(ratio: float) -> PruningCalibration:
            probed_lists = {
                query_id: set(
                    self.graph.probe(point, ratio, self.home_sizes, k + 1).tolist()
                )
                for query_id, point in query_points.items()
            }
            recall = 1 - sum(
                probed_lists[query_id].isdisjoint(lists)
                for query_id, lists in ground_truth
            ) / max(len(ground_truth), 1)
            mean_products = np.mean(
                [self.sizes[list(lists)].sum() for lists in probed_lists.values()]
            )
            return PruningCalibration(
                float(ratio), recall, float(mean_products / self.home_sizes.sum())
            )

        ratio_index = bisect.bisect_left(
            _PRUNING_RATIOS,
            target_recall,
            hi=len(_PRUNING_RATIOS) - 1,
            key=lambda ratio: evaluate_ratio(ratio).recall,
        )
        return evaluate_ratio(_PRUNING_RATIOS[ratio_index])

    def search(
        self,
        queries: DataFrame,
        k: int,
        ratio: float,
        *,
        part_size: int | None = None,
        max_queries: int | None = None,
    ) -> DataFrame:
        """Return each query's top `k` vectors from the lists within `ratio` as `query_id`, `rank`, `vec_id`, `score`.

        Consecutive lists, which are spatially close, are grouped into shards of about `part_size` entries. A query or
        vector is shuffled once per shard rather than once per list, and a query's hits are merged within the shard.
        Oversized shards are hash-partitioned into even parts, and each shard's queries into blocks of `max_queries`.
        A task holds one part and one block at a time, regardless of skew. Both sizes default to
        `TILE_COMPONENTS` divided by the embedding dimension, and neither affects the result.
        """
        part_size, max_queries = (
            size or math.ceil(TILE_COMPONENTS / self.width)
            for size in (part_size, max_queries)
        )
        probes = stored(
            self._with_probes(
                _pad_or_truncate(get_valid_vectors(queries), self.width), k, ratio
            ),
            "probes",
        )
        _, list_to_shard = np.unique(
            (np.cumsum(self.sizes) - self.sizes) // part_size, return_inverse=True
        )
        shard_lookup = typed_literal(list_to_shard.tolist(), "array<int>")
        shard_ids = F.array_distinct(
            F.transform("lists", lambda list_id: shard_lookup[list_id])
        )
        part_counts = (
            np.maximum(np.bincount(list_to_shard, self.sizes) / part_size, 1)
            .round()
            .astype(int)
        )
        block_counts = -(
            -_histogram(probes, shard_ids, len(part_counts)) // max_queries
        )
        n_parts, n_blocks, first_slot = (
            typed_literal(per_shard.tolist(), "array<int>")[F.col("shard")]
            for per_shard in (
                part_counts,
                block_counts,
                np.cumsum(part_counts) - part_counts,
            )
        )

        def group_by_tile(
            df: DataFrame, part_id: Column, block_id: Column
        ) -> GroupedData:
            shard_lists = F.filter(
                "lists", lambda list_id: shard_lookup[list_id] == F.col("shard")
            )
            sharded = df.withColumn("shard", F.explode(shard_ids)).withColumn(
                "lists", shard_lists
            )
            assigned = sharded.withColumn("part", part_id).withColumn("block", block_id)
            tiled = assigned.select(
                (first_slot + F.col("part")).alias("slot"),
                "block",
                "vec_id",
                "embedding",
                "lists",
            )
            return tiled.groupBy("slot", "block")

        empty_hits = to_arrow_schema(StructType.fromDDL(HITS_SCHEMA)).empty_table()

        def search_tile(
            key: tuple[pa.Scalar, ...], query_block: pa.Table, index_part: pa.Table
        ) -> pa.Table:
            is_empty = not (query_block.num_rows and index_part.num_rows)
            return (
                empty_hits
                if is_empty
                else pa.table(find_top_hits(query_block, index_part, k, key[0].as_py()))
            )

        query_tiles = group_by_tile(
            probes, F.explode(indices(n_parts)), F.pmod(F.hash("vec_id"), n_blocks)
        )
        list_tiles = group_by_tile(
            self.entries,
            F.pmod(F.hash("vec_id"), n_parts),
            F.explode(indices(n_blocks)),
        )
        hits = query_tiles.cogroup(list_tiles).applyInArrow(search_tile, HITS_SCHEMA)
        return merge_hits(hits, int(part_counts.sum()), k, self.max_replicas)

    def _with_probes(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        broadcast_state = PortableBroadcast(
            queries.sparkSession, (self.graph, self.home_sizes)
        )

        @F.arrow_udf("array<int>")
        def probe(embeddings: pa.Array) -> pa.Array:
            graph, home_sizes = broadcast_state.value
            lists = [
                graph.probe(point, ratio, home_sizes, k + 1)
                for point in lift_queries(as_matrix(embeddings))
            ]
            return pa.array(lists, pa.list_(pa.int32()))

        return queries.withColumn("lists", probe("embedding"))


def build_index(
    vectors: DataFrame,
    *,
    max_lists: int = 8192,
    max_replicas: int = 4,
    boundary_share: float = 0.05,
) -> PostingIndex | None:
    """Index the output of `get_valid_vectors`, or return None if it is empty. Shorter vectors are zero-padded.

    The number of posting lists is `LISTS_PER_SQRT_N` times the square root of the vector count, capped at `max_lists`.
    A replica is rescored in every probed list that contains it, so only the fraction `boundary_share` of vectors
    closest to a boundary is replicated. Only the centroids and the distance ratio for that fraction are fitted on a
    sample, which has `SAMPLED_VECTORS_PER_LIST` vectors per list.
    """
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    agg_exprs = (
        F.count_distinct("vec_id"),
        F.max(F.size("embedding")),
        F.sqrt(F.max(squared_norm)),
    )
    n_vectors, dim, max_norm = _filter_valid_rows(vectors).agg(*agg_exprs).first()
    if not n_vectors:
        return None
    padded = _pad_or_truncate(get_valid_vectors(vectors), dim)
    n_lists = min(LISTS_PER_SQRT_N * math.isqrt(n_vectors), max_lists, n_vectors)
    sample = lift_vectors(
        as_matrix(
            _sample(padded, n_vectors, n_lists * SAMPLED_VECTORS_PER_LIST)["embedding"]
        ),
        max_norm,
    )
    graph = CentroidGraph.fit(sample, n_lists)
    boundary_ratio = graph.boundary_ratio(sample, boundary_share)
    broadcast_graph = PortableBroadcast(vectors.sparkSession, graph)

    @F.arrow_udf("array<int>")
    def assign(embeddings: pa.Array) -> pa.Array:
        lists, counts = broadcast_graph.value.assign(
            lift_vectors(as_matrix(embeddings), max_norm), max_replicas, boundary_ratio
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), lists.astype(np.int32)
        )

    entries = stored(padded.withColumn("lists", assign("embedding")), "posting-lists")
    sizes, home_sizes = (
        _histogram(entries, lists, n_lists)
        for lists in (F.col("lists"), F.slice("lists", 1, 1))
    )
    return PostingIndex(entries, graph, sizes, home_sizes, max_replicas)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, *, recall: float = 0.96
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product, excluding the query's own id.

    Both inputs have `vec_id` and `embedding`. Returns `query_id`, `rank` (1-based), `vec_id` and the exact
    `score` in double precision. A query gets fewer than `k` rows only if there are not enough candidates.

    Rows with a null id are skipped, as are vectors that are null, zero or have a null or non-finite component.
    Ties are broken by the smaller vec_id. Duplicate ids are deduplicated, keeping the greatest vector. Other
    columns are ignored. If either input is empty, the output is empty.
    """
    index = build_index(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )
    return index.search(queries, k, index.calibrate(queries, k, recall).ratio)
