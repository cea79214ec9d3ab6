"""Connected components of a graph that is too large for one machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.tables import stored
from gradeflow.operators.joins import salted_join

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce each component to a star, with one edge from every other `node` to its smallest node, the `root`."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _reduce_partition_edges(links: pa.Table) -> pa.Table:
    return pa.table(to_star_edges(links["node"].to_numpy(), links["root"].to_numpy()))


def _are_disjoint_stars(links: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a parent."""
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum(1 - F.col("is_root")) + F.max("is_root")).alias("roles")
    )
    return not role_counts.filter(F.col("roles") > 1).count()


def _jump_pointers(links: DataFrame) -> DataFrame:
    parents = links.groupBy("node").agg(F.min("root")).toDF("root", "above")
    joined = salted_join(links, parents, ["root"], "left", spread_by=["node"])
    return joined.select("node", F.coalesce("above", "root").alias("root"))


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in `links` to the smallest node of its component, the `root`. Roots themselves are omitted.

    Each iteration partitions the edges by their larger endpoint, reduces each partition to stars, and halves the
    remaining paths by pointer jumping. A star's centre is never the partition key, so a giant component is spread
    across all tasks. The number of iterations is logarithmic in the longest path, and each one is materialized.
    """
    links = stored(links, "links")
    n_partitions = max(1, math.ceil(links.count() / links_per_task))
    while True:
        partitioned = links.withColumn(
            "share", F.pmod(F.xxhash64(F.greatest("node", "root")), F.lit(n_partitions))
        )
        stars = stored(
            partitioned.groupBy("share").applyInArrow(
                _reduce_partition_edges, EDGE_SCHEMA
            ),
            "links",
        )
        if _are_disjoint_stars(stars):
            return stars
        links = _jump_pointers(stars)
