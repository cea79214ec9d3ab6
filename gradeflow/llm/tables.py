"""Helpers for reading corpus tables and materializing scratch tables in shared storage."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators.joins import is_broadcastable, salted_join
from gradeflow.sources.tables import get_table_path
from gradeflow.storage import join_path, get_shared_folder

# Spark's minimum input split size. Scanning a table with fewer bytes per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages`, `conversations` or `embeddings`."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table across all cores if its scan is too small to use them all. Larger tables are not shuffled."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return (
        rows.repartition(n_cores) if size_bytes < n_cores * _MIN_SPLIT_BYTES else rows
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the directory shared by all executors."""
    return join_path(
        get_shared_folder(spark), "gradeflow", f"{purpose}-{uuid.uuid4().hex}"
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet in shared storage and read them back, so the result survives executor loss."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class LookupTable:
    """A table with one row per `key`, materialized once for reuse across joins and broadcast if small enough."""

    def __init__(self, rows: DataFrame, *key: str):
        self._key = key
        self.rows = stored(rows, "summary")
        self._is_small = is_broadcastable(self.rows)

    def attach(
        self,
        rows: DataFrame,
        output_col: str,
        spread_by: Sequence[str],
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Left join `rows` to this table, adding its non-key columns as the struct `output_col` (null if unmatched).

        `on` names the join keys in `rows` and defaults to this table's key. Hot keys are salted by `spread_by`.
        """
        on = list(on or self._key)
        lookup = self.rows.select(
            *self._key, F.struct(*self.rows.drop(*self._key).columns)
        ).toDF(*on, output_col)
        if self._is_small:
            return rows.join(F.broadcast(lookup), on, "left")
        return salted_join(rows, lookup, on, "left", spread_by=spread_by)

    def match(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Inner join `rows` to this table on its key. Hot keys are salted by `spread_by`."""
        if self._is_small:
            return rows.join(F.broadcast(self.rows), list(self._key))
        return salted_join(rows, self.rows, self._key, spread_by=spread_by)
