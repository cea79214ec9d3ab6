"""The output directory for a job's tables and reports."""

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from gradeflow.storage import (
    HadoopFileClient,
    join_path,
    make_unique_path,
    run_concurrently,
)

# Holds a marker file for each output written by gradeflow.
_SAVE_MARKERS_DIR = "_saved"
# Holds the previous versions of each table, named by the time they were replaced.
_VERSIONS_DIR = "_versions"


def create_small_dataframe(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as an epoch log. Uses Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    ).coalesce(1)


class OutputFolder:
    """Manages named output tables under one root directory.

    Saving an existing table replaces it only after the new write completes, and archives the previous
    version in `_versions`. Data that was not written through this class is never overwritten, so neither
    a failed rerun nor pointing a job at a directory of existing data can destroy a table.

    If no `path` is given, the job gets a unique directory under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, path: str | None, job: str):
        self.spark = spark
        self.job = job
        self.root = path or make_unique_path(spark, job)
        self._is_new = not path
        self._files = HadoopFileClient(spark)

    def path(self, *parts: str) -> str:
        """Return the path of an output under the root directory."""
        return join_path(self.root, *parts)

    def save(
        self, name: str, df: DataFrame, *partition_by: str, **extra_tables: DataFrame
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it.

        The `partition_by` columns must not contain nulls. `extra_tables` are additional tables keyed by name.
        They are written concurrently, so that small reports do not leave the cluster idle.
        """
        tables = [
            (name, df, partition_by),
            *((key, table, ()) for key, table in extra_tables.items()),
        ]
        for table_name, _, _ in tables:
            self.claim(table_name)
        run_concurrently(
            self.spark, [partial(self._write, *table) for table in tables], len(tables)
        )
        saved_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        # Spark reads an empty-string partition value back as null.
        string_cols = [
            col for col in partition_by if df.schema[col].dataType == StringType()
        ]
        return saved_df.withColumns(
            {col: F.coalesce(col, F.lit("")) for col in string_cols}
        ).select(*df.columns)

    def save_screened(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Save rows partitioned by `accepted` (true if `reason` is null), and write rejected keys to `quarantine`.

        The `quarantine` table is derived from the saved table, so the input is read only once.
        """
        saved_df = self.save(
            name, df.withColumn("accepted", F.col("reason").isNull()), "accepted"
        )
        self.save(
            "quarantine",
            saved_df.where(~F.col("accepted")).select(*key_columns, "reason"),
        )
        return saved_df

    def save_csv(
        self, name: str, report_df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Write a report as sorted CSV with a header. A small report produces a single file."""
        self.publish(
            name, report_df.orderBy(*order_by).write.option("header", True).csv
        )

    def save_json(self, name: str, value: Any) -> None:
        """Write a small JSON file."""
        self._files.write_json(self.claim(name), value)

    def claim(self, name: str) -> str:
        """Reserve an output path and return it. Raises `FileExistsError` if it holds data gradeflow did not write."""
        if not self._is_new and not self._files.exists(
            self.path(_SAVE_MARKERS_DIR, name)
        ):
            if self._files.exists(self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} was not written by gradeflow and will not be replaced"
                )
            self._files.write_json(
                self.path(_SAVE_MARKERS_DIR, name), {"job": self.job}
            )
        return self.path(name)

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        self.publish(name, df.write.partitionBy(*partition_by).parquet)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Write a table with `write_fn`, using a staging path if the table already exists.

        Spark's overwrite mode would delete the existing table before computing any new rows.
        """
        path = self.claim(name)
        if not self._files.exists(path):
            write_fn(path)
            return
        archive_path = self.path(
            _VERSIONS_DIR, name, f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        staging_path = f"{archive_path}.draft"
        write_fn(staging_path)
        self._files.rename(path, archive_path)
        self._files.rename(staging_path, path)
        self.spark.catalog.refreshByPath(path)
