"""Shared streaming utilities: query execution, deduplication and idempotent sinks."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.sources.keyed_table import KeyedTable
from gradeflow.sources.output import OutputFolder
from gradeflow.storage import HadoopFileClient, join_path, materialize

# Default to the RocksDB state store with changelog checkpointing, so a commit uploads only its changes.
# Session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming job.

    `files_per_batch` limits the micro-batch size. With a trigger `interval` such as '1 minute', the job runs
    indefinitely. `buckets` is the bucket count for a new keyed table with a row per image or run, and defaults
    to the number of shuffle partitions. With more buckets, a small micro-batch reads less of the table.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    buckets: int | None = None


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch for reuse across multiple writes, and unpersist it on exit.

    Use `materialize` for self-joins instead, because Spark misses the cache the second time
    a single plan references the micro-batch.
    """
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any settings the session has not set. A query started in the block keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    options: StreamOptions,
) -> None:
    """Call `process_batch` with each micro-batch and its ID. An interrupted micro-batch is replayed on restart.

    Anything `process_batch` materializes is deleted after its micro-batch, so a long-running stream does not
    fill the shared directory.
    """
    file_client = HadoopFileClient(stream.sparkSession)

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with file_client.temporary_checkpoints():
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch_with_cleanup).trigger(
        **trigger
    )
    with _with_default_conf(stream.sparkSession, _STATE_STORE_CONF):
        query = writer.start(checkpointLocation=output.path("stream_checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def filter_unseen_rows(
    df: DataFrame, paths: Sequence[str], id_column: str, date_column: str, batch_id: int
) -> DataFrame:
    """Deduplicate rows by ID and drop IDs that earlier micro-batches appended to any table in `paths`.

    Duplicates have the same date, so only the date partitions present in this micro-batch are read,
    no matter how late the rows arrive.
    """
    spark = df.sparkSession
    unseen_df = df.dropDuplicates([id_column])
    if batch_id == 0:
        return unseen_df
    (dates,) = df.agg(F.collect_set(F.col(date_column).cast("string"))).first()
    for path in paths:
        partitions = {f"{date_column}={date}" for date in dates}.intersection(
            HadoopFileClient(spark).names(path)
        )
        if partitions:
            reader = spark.read.schema(
                f"{id_column} bigint, {date_column} date, batch_id bigint"
            )
            seen_df = reader.option("basePath", path).parquet(
                *[join_path(path, partition) for partition in partitions]
            )
            unseen_df = unseen_df.join(
                seen_df.filter(F.col("batch_id") < batch_id), id_column, "left_anti"
            )
    return unseen_df


def deduplicate_batch(
    df: DataFrame, id_column: str, date_column: str, output: OutputFolder, batch_id: int
) -> DataFrame:
    """Deduplicate rows within and across micro-batches, and append the new IDs to the `seen_ids` table."""
    path = output.claim("seen_ids")
    deduped_df = materialize(
        filter_unseen_rows(df, [path], id_column, date_column, batch_id)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new_ids = deduped_df.select(id_column, date_column).repartitionByRange(
        num_partitions, date_column, id_column
    )
    append_batch(new_ids, path, batch_id, [date_column])
    return deduped_df


def append_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Idempotently append a micro-batch to a Parquet table, partitioned by `partition_by` and `batch_id`.

    Rows are written to a hidden staging directory and then moved into place. A replayed micro-batch has the
    same rows, so it adds only the partitions that are still missing.
    """
    file_client = HadoopFileClient(df.sparkSession)
    staging_path = join_path(path, "_drafts", uuid.uuid4().hex)
    partition_columns, partitions = [*partition_by, "batch_id"], [()]
    df.withColumn("batch_id", F.lit(batch_id)).write.parquet(
        staging_path, partitionBy=partition_columns
    )
    for column in partition_columns:
        children = (
            (*parent, name)
            for parent in partitions
            for name in file_client.names(join_path(staging_path, *parent))
        )
        partitions = [parts for parts in children if parts[-1].startswith(f"{column}=")]
    for parts in partitions:
        if not file_client.exists(join_path(path, *parts)):
            file_client.rename(join_path(staging_path, *parts), join_path(path, *parts))


def upsert_counts(
    table: KeyedTable,
    deltas: DataFrame,
    batch_id: int,
    delete_where: Column | None = None,
) -> None:
    """Add a micro-batch's deltas to the counts stored before that micro-batch, and upsert the totals."""
    deltas = materialize(deltas)
    existing_counts = table.read(before=batch_id, matching=deltas.select(*table.key))
    sums = [
        F.sum(column).alias(column)
        for column in table.columns
        if column not in table.key
    ]
    table.upsert(
        existing_counts.unionByName(deltas).groupBy(*table.key).agg(*sums),
        batch_id,
        delete_where,
    )
