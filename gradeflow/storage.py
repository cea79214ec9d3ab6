"""Utilities for the shared working directory and small files (checkpoints, manifests) on Hadoop file systems."""

import json
import os
import re
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyarrow import fs
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Checkpoint directories created by `materialize` in this thread's `HadoopFileClient.temporary_checkpoints` block.
_TEMPORARY_CHECKPOINTS: ContextVar[list[str] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow file system and a path within it. Used for file access from Spark tasks."""
    uri = re.sub("^s3a:", "s3:", path) if ":/" in path else os.path.abspath(path)
    return fs.FileSystem.from_uri(uri)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible from every node.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gradeflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(
        get_shared_folder(spark), "gradeflow", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so that it is not recomputed and survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoint_paths := _TEMPORARY_CHECKPOINTS.get()) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], None]], max_workers: int
) -> None:
    """Run up to `max_workers` Spark actions at a time to keep the cluster busy. `actions` is consumed lazily."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = deque()
        for action in actions:
            if len(futures) == max_workers:
                futures.popleft().result()
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
    for action in futures:
        action.result()


class HadoopFileClient:
    """File system operations that use the session's Hadoop configuration, without starting a Spark job."""

    def __init__(self, spark: SparkSession):
        self._spark, self._jvm = spark, spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the absolute path within its file system, without scheme or host."""
        file_system, hadoop_path = self._locate(path)
        return file_system.makeQualified(hadoop_path).toUri().getPath()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        file_system, hadoop_path = self._locate(folder)
        if not file_system.exists(hadoop_path):
            return []
        names = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        file_system, hadoop_path = self._locate(path)
        return file_system.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        file_system, hadoop_path = self._locate(path)
        return file_system.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        file_system, hadoop_path = self._locate(path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def parquet_columns(self, uri: str) -> set[str]:
        """Read the column names from a Parquet file's footer."""
        parquet = self._jvm.org.apache.parquet.hadoop
        hadoop_path = self._path_class(self._jvm.java.net.URI(uri))
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(hadoop_path, self._configuration)
        )
        try:
            return {
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields().toArray()
            }
        finally:
            reader.close()

    def read_json(self, path: str) -> Any:
        """Read and parse a JSON file."""
        file_system, hadoop_path = self._locate(path)
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Write a JSON file in place."""
        file_system, hadoop_path = self._locate(path)
        stream = file_system.create(hadoop_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def publish_json(self, path: str, value: Any) -> None:
        """Write a new JSON file atomically."""
        folder, _, name = path.rpartition("/")
        staging_path = join_path(folder, f".{name}.{uuid.uuid4().hex}")
        self.write_json(staging_path, value)
        self.rename(staging_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or directory to `new_path`, which must not already exist."""
        file_system, hadoop_path = self._locate(new_path)
        file_system.mkdirs(hadoop_path.getParent())
        if not file_system.rename(self._path_class(path), hadoop_path):
            raise OSError(
                f"could not publish {new_path}; is another job writing to the same folder?"
            )

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a temporary directory under the shared directory and delete it recursively on exit."""
        path = make_unique_path(self._spark, "temporary")
        file_system, hadoop_path = self._locate(path)
        file_system.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            file_system.delete(hadoop_path, True)

    @contextmanager
    def temporary_checkpoints(self) -> Iterator[None]:
        """Track the checkpoints this thread creates with `materialize` inside the block and delete them on exit."""
        checkpoint_paths = []
        token = _TEMPORARY_CHECKPOINTS.set(checkpoint_paths)
        try:
            yield
        finally:
            _TEMPORARY_CHECKPOINTS.reset(token)
            for file_system, hadoop_path in map(self._locate, checkpoint_paths):
                file_system.delete(hadoop_path, True)


class Journal:
    """An append-only log stored as a directory of numbered JSON records, each written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileClient(spark)
        self._folder = folder

    def _path(self, sequence_number: int) -> str:
        return join_path(self._folder, f"{sequence_number:08d}.json")

    def numbers(self) -> list[int]:
        """Return the records' sequence numbers in ascending order."""
        return sorted(
            int(name.removesuffix(".json")) for name in self._files.names(self._folder)
        )

    def read(self, sequence_number: int) -> Any:
        """Read the record with the given sequence number."""
        return self._files.read_json(self._path(sequence_number))

    def append(self, sequence_number: int, record: Any) -> None:
        """Append a record with the given sequence number."""
        self._files.publish_json(self._path(sequence_number), record)
