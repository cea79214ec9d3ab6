"""Store token ids as fixed-length sequences in Arrow IPC stream files that a trainer can memory-map.

A folder contains one shard file per doc_id range and a Parquet table, `manifest`, that lists them in order.
Within a file, documents are packed contiguously across rows, and only the last row is padded. The schema is:

- `input_ids`: fixed-size list of uint16 token ids, or uint32 for large vocabularies;
- `attention_mask`: fixed-size list of booleans, false for padding;
- `doc_ids`, `doc_ends`: the documents that end in this row, and their exclusive end offsets within the row.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.llm.buffers import to_binary_array
from gradeflow.llm.ranges import compute_size_weighted_ranges
from gradeflow.llm.shared import PortableBroadcast
from gradeflow.llm.tokenizing import TextEncoder
from gradeflow.storage import HadoopFileClient, resolve_arrow_path, join_path

_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
)


class _ShardWriter:
    """Packs tokenized documents into record batches of `batch_rows` rows. The last batch may be smaller."""

    def __init__(
        self, sink: pa.NativeFile, id_type: np.dtype, length: int, batch_rows: int
    ):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._length = length
        self._batch_tokens = length * batch_rows
        self._ids = np.empty(0, id_type)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.counts = {"n_documents": 0, "n_sequences": 0, "n_tokens": 0}

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, end_offsets + len(self._ids)])
        self._ids = np.concatenate([self._ids, token_ids])
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()

    def _write(self, n_tokens: int) -> None:
        padded = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        offsets = np.searchsorted(
            self._ends, np.arange(0, len(padded) + 1, self._length), side="right"
        ).astype(np.int32)
        n_documents = int(offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < n_tokens, self._length
            ),
            pa.ListArray.from_arrays(offsets, self._doc_ids[:n_documents]),
            pa.ListArray.from_arrays(
                offsets,
                ((self._ends[:n_documents] - 1) % self._length + 1).astype(np.int32),
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._ends = (
            self._ids[n_tokens:],
            self._ends[n_documents:] - n_tokens,
        )
        self._doc_ids = self._doc_ids[n_documents:]
        self.counts["n_documents"] += n_documents
        self.counts["n_sequences"] += len(offsets) - 1
        self.counts["n_tokens"] += n_tokens


def _read_batches(path: str) -> Iterator[pa.RecordBatch]:
    file_system, location = resolve_arrow_path(path)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(location) if is_local else file_system.open_input_stream(location)
    ) as source:
        yield from pa.ipc.open_stream(source)


class SequenceFile:
    """Random access to the sequences in one file. Files on a local or mounted disk are memory-mapped and read lazily."""

    def __init__(self, path: str):
        self._batches = list(_read_batches(path))
        self._count = sum(batch.num_rows for batch in self._batches)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row_index = divmod(
            range(self._count)[index], self._batches[0].num_rows
        )
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 1024,
    batch_rows: int = 256,
    docs_per_file: int = 8192,
    min_files: int = 8,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, write the ids in ascending `doc_id` order, and return the manifest.

    The texts are shuffled once, and each task streams one doc_id range to its file. Every task attempt uses a
    unique file name, and only the attempt that Spark commits is listed in the manifest. Raises `FileExistsError`
    if the folder already has a manifest. A long text counts as several documents towards `docs_per_file`.

    A null or empty text produces only `end_id`, and a long text spans as many rows as needed. Rows with a
    duplicate doc_id are all written, ordered by text, and null doc_ids sort first. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if HadoopFileClient(spark).exists(join_path(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = PortableBroadcast(spark, TextEncoder(tokenizer_path, end_id))
    ranges = compute_size_weighted_ranges(docs, min_files, docs_per_file)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in itertools.groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            file_name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.arrows"
            file_system, location = resolve_arrow_path(folder)
            file_system.create_dir(location)
            with file_system.open_output_stream(join_path(location, file_name)) as sink:
                writer = _ShardWriter(
                    sink, encoder.value.id_type, sequence_length, batch_rows
                )
                for chunk, token_ids, offsets in encoder.value.encode_batches(
                    shard_batches
                ):
                    writer.add(chunk["doc_id"], token_ids, offsets[1:])
                writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"shard": np.int32(shard), "file": file_name, **writer.counts}]
            )

    shards = (
        docs.select(
            ranges.index_of(F.col("doc_id")).alias("shard"),
            F.col("doc_id").cast("long"),
            "text",
        )
        .repartitionById(ranges.count, "shard")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(write_shard, _MANIFEST_SCHEMA)
    )
    # The unpartitioned window is safe: there is one row per file, so at most MAX_RANGES rows.
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("first_token", first_token).write.parquet(
        join_path(folder, "manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: `shard`, `file`, document, sequence and token counts, and `first_token` (corpus offset)."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, first_token bigint").parquet(
        join_path(folder, "manifest")
    )


def _parse_document_batches(
    batches: Iterable[pa.RecordBatch], start_offset: int
) -> Iterator[pa.RecordBatch]:
    """Unpack one file into one row per document. `start_offset` is the corpus offset of the file's first token."""
    remainder = np.empty(0, "<u4")
    for batch in batches:
        attention_mask = (
            batch["attention_mask"].flatten().to_numpy(zero_copy_only=False)
        )
        token_ids = np.concatenate(
            [remainder, batch["input_ids"].flatten().to_numpy()[attention_mask]],
            dtype="<u4",
        )
        row_starts = (
            batch["doc_ends"].value_parent_indices().to_numpy()
            * batch["input_ids"].type.list_size
        )
        offsets = np.append(
            0, len(remainder) + row_starts + batch["doc_ends"].flatten().to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets).cast(pa.binary()),
            }
        )
        remainder = token_ids[offsets[-1] :]
        start_offset = start_offset + offsets[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens`, `ids` (little-endian uint32)."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _parse_document_batches(
                    _read_batches(join_path(folder, shard["file"])),
                    shard["first_token"],
                )

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionById(max(manifest.count(), 1), "shard")
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
