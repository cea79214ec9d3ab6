"""Arrow and NumPy interop for image and matrix operations that have no built-in Spark function."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A single result may be an entire image, so flush a batch as soon as it reaches either limit.
RESULT_BATCH_ROWS = 1024
RESULT_BATCH_BYTES = 16 << 20


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length numeric lists to a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), -1).astype(np.float64)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def repartition_if_needed(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition `df` to the default parallelism if `scan_df` (by default `df`) has fewer partitions than that.

    Large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    return df.repartition(parallelism) if n_partitions < parallelism else df


def _iter_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type) and pa.types.is_floating(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return (value.as_py() for value in column)


def _estimate_bytes(value: object) -> int:
    """Estimate the size of a value in bytes, recursing into containers."""
    if isinstance(value, (dict, list, tuple)):
        return sum(
            map(_estimate_bytes, value.values() if isinstance(value, dict) else value)
        )
    return (
        len(value)
        if isinstance(value, (bytes, bytearray, str))
        else getattr(value, "nbytes", 8)
    )


def _chunk_results(
    results: Iterable[tuple[int, dict]],
) -> Iterator[list[tuple[int, dict]]]:
    chunk, chunk_bytes = [], 0
    for result in results:
        chunk.append(result)
        chunk_bytes += _estimate_bytes(result)
        if len(chunk) == RESULT_BATCH_ROWS or chunk_bytes >= RESULT_BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    arguments: Sequence[Column | str],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to each row and emit one row per yielded record, with the `keep` columns and `schema` fields.

    `func` receives the row's `arguments`, with float arrays passed as NumPy arrays. Fields missing from a
    record are null. Intended for rows that each hold an entire image or tensor.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)
    n_keep = len(keep)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_args = enumerate(zip(*map(_iter_values, batch.columns[n_keep:])))
            for chunk in _chunk_results(
                (index, record)
                for index, args in indexed_args
                for record in func(*args)
            ):
                row_indices, records = zip(*chunk)
                passthrough = batch.select(range(n_keep)).take(pa.array(row_indices))
                computed = pa.RecordBatch.from_pylist(records, arrow_schema)
                yield pa.record_batch(
                    [*passthrough.columns, *computed.columns],
                    names=[*keep, *result_schema.names],
                )

    input_cols = [
        F.col(argument) if isinstance(argument, str) else argument
        for argument in arguments
    ]
    projected = df.select(
        *keep, *[column.alias(f"_{index}") for index, column in enumerate(input_cols)]
    )
    return projected.mapInArrow(
        process_batches,
        StructType([*projected.schema.fields[:n_keep], *result_schema.fields]),
    )


def map_rows(
    df: DataFrame,
    func: Callable[..., dict],
    arguments: Sequence[Column | str],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Like `flat_map_rows`, but for a function that returns exactly one record per row."""
    return flat_map_rows(df, lambda *args: [func(*args)], arguments, schema, keep)
