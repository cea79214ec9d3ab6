"""Streaming SHA-256 digests of texts that are too large to concatenate."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 4096
# Ids that differ only in this many low bits share a bucket, which a single task sorts and serializes.
_RUN_BITS = 16


def digest_parts(
    parts: DataFrame,
    key: str,
    order_by: str,
    text_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Per `key`, compute the hex SHA-256 of each of `text_cols` (parts concatenated) and the sum of each of `sum_cols`.

    SHA-256 is sequential, so a key's parts stream through one task in order, without being collected in memory.
    """
    schema = parts.select(key, *text_cols, *sum_cols).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_group(group_key: object, group_parts: Iterable[dict]) -> dict:
        digests = {name: hashlib.sha256() for name in text_cols}
        totals = dict.fromkeys(sum_cols, 0)
        for part in group_parts:
            for name, digest in digests.items():
                digest.update(part[name])
            for name in sum_cols:
                totals[name] += part[name]
        return {
            key: group_key,
            **{name: digest.hexdigest() for name, digest in digests.items()},
            **totals,
        }

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = itertools.starmap(
            digest_group, itertools.groupby(rows, lambda row: row[key])
        )
        for batch_rows in itertools.batched(digests, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    projected = parts.select(
        key, order_by, *(F.col(name).cast("binary") for name in text_cols), *sum_cols
    )
    return (
        projected.repartition(key)
        .sortWithinPartitions(key, order_by)
        .mapInArrow(digest_partition, schema)
    )


def digest_members(members: DataFrame, key: str, member_col: str) -> DataFrame:
    """Per `key`, compute the `sha256` of the integers in `member_col` as an ascending, comma-separated decimal list."""
    member_csv = F.array_join(
        F.sort_array(F.collect_list(member_col)).cast("array<string>"), ","
    )
    buckets = members.groupBy(
        key, F.shiftright(member_col, _RUN_BITS).alias("run")
    ).agg(member_csv.alias("listed"))
    separator = F.when(
        F.row_number().over(Window.partitionBy(key).orderBy("run")) > 1, ","
    ).otherwise("")
    return digest_parts(
        buckets.withColumn("sha256", F.concat(separator, "listed")),
        key,
        "run",
        ["sha256"],
    )
