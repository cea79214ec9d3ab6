"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table is broadcast only if it is within both limits.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20

# Hot keys are split into salt buckets. These set the target bucket count per shuffle partition and its overall cap.
PIECES_PER_TASK = 4
MAX_PIECES = 1 << 13
# Minimum target rows per salt bucket, since each bucket needs its own copy of the matching lookup row.
MIN_PIECE_ROWS = 1000

# Number of 64-bit words in a Bloom filter. A word and its index take 16 bytes, so the filter fits in a broadcast.
FILTER_WORDS = BROADCAST_BYTES // 16


def estimate_salt_counts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each hot key to the number of salt buckets it needs.

    A key is hot if its rows fill more than two buckets. Counts are estimated in one pass with a frequent-items
    sketch. It tracks four items per bucket, so it overestimates by less than a bucket and never marks a rare key as hot.
    """
    n_buckets = min(
        PIECES_PER_TASK * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_PIECES,
    )
    sketch = F.call_function(
        "approx_top_k", F.xxhash64(*on), F.lit(n_buckets), F.lit(4 * n_buckets)
    )
    n_rows, frequent_keys = df.agg(F.count("*"), sketch).first()
    bucket_size = max(n_rows / n_buckets, MIN_PIECE_ROWS)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in frequent_keys
        if count > 2 * bucket_size
    }


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting hot keys to avoid skew.

    Rows with a hot key are salted by a hash of `spread_by`, and the matching row in `table` is replicated once
    per salt (see `estimate_salt_counts`). Without hot keys this is a plain join. Spark's adaptive skew join is
    not a substitute, because it skips joins where one side was just aggregated.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. If `df` is expensive to compute, pass `keys_like`
    to estimate the skew from a cheaper DataFrame with a similar key distribution.
    """
    hot_keys = estimate_salt_counts(df if keys_like is None else keys_like, on)
    if not hot_keys:
        return df.join(table, list(on), how)
    key_hash = F.xxhash64(*on)
    salt_counts = F.map_from_arrays(
        F.lit(np.array(list(hot_keys), np.int64)),
        F.lit(np.array(list(hot_keys.values()), np.int32)),
    )
    # Map lookups are linear scans, so only do them for hot keys. Keep the salt non-nullable, or Spark
    # would evaluate it a second time for the join's null filter.
    n_salts = F.coalesce(
        F.when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]), F.lit(1)
    )
    salted = df.withColumn(
        "_salt", F.coalesce(F.pmod(F.hash(*spread_by), n_salts), F.lit(0))
    )
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def materialize_if_small(table: DataFrame) -> DataFrame | None:
    """Collect `table` into a local DataFrame if it is small enough to broadcast; otherwise return None."""
    arrow_table = table.limit(BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > BROADCAST_ROWS or arrow_table.nbytes > BROADCAST_BYTES:
        return None
    return table.sparkSession.createDataFrame(arrow_table, table.schema)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized table can be broadcast. Rows are sized as strings on the executors, not collected."""
    row_sizes = df.select(
        F.octet_length(F.struct("*").cast("string")).alias("size")
    ).limit(BROADCAST_ROWS + 1)
    n_rows, n_bytes = row_sizes.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    return n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary with one row per key, broadcasting it if small and using `salted_join` otherwise."""
    local_summary = materialize_if_small(summary)
    if local_summary is None:
        return salted_join(df, summary, on, how, spread_by=df.columns)
    return df.join(F.broadcast(local_summary), list(on), how)


def _build_bloom_filter(keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a single-hash Bloom filter of `keys` and the join condition that tests a row for membership."""
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return F.broadcast(bitmap), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is in `keys`, plus some false positives, without shuffling `df`.

    Use this to prune large rows before an exact join. The Bloom filter has a bounded size, so its
    false positive rate grows with the number of keys: about 1% for a million keys.
    """
    return df.join(*_build_bloom_filter(keys, on), "left_semi")


def flag_probable_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `prefilter_by_keys` would keep each row."""
    joined = df.join(*_build_bloom_filter(keys, on), "left")
    return joined.withColumn(flag_col, F.col("_bits").isNotNull()).drop(
        "_word", "_bits"
    )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `df` against a materialized table of keys, shuffling at most the rows that may match."""
    packed = df.select(*keys.columns, F.struct("*").alias("_row"))
    if is_broadcastable(keys):
        return packed.join(F.broadcast(keys), keys.columns, "left_anti").select(
            "_row.*"
        )
    flagged = flag_probable_matches(packed, keys, keys.columns, "_may_match")
    false_positives = flagged.filter("_may_match").join(keys, keys.columns, "left_anti")
    return (
        flagged.filter(~F.col("_may_match"))
        .unionByName(false_positives)
        .select("_row.*")
    )
