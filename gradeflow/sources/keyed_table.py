"""Upserts on plain Parquet."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeflow.operators.ranking import latest_per_key
from gradeflow.sources.output import create_small_dataframe
from gradeflow.storage import Journal, HadoopFileClient, join_path, materialize

# A commit to a bucket with at least this many parts compacts its top tier, if that tier has at least half this many.
MAX_PARTS = 16
# The top tier stops before the first part whose size exceeds this multiple of all newer parts combined.
TIER_RATIO = 2

_BUCKET = "bucket"

# Maps each bucket to the names of the parts that contain its rows, oldest first.
PartitionFiles = dict[str, list[str]]


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by numbered commits from a single writer.

    Rows are hash-partitioned into `buckets` on `divide_by` (default: the full key). A commit writes only
    its changed rows as a new Parquet part, then publishes the list of parts for every bucket. A failure
    between these steps leaves the table unchanged, and a commit never reads or rewrites unaffected
    buckets. Compaction is size-tiered, so a large part is rewritten only once later commits add up to
    half its size. The current row for a key is the one with the highest `newest_by` values, with ties
    resolved by the latest commit.

    The bucket count is fixed by the first commit and defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        *,
        divide_by: Sequence[str] | None = None,
        buckets: int | None = None,
    ):
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._spark = spark
        self._files = HadoopFileClient(spark)
        self._path = path
        self._stored_schema = f"{schema}, _commit bigint, _deleted boolean"
        self._newest_by = newest_by
        self._journal = Journal(spark, join_path(path, "commits"))
        self._commits = self._journal.numbers()
        buckets = (
            self._journal.read(self._commits[0])["buckets"]
            if self._commits
            else buckets
        )
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._bucket = F.pmod(
            F.xxhash64(*(divide_by or key)), F.lit(self._buckets)
        ).cast("string")

    @property
    def next_commit(self) -> int:
        """The latest commit number plus one, or 0 if there are no commits."""
        return self._commits[-1] + 1 if self._commits else 0

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the given commit.

        `matching` must have the `divide_by` columns and may have other key columns. Only its buckets are scanned.
        """
        parts = self._parts(self.next_commit if before is None else before)
        if matching is None or not parts:
            buckets, df = parts.keys(), self._load(parts, parts)
        else:
            buckets = self._buckets_of(matching) & parts.keys()
            df = self._load(parts, buckets).join(
                matching, matching.columns, "left_semi"
            )
        needs_merge = any(len(parts[bucket]) > 1 for bucket in buckets)
        return (
            (self._merge(df) if needs_merge else df)
            .filter(~F.col("_deleted"))
            .select(*self.columns)
        )

    def upsert(
        self, df: DataFrame, commit: int, delete_where: Column | None = None
    ) -> None:
        """Insert or replace rows. `df` must have at most one row per key. Replaying a commit number is a no-op."""
        if commit < self.next_commit:
            return
        is_deleted = F.lit(False) if delete_where is None else delete_where
        changes = df.select(
            *self.columns,
            F.lit(commit).cast("bigint").alias("_commit"),
            is_deleted.alias("_deleted"),
        )
        parts = self._parts(commit)
        if full_buckets := {
            bucket for bucket, names in parts.items() if len(names) >= MAX_PARTS
        }:
            changes = materialize(changes)
            tiers = {
                bucket: self._top_tier(bucket, parts[bucket])
                for bucket in full_buckets & self._buckets_of(changes)
            }
            tiers = {
                bucket: tier
                for bucket, tier in tiers.items()
                if len(tier) >= MAX_PARTS // 2
            }
            parts |= {
                bucket: parts[bucket][: -len(tier)] for bucket, tier in tiers.items()
            }
            compacted = self._merge(changes.unionByName(self._load(tiers, tiers)))
            # A tombstone can be dropped only if no older part remains that could contain the deleted row.
            fully_compacted_buckets = [bucket for bucket in tiers if not parts[bucket]]
            changes = compacted.filter(
                ~(F.col("_deleted") & self._bucket.isin(fully_compacted_buckets))
            )
        part = f"{commit:08d}-{uuid.uuid4().hex}"
        for bucket in self._write(changes, part):
            parts[bucket] = [*parts.get(bucket, []), part]
        self._journal.append(commit, {"buckets": self._buckets, "parts": parts})
        self._commits.append(commit)

    def _top_tier(self, bucket: str, names: list[str]) -> list[str]:
        """Return the bucket's newest parts of similar size, always at least one."""
        start, tier_size = len(names), 0
        while start:
            part_size = self._files.size(self._folder(names[start - 1], bucket))
            if tier_size and part_size > TIER_RATIO * tier_size:
                break
            start = start - 1
            tier_size = tier_size + part_size
        return names[start:]

    def _folder(self, part: str, bucket: str) -> str:
        return join_path(self._path, "parts", part, f"{_BUCKET}={bucket}")

    def _buckets_of(self, df: DataFrame) -> set[str]:
        return (
            {"0"}
            if self._buckets == 1
            else set(df.agg(F.collect_set(self._bucket)).first()[0])
        )

    def _write(self, df: DataFrame, part: str) -> list[str]:
        """Write a part partitioned by bucket and return its non-empty buckets."""
        part_dir = join_path(self._path, "parts", part)
        bucketed = df.withColumn(_BUCKET, self._bucket)
        rebalanced = (
            bucketed.hint("rebalance", _BUCKET) if self._buckets > 1 else bucketed
        )
        rebalanced.write.parquet(part_dir, partitionBy=_BUCKET)
        return [
            name.partition("=")[2]
            for name in self._files.names(part_dir)
            if name.startswith(_BUCKET)
        ]

    def _parts(self, before: int) -> PartitionFiles:
        previous_commit = next(
            (commit for commit in reversed(self._commits) if commit < before), None
        )
        return (
            {}
            if previous_commit is None
            else self._journal.read(previous_commit)["parts"]
        )

    def _load(self, parts: PartitionFiles, buckets: Iterable[str]) -> DataFrame:
        paths = [
            self._folder(part, bucket) for bucket in buckets for part in parts[bucket]
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, F.struct(*self._newest_by, "_commit"))
