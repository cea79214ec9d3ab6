"""Cross-document line deduplication using LSM-style levels of sorted runs of line hashes.

Documents are ingested in batches. Each batch finds its previously unseen lines with a sort-merge anti join
against the stored runs, then writes a new run. Full levels are compacted into the next level.
Only the DataFrame API is used; the runs are bucketed, sorted Parquet tables.
"""

import math
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.columns import (
    ascii_lower,
    evaluate_once,
    indices,
    or_empty,
    unpack_result,
)
from gradeflow.llm.ranges import compute_id_ranges
from gradeflow.llm.tables import new_scratch_path, repartition_if_small, stored
from gradeflow.operators.joins import salted_join
from gradeflow.storage import Journal, join_path

_WHITESPACE = " \t\n\x0b\x0c\r"
# Each bucket adds a file to every run, so a minimum bucket size avoids small files.
_MIN_LINES_PER_BUCKET = 200_000
# Per-task size limit for the hash table of line numbers to drop, and the estimated overhead per document entry.
HASH_TABLE_BYTES = 64 << 20
_ENTRY_BYTES = 128


def _split_lines(text: Column) -> Column:
    return F.split(or_empty(text), "\n")


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return `doc_id`, `text_hash`, `line_no` and a 128-bit `line_hash` for each normalized line.

    Lines are trimmed of ASCII whitespace and A-Z is lowercased. Those left under `min_chars` code points are skipped.
    """
    lines = (
        docs.filter(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
        )
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line"),
        )
    )
    stripped = F.btrim("line", F.lit(_WHITESPACE))
    line_hash = F.unhex(F.md5(ascii_lower(stripped))).alias("line_hash")
    return lines.filter(F.length(stripped) >= min_chars).select(
        "doc_id", "text_hash", "line_no", line_hash
    )


class SortedRun(NamedTuple):
    """A sorted table of `line_hash`, `n_docs` and `keeper` (set only for lines first seen in this run's batches)."""

    level: int
    name: str


class LineHashStore:
    """Persistent store of the line hashes of all ingested batches.

    The bucket count is fixed at `buckets` when the store is created, so joins and compactions need no
    shuffle. A level is compacted when it reaches `fan_in` runs. A batch is committed once the run list is
    written to the journal, so an interrupted job can reopen the folder and retry its last batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, buckets: int, fan_in: int = 4
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fan_in = fan_in
        self._journal = Journal(spark, join_path(folder, "batches"))
        self._batches = self._journal.numbers()
        state = (
            self._journal.read(self._batches[-1])
            if self._batches
            else {"buckets": buckets, "runs": []}
        )
        self._buckets = state["buckets"]
        self.runs = [SortedRun(*run) for run in state["runs"]]

    def add_batch(self, batch_id: int, lines: DataFrame) -> None:
        """Ingest the `hash_lines` output for new documents. A new line's keeper is the largest doc_id containing it.

        Batch ids must be increasing. Re-adding a committed batch id is a no-op.
        """
        if batch_id in self._batches:
            return
        if self._batches and batch_id < self._batches[-1]:
            raise ValueError(f"batch {batch_id} comes after batch {self._batches[-1]}")
        runs = [*self.runs, self._run_of(lines)]
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self._fan_in
        ):
            runs = [
                *runs[: -len(level_runs)],
                self._write(
                    runs[-1].level + 1, _merge([self._read(run) for run in level_runs])
                ),
            ]
        self._journal.append(batch_id, {"buckets": self._buckets, "runs": runs})
        self._batches.append(batch_id)
        self.runs = runs

    def shared_lines(self, min_docs: int) -> DataFrame:
        """Return `line_hash` and `keeper` for lines in at least `min_docs` documents. Requires at least one batch."""
        return (
            _merge([self._read(run) for run in self.runs])
            .filter(F.col("n_docs") >= min_docs)
            .drop("n_docs")
        )

    def _run_of(self, lines: DataFrame) -> SortedRun:
        line_docs = lines.select("line_hash", "doc_id").distinct()
        line_stats = line_docs.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        staged_run = self._write(0, line_stats.repartition(self._buckets, "line_hash"))
        if not self.runs:
            return staged_run
        counts = first_seen = self._read(staged_run)
        for run in self.runs:
            first_seen = first_seen.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return self._write(
            0,
            counts.drop("keeper").join(
                first_seen.drop("n_docs").hint("merge"), "line_hash", "left"
            ),
        )

    def _write(self, level: int, entries: DataFrame) -> SortedRun:
        run = SortedRun(level, f"line_run_{uuid.uuid4().hex}")
        writer = entries.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(
            run.name, format="parquet", path=join_path(self._folder, run.name)
        )
        self._spark.sql(f"DROP TABLE {run.name}")
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        # Bucketing can only be declared on a catalog table. The table is external, so dropping it keeps the files.
        location = (
            join_path(self._folder, run.name).replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {run.name} (line_hash binary, n_docs bigint, keeper bigint) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        entries = self._spark.table(run.name)
        self._spark.sql(f"DROP TABLE {run.name}")
        return entries


def _merge(runs: Sequence[DataFrame]) -> DataFrame:
    """Merge runs, given oldest first, summing their document counts. At most one run has a keeper for each line.

    Sort-merge joins are deliberate: Spark 4.1 incorrectly aggregates a union of bucketed scans separately per run.
    """

    def merge_pair(newer: DataFrame, older: DataFrame) -> DataFrame:
        joined = older.hint("merge").join(
            newer.toDF("line_hash", "newer_docs", "newer_keeper"), "line_hash", "full"
        )
        n_docs = F.zeroifnull("n_docs") + F.zeroifnull("newer_docs")
        return joined.select(
            "line_hash",
            n_docs.alias("n_docs"),
            F.coalesce("keeper", "newer_keeper").alias("keeper"),
        )

    return reduce(merge_pair, reversed(runs))


def _choose_join_strategy(lines_to_drop: DataFrame) -> str:
    """Choose a shuffle hash join if each partition fits in memory, otherwise a sort-merge join, which can spill.

    Assumes `lines_to_drop` is materialized and evenly distributed across shuffle partitions.
    """
    (n_bytes,) = lines_to_drop.agg(
        F.zeroifnull(F.sum(_ENTRY_BYTES + 4 * F.size("dropped").cast("long")))
    ).first()
    n_partitions = int(
        lines_to_drop.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return "shuffle_hash" if n_bytes <= n_partitions * HASH_TABLE_BYTES else "merge"


def drop_lines(docs: DataFrame, lines: DataFrame, shared_lines: DataFrame) -> DataFrame:
    """Remove each of `shared_lines` from all documents except its keeper. `lines` is the output of `hash_lines(docs)`.

    The line numbers to drop are computed from hashes alone, so each text is shuffled once, as a whole.
    If each partition of line numbers fits in memory, the texts stream through a hash join without sorting.
    """
    lines_to_drop = (
        salted_join(lines, shared_lines, ["line_hash"], spread_by=["doc_id", "line_no"])
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    lines_to_drop = stored(lines_to_drop, "line-drops")
    dropped_indices = F.coalesce("dropped", F.array().cast("array<int>"))

    def rebuild_text(all_lines: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(indices(F.size(all_lines)), dropped_indices),
            lambda i: all_lines[i],
        )
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            F.size(all_lines).cast("long").alias("n_lines"),
            F.size(dropped_indices).cast("long").alias("n_dropped"),
        )

    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    joined = keyed_docs.join(
        lines_to_drop.hint(_choose_join_strategy(lines_to_drop)),
        ["doc_id", "text_hash"],
        "left",
    )
    return unpack_result(
        joined.select(
            "row",
            evaluate_once(_split_lines(F.col("row.text")), rebuild_text).alias(
                "result"
            ),
        )
    )


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_docs: int = 5,
    batches: int = 3,
    fan_in: int = 2,
) -> DataFrame:
    """Deduplicate lines that occur in at least `min_docs` documents, keeping each only in the largest doc_id.

    Only lines with at least `min_chars` code points after normalization are considered. The corpus is loaded into
    a new `LineHashStore` in `batches` descending doc_id ranges; the batch count does not affect the result.
    Returns every row with its updated `text`, `n_lines` (before deduplication) and `n_dropped`.

    Null or empty text counts as one empty line, and texts and lines are never truncated. Rows with the same
    doc_id count as one document, and all are returned. Rows with a null doc_id are not counted and lose no lines.
    The keeper document retains every occurrence of a line. Other columns pass through unless an output column
    has the same name. Empty input yields empty output.

    Runs are registered as bucketed tables while they are written or read, so the current database must be writable.
    """
    spark = docs.sparkSession
    ranges = compute_id_ranges(docs, batches)
    lines = stored(hash_lines(repartition_if_small(docs), min_chars), "line-hashes")
    buckets = min(
        math.ceil(lines.count() / _MIN_LINES_PER_BUCKET),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    store = LineHashStore(
        spark,
        new_scratch_path(spark, "line-runs"),
        buckets=max(buckets, 1),
        fan_in=fan_in,
    )
    remaining = lines
    for batch_id, start in enumerate(reversed(ranges.starts)):
        store.add_batch(batch_id, remaining.filter(F.col("doc_id") >= start))
        remaining = lines.filter(F.col("doc_id") < start)
    return drop_lines(docs, lines, store.shared_lines(min_docs))
