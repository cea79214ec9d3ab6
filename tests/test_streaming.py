"""Tests that streaming results match batch results across micro-batch splits, failures and restarts."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from gradeflow.jobs import JOBS
from gradeflow.sources import keyed_table
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import stream_table
from gradeflow.storage import Journal, materialize, get_shared_folder
from gradeflow.streaming.intake import DAILY_CONTRAST_SCHEMA
from gradeflow.streaming.runner import StreamOptions, run_stream
from gradeflow.streaming.scorings import compute_confusion_deltas
from tests.compare import assert_same_rows, index_by_key, run_sql, get_job_sql
from tests.tables import (
    START_TIME,
    to_arrow_table,
    generate_dirty_tables,
    make_photo_row,
)

SOURCE_TABLES = {
    "stream_best_checkpoint": "epoch_log",
    "stream_training_sessions": "step_log",
    "stream_confusion_counts": "model_outputs",
    "stream_daily_quality": "model_outputs",
    "stream_grade_images": "image_features",
    "stream_upload_intake": "uploads",
    "stream_contrast_drift": "photos",
}


def append_input_file(data_dir: Path, table: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to a source table."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.fixture
def stops(monkeypatch) -> list:
    """Inject one failure just before batch 1 is committed and another just after."""
    original_append = Journal.append
    pending_failures = ["after", "before"]

    def append_with_failure(journal, number, record):
        failure_point = (
            pending_failures.pop() if number == 1 and pending_failures else None
        )
        if failure_point != "before":
            original_append(journal, number, record)
        if failure_point:
            raise InterruptedError

    monkeypatch.setattr(Journal, "append", append_with_failure)
    return pending_failures


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_out_of_order_stream_matches_batch_after_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, stops, name
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    tables = generate_dirty_tables()
    source = SOURCE_TABLES[name]
    rows = random.Random(0).sample(tables[source], len(tables[source]))
    append_input_file(tmp_path / "in", "saved_models", tables["saved_models"])

    def run_job():
        return JOBS[name](
            spark,
            str(tmp_path / "in"),
            str(tmp_path / "cut"),
            options=StreamOptions(files_per_batch=1),
        )

    for part in (0, 1):
        append_input_file(tmp_path / "in", source, rows[part::4])
    while stops:
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_job()
    for part in (2, 3):
        append_input_file(tmp_path / "in", source, rows[part::4])
    assert_same_rows(run_job(), run_sql(get_job_sql(name), awkward_dir))

    append_only_dirs = [
        *tmp_path.glob("cut/**/quarantine/"),
        *tmp_path.glob("cut/files/"),
    ]
    append_only_tables = [
        path.relative_to(tmp_path / "cut") for path in append_only_dirs
    ]
    if append_only_tables:
        JOBS[name](spark, awkward_dir, str(tmp_path / "whole"))
    for table in append_only_tables:
        actual_df, expected_df = (
            spark.read.parquet(str(tmp_path / run_name / table))
            for run_name in ("cut", "whole")
        )
        assert_same_rows(
            actual_df.select(actual_df.columns[0]),
            expected_df.select(expected_df.columns[0]),
        )


def test_confusion_counts_update_state_only_for_affected_images(
    spark, tmp_path, monkeypatch
):
    def make_outputs(keys: range, id_offset: int, logit: float) -> list[tuple]:
        return [
            (
                id_offset + key,
                key % 20,
                "A",
                f"eye{key // 20}",
                "pad",
                0,
                [logit] * 4,
                START_TIME,
            )
            for key in keys
        ]

    def run_and_get_counts() -> dict:
        result_df = JOBS["stream_confusion_counts"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return dict(result_df.groupBy("prediction").sum("n_images").collect())

    def record_progress_and_stop(query):
        progress.extend(query.recentProgress)
        original_stop(query)

    original_stop, progress = StreamingQuery.stop, []
    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    append_input_file(tmp_path, "model_outputs", make_outputs(range(100_000), 0, -1.0))
    assert run_and_get_counts() == {0: 100_000}
    append_input_file(
        tmp_path,
        "model_outputs",
        make_outputs(range(0, 100_000, 100), 10**6, 1.0)
        + make_outputs(range(1, 9), -99, 1.0),
    )
    assert run_and_get_counts() == {0: 99_000, 4: 1000}
    (state_metrics,) = progress[-1].stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (5000, 1000)
    assert state_metrics.customMetrics["rocksdbGetCount"] <= 3000
    output_tables = {
        path.relative_to(tmp_path / "out").parts[0]
        for path in tmp_path.glob("out/**/*.parquet")
    }
    assert (
        output_tables == {"counts"}
        and spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_confusion_deltas_are_preaggregated_without_key_collisions(spark, tmp_path):
    image_keys = [("A", f"eye{key}") for key in range(1000)] + [
        ("A", None),
        (None, "A"),
        ("A", ""),
        ('"é', "null"),
    ]
    rows = [
        (first_id + index, 2**62 + 1, *image_key, "pad", 2, [logit] * 4, START_TIME)
        for first_id, logit in ((2**62, 1.0), (-(2**62), -1.0))
        for index, image_key in enumerate(image_keys)
    ]
    append_input_file(tmp_path, "model_outputs", rows)
    stream_df = compute_confusion_deltas(
        stream_table(spark, str(tmp_path), "model_outputs")
    )
    deltas = []
    totals = Counter()
    output = OutputFolder(spark, None, "changes")
    run_stream(
        stream_df,
        lambda batch_df, _: deltas.extend(batch_df.collect()),
        output,
        StreamOptions(),
    )
    for *cell, delta in deltas:
        totals[tuple(cell)] += delta
    assert totals == {
        (2**62 + 1, dataset, 2, 4): n
        for dataset, n in (("A", 1002), (None, 1), ('"é', 1))
    }
    assert len(deltas) < 20


def test_stream_cleans_up_only_its_own_rdd_checkpoints(spark, awkward_dir):
    def list_checkpoints() -> set[Path]:
        return set(Path(get_shared_folder(spark)).glob("*/rdd-*"))

    existing_df = materialize(spark.range(3))
    checkpoints_before = list_checkpoints()
    sessions_df = JOBS["stream_training_sessions"](spark, awkward_dir)
    assert (
        checkpoints_before
        and list_checkpoints() == checkpoints_before
        and existing_df.count() == 3
    )
    assert_same_rows(
        sessions_df, run_sql(get_job_sql("stream_training_sessions"), awkward_dir)
    )


def test_uploads_are_written_exactly_once_to_their_date_partition(
    spark, awkward_dir, tmp_path
):
    JOBS["stream_upload_intake"](spark, awkward_dir, str(tmp_path))
    accepted, rejected = (
        index_by_key(spark.read.parquet(str(tmp_path / name)), "upload_id")
        for name in ("files", "quarantine")
    )
    expected = {
        key: (sent_at.date(), content)
        for key, _, _, sent_at, content in generate_dirty_tables()["uploads"]
    }
    assert accepted and rejected and not accepted.keys() & rejected.keys()
    assert {
        key: (row["sent_on"], row["file_bytes"])
        for key, row in (accepted | rejected).items()
    } == expected


def step(entry_id: int, offset_minutes: float) -> tuple:
    return (
        entry_id,
        1,
        1,
        "train",
        entry_id,
        32,
        0.5,
        20,
        START_TIME + timedelta(minutes=offset_minutes),
    )


def test_late_step_merges_sessions_and_reads_only_its_date_partition(spark, tmp_path):
    def run_and_get_session_sizes() -> list[int]:
        sessions_df = JOBS["stream_training_sessions"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row.n_steps for row in sessions_df.orderBy("started_at").collect()]

    append_input_file(
        tmp_path,
        "step_log",
        [step(1, 0), step(3, 20), step(4, 30.001), step(5, 7 * 24 * 60)],
    )
    assert run_and_get_session_sizes() == [1, 1, 1, 1]
    # Deliberately corrupt the other date's seen_ids partition so that any attempt to read it fails.
    (other_partition_file,) = tmp_path.glob(
        "out/seen_ids/logged_on=2025-03-08/*/*.parquet"
    )
    other_partition_file.write_bytes(b"damaged")
    append_input_file(tmp_path, "step_log", [step(2, 10), step(1, 0)])
    assert run_and_get_session_sizes() == [3, 1, 1]


def test_newer_head_regrades_all_images(spark, tmp_path):
    def make_model_row(model_id: int, bias: float) -> tuple:
        return (
            model_id,
            "model",
            "net",
            "pad",
            False,
            [[0.0] * 32] * 4,
            [bias] * 4,
            START_TIME + timedelta(model_id),
        )

    def run_and_get_grades(run_name: str) -> list[tuple]:
        result_df = JOBS["stream_grade_images"](
            spark, str(tmp_path), str(tmp_path / run_name)
        )
        return sorted(result_df.select("id_code", "model_id", "prediction").collect())

    append_input_file(tmp_path, "saved_models", [make_model_row(1, -1.0)])
    append_input_file(
        tmp_path, "image_features", [(1, "A", "early", None, [0.0] * 32, START_TIME)]
    )
    assert run_and_get_grades("resumed") == [("early", 1, 0)]
    append_input_file(tmp_path, "saved_models", [make_model_row(2, 1.0)])
    append_input_file(
        tmp_path, "image_features", [(2, "A", "late", None, [0.0] * 32, START_TIME)]
    )
    assert (
        run_and_get_grades("resumed")
        == run_and_get_grades("fresh")
        == [("early", 2, 4), ("late", 2, 4)]
    )


def test_stored_contrast_gaps_update_when_baseline_changes(spark, tmp_path):
    def make_photo(dataset: str, contrast: int) -> tuple:
        return make_photo_row(
            f"{dataset}{contrast}.png", np.array([[[0], [2 * contrast]]]), dataset
        )

    def run_and_read_gaps() -> dict:
        JOBS["stream_contrast_drift"](spark, str(tmp_path), str(tmp_path / "out"))
        path = str(tmp_path / "out/daily_contrast")
        table = keyed_table.KeyedTable(
            spark, path, DAILY_CONTRAST_SCHEMA, ["dataset", "taken_on"]
        )
        return dict(table.read().select("dataset", "gap_pct").collect())

    append_input_file(tmp_path, "photos", [make_photo("A", 10), make_photo("B", 15)])
    assert run_and_read_gaps() == {"A": 0, "B": 50}
    append_input_file(tmp_path, "photos", [make_photo("A", 30)])
    assert run_and_read_gaps() == {"A": 0, "B": -25}


def test_stream_with_trigger_interval_keeps_ingesting_files(spark, tmp_path):
    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not list(tmp_path.glob(f"out/sessions/commits/0*{batch_id}.json")):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    append_input_file(tmp_path, "step_log", [step(1, 0)])
    with ThreadPoolExecutor(1) as pool:
        job = JOBS["stream_training_sessions"]
        options = StreamOptions(interval="1 second")
        future = pool.submit(
            job, spark, str(tmp_path), str(tmp_path / "out"), options=options
        )
        try:
            wait_for_commit(0)
            append_input_file(tmp_path, "step_log", [step(2, 5)])
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert [row.n_steps for row in future.result().collect()] == [2]
