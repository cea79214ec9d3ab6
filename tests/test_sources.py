"""Tests for reading tables and raw file directories, and for the outputs that jobs write."""

import csv
import os
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradeflow.plans import evaluation, graders, labels, metrics, scoring
from gradeflow.sources import keyed_table
from gradeflow.sources.keyed_table import KeyedTable
from gradeflow.sources.tables import read_table
from gradeflow.storage import get_shared_folder
from tests.compare import assert_same_rows, collect_records, run_sql, get_job_sql
from tests.encoders import encode_jpeg, encode_png
from tests.tables import (
    BYTE_ORDER_MARK,
    START_TIME,
    to_arrow_table,
    generate_dirty_tables,
    read_rows,
    write_tables,
)


def write_files(base_dir, contents: dict[str, bytes | str]) -> str:
    for mtime_offset, (path, content) in enumerate(contents.items()):
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        os.utime(base_dir / path, (START_TIME.timestamp() + mtime_offset,) * 2)
    return str(base_dir)


@pytest.fixture
def store(tmp_path) -> str:
    # The labels and corrupt files are synthetic test data.
    orange_image = np.full((8, 8, 3), [200, 100, 0])
    contents = {
        "a/train.csv": "id_code,diagnosis\n007,2\nodd +name%,n/a\nabsent,3.0\n",
        "a/images/007.png": encode_png(orange_image),
        "a/images/odd +name%.png": encode_png(orange_image[..., :1], colour_type=0),
        "a/images/empty.png": b"",
        "a/images/text.png": b"not a picture",
        "b/train.csv": f"{BYTE_ORDER_MARK}Image name, Retinopathy grade ,Risk,,\n Eye_1 ,4,0,,\n",
        "b/test.csv": 'Note,Retinopathy grade,Image name\r\n"a, ""b""",7,Eye_2\r\n',
        "b/train/Eye_1.jpg": encode_jpeg(orange_image),
        "b/test/Eye_2.png": encode_png(orange_image),
        "checkpoints/best.pth": bytes(2**19),
    }
    return write_files(tmp_path / "my store", contents)


def test_read_table_supports_partition_columns(spark, tmp_path):
    data_dir = tmp_path / "100% odd name"
    pq.write_to_dataset(
        to_arrow_table("labels_a", [(1, "x", 3)]),
        data_dir / "labels_a.parquet",
        partition_cols=["diagnosis"],
    )
    assert read_table(spark, str(data_dir), "labels_a").collect() == [(1, "x", 3)]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_sheets_are_applied_in_modification_time_order(spark, tmp_path, empty_dir):
    sheets = {
        "A/z.csv": "id_code,diagnosis\nx,1\ny,9\n",
        "A/a.csv": "diagnosis,id_code\n2,x\n",
        "A/notes.txt": "x",
    }
    sheet_dir = write_files(tmp_path / "sheets", sheets | {"B/empty.csv": ""})
    output_dir = str(tmp_path / "out")
    lines_df = labels.ingest_label_sheets(
        spark, empty_dir, output_dir, sheet_folder=sheet_dir
    )
    statuses = sorted(lines_df.select("sheet_id", "line_no", "status").collect())
    assert statuses == [
        (1, 2, "ok"),
        (1, 3, "bad_grade"),
        (2, 2, "ok"),
        (3, 1, "bad_header"),
    ]
    assert spark.read.parquet(f"{output_dir}/labels/dataset=A").count() == 2
    assert sorted(
        row.raw_text for row in spark.read.parquet(f"{output_dir}/quarantine").collect()
    ) == ["", "y,9"]
    assert labels.merge_label_sheets(
        spark, empty_dir, sheet_folder=sheet_dir
    ).collect() == [("A", "x", 2, 2, "inserted")]


def test_sheet_parsing_matches_csv_reader(spark, awkward_dir):
    csv_texts = {
        row["sheet_id"]: row["csv_text"]
        for row in read_rows(awkward_dir, "label_sheets")
    }
    for row in collect_records(
        labels.ingest_label_sheets(spark, awkward_dir).filter("status <> 'bad_header'")
    ):
        lines = (
            csv_texts[row["sheet_id"]]
            .removeprefix(BYTE_ORDER_MARK)
            .replace("\r", " ")
            .split("\n")
        )
        header, fields = (
            [field.strip() for field in next(csv.reader([lines[i]]))]
            for i in (0, row["line_no"] - 1)
        )
        ids = [
            field
            for name, field in zip(header, fields)
            if name in ("id_code", "Image name")
        ]
        assert row["id_code"] == (ids[0] or None if ids else None)


def test_sheet_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    tables = generate_dirty_tables()
    sheets = tables.pop("label_sheets")
    for batch_no, batch in enumerate([sheets[12:], sheets[:12], sheets[6:18]]):
        data_dir = write_tables(
            tmp_path / f"delivery{batch_no}", **tables, label_sheets=batch
        )
        merged_df = labels.merge_label_sheets(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(merged_df, run_sql(get_job_sql("merge_label_sheets"), awkward_dir))
    last_part = max((tmp_path / "out/current_labels/parts").iterdir())
    assert not list(last_part.rglob("*.parquet"))


def test_keyed_table_upserts_deletes_and_ignores_duplicate_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    schema = "key string, value int"

    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), schema, ["key"])

    commits = [
        (0, {"a": 1, "b": 2}),
        (1, {"a": 3, "c": 4}),
        (1, {"a": 9}),
        (5, {"b": 0}),
        (6, {"c": 0, "b": 5}),
    ]
    for commit_id, rows in commits:
        open_table().upsert(
            spark.createDataFrame(rows.items(), schema),
            commit_id,
            delete_where=F.col("value") == 0,
        )
    snapshots = [
        dict(open_table().read(before=commit_id).collect())
        for commit_id in (0, 5, 6, None)
    ]
    assert snapshots == [
        {},
        {"a": 3, "b": 2, "c": 4},
        {"a": 3, "c": 4},
        {"a": 3, "b": 5},
    ]


def test_upsert_does_not_read_or_rewrite_unaffected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 1)
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"], buckets=4)
    table.upsert(spark.range(40).withColumn("value", F.lit(1)), 0)
    data_files = {
        path: path.read_bytes() for path in tmp_path.glob("parts/*/*/*.parquet")
    }
    unaffected_files = {
        path: content
        for path, content in data_files.items()
        if 7 not in pq.read_table(path)["id"].to_pylist()
    }
    # Deliberately corrupt the other buckets so that reading them would fail.
    for path in unaffected_files:
        path.write_bytes(b"damaged")
    table.upsert(spark.range(7, 8).withColumn("value", F.lit(2)), 1)
    assert table.read(matching=spark.range(7, 8)).collect() == [(7, 2)]
    assert (
        len(unaffected_files) == 3
        and len(list(tmp_path.glob("parts/00000001-*/bucket=*"))) == 1
    )
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert dict(table.read().collect()) == dict.fromkeys(range(40), 1) | {7: 2}


def test_small_commits_are_compacted_without_reading_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"], buckets=1)
    table.upsert(spark.range(50_000).withColumn("value", F.lit(1)), 0)
    large_part_files = {
        path: path.read_bytes() for path in tmp_path.glob("parts/*/*/*.parquet")
    }
    # Deliberately corrupt the large part so that reading it would fail.
    for path, content in large_part_files.items():
        path.write_bytes(bytes(len(content)))
    for commit_id in range(1, 7):
        table.upsert(
            spark.range(commit_id, commit_id + 1).withColumn("value", F.lit(2)),
            commit_id,
            F.col("id") == 1,
        )
    for path, content in large_part_files.items():
        path.write_bytes(content)
    assert dict(table.read().groupBy("value").count().collect()) == {1: 49_994, 2: 5}
    assert len(table.read().inputFiles()) <= len(large_part_files) + 2


def test_rerun_overwrites_training_set_and_preserves_unrelated_files(
    spark, awkward_dir, tmp_path
):
    output_dir = write_files(tmp_path / "out", {"notes.txt": "mine"})
    labels.prepare_training_set(spark, awkward_dir, output_dir)
    rows = [(1, "x", 3), (2, "x", 9), (3, "y", 1)]
    small_data_dir = write_tables(
        tmp_path / "in", labels_a=rows, file_listing=[("a/images/x.png", 1, START_TIME)]
    )
    labels.prepare_training_set(spark, small_data_dir, output_dir)
    assert [path.name for path in (tmp_path / "out/training_set").glob("split=*")] == [
        "split=val"
    ]
    reasons = (
        spark.read.parquet(f"{output_dir}/quarantine")
        .select("row_no", "reason")
        .collect()
    )
    assert dict(reasons) == {2: "bad_grade", 3: "missing_file"}
    assert spark.read.parquet(f"{output_dir}/split_sizes").collect() == [
        ("val", 3, 1, 1)
    ]
    assert (tmp_path / "out/notes.txt").read_text() == "mine"


@pytest.mark.parametrize(
    ("job", "path"),
    [
        (labels.label_audit, "audit/findings.txt"),
        (graders.train_softmax_grader, "best_model.json"),
    ],
)
def test_jobs_do_not_overwrite_unmanaged_files(spark, empty_dir, tmp_path, job, path):
    with pytest.raises(FileExistsError):
        job(spark, empty_dir, write_files(tmp_path, {path: "mine"}))
    assert (tmp_path / path).read_text() == "mine"


def test_evaluation_writes_reports(spark, awkward_dir, tmp_path):
    comparison_df = evaluation.evaluate_cross_domain(spark, awkward_dir, str(tmp_path))
    (csv_text,) = (
        path.read_text() for path in (tmp_path / "comparison_csv").glob("*.csv")
    )
    header, *lines = csv.reader(csv_text.splitlines())
    assert (header, len(lines)) == (comparison_df.columns, comparison_df.count())
    assert sorted(
        path.name for path in (tmp_path / "predictions").glob("dataset=*")
    ) == ["dataset=A", "dataset=B"]
    row_counts = {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in ("metrics", "kappa_retention")
    }
    assert row_counts == {"metrics": 3 * 2, "kappa_retention": 3}
    assert (
        spark.read.parquet(str(tmp_path / "confusion_matrices")).count() == 3 * 2 * 25
    )
    unscored_rows = collect_records(
        spark.read.parquet(str(tmp_path / "unscored_labels"))
    )
    assert {row["reason"] for row in unscored_rows} == {
        "bad_grade",
        "missing_file",
        "no_vector",
    }


def test_scoring_reports_rejected_heads_and_vectors(spark, awkward_dir, tmp_path):
    scored_df = scoring.score_features(spark, awkward_dir, str(tmp_path))
    rejection_reasons = dict(
        spark.read.parquet(str(tmp_path / "rejected_heads")).collect()
    )
    shape_errors = dict.fromkeys([6, 7, 9, 10, 11], "wrong_shape")
    assert rejection_reasons == {
        8: "no_head",
        12: "not_finite",
        13: "not_finite",
        **shape_errors,
    }
    n_rejected = spark.read.parquet(str(tmp_path / "rejected_vectors")).count()
    assert n_rejected + scored_df.filter("model_id = 1").count() == len(
        read_rows(awkward_dir, "image_features")
    )


def test_every_output_is_decoded_or_quarantined(spark, awkward_dir, tmp_path):
    jobs = (scoring.decode_ordinal_outputs, scoring.decode_class_outputs)
    decoded_dfs = [
        job(spark, awkward_dir, str(tmp_path / job.__name__)) for job in jobs
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "decode_class_outputs/quarantine")
    )
    ids = [
        row.output_id
        for df in (*decoded_dfs, quarantine_df)
        for row in df.select("output_id").distinct().collect()
    ]
    assert sorted(ids) == sorted(
        {row["output_id"] for row in read_rows(awkward_dir, "model_outputs")}
    )


def test_classification_report_lists_unmatched_outputs_and_labels(spark, tmp_path):
    output_rows = [
        (output_id, 1, "B", id_code, "pad", None, [1.0] * 4, START_TIME)
        for output_id, id_code in enumerate(["both", "only_scored"])
    ]
    label_rows = [(1, "test", "both ", 4), (2, "test", "only_labelled", 1)]
    data_dir = write_tables(
        tmp_path / "in", model_outputs=output_rows, labels_b=label_rows
    )
    metrics.external_classification_report(spark, data_dir, str(tmp_path))
    for table, id_code in (
        ("unlabelled_outputs", "only_scored"),
        ("unscored_labels", "only_labelled"),
    ):
        assert [
            row.id_code for row in spark.read.parquet(str(tmp_path / table)).collect()
        ] == [id_code]
