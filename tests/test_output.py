"""Tests that overwriting an output table causes no data loss."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradeflow.sources.output import OutputFolder


def read_ids(path) -> list[int]:
    return sorted(pq.read_table(path)["id"].to_pylist())


def test_overwrite_replaces_all_partitions_and_archives_previous_version(
    spark, tmp_path
):
    df = spark.range(4).withColumn("part", F.col("id") % 2)
    cached_df = (
        OutputFolder(spark, str(tmp_path), "job")
        .save("nested/rows", df, "part")
        .cache()
    )
    assert cached_df.count() == 4
    rerun_df = OutputFolder(spark, str(tmp_path), "job").save(
        "nested/rows", df.filter("id = 2"), "part"
    )
    (archived_dir,) = (tmp_path / "_versions/nested/rows").iterdir()
    assert rerun_df.collect() == [(2, 0)]
    assert (read_ids(tmp_path / "nested/rows"), read_ids(archived_dir)) == (
        [2],
        [0, 1, 2, 3],
    )


def test_failed_overwrite_preserves_table_and_next_write_succeeds(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path), "job")
    output.save("rows", spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        output.save(
            "rows",
            spark.range(1).select(
                F.raise_error(F.lit("broken row")).cast("long").alias("id")
            ),
        )
    assert read_ids(tmp_path / "rows") == [0, 1, 2]
    assert output.save("rows", spark.range(7, 8)).collect() == [(7,)]


def test_save_can_overwrite_its_source_table(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path), "job")
    source_df = output.save("rows", spark.range(3))
    output.save("rows", source_df.withColumn("id", F.col("id") + 10))
    assert read_ids(tmp_path / "rows") == [10, 11, 12]


def test_csv_overwrite_archives_previous_version(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path), "job")
    for n_rows in (1, 2):
        output.save_csv("report", spark.range(n_rows, numPartitions=1), ["id"])
    assert [part.read_text() for part in tmp_path.glob("report/*.csv")] == [
        "id\n0\n1\n"
    ]
    assert [part.read_text() for part in tmp_path.glob("_versions/report/*/*.csv")] == [
        "id\n0\n"
    ]
