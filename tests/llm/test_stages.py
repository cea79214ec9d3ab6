"""Tests that an interrupted pipeline resumes after its last completed stage."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gradeflow.llm.stages import run_stages
from tests.llm.corpus import documents


def drop_first(spark, docs, data_dir):
    return docs.filter("doc_id > 1")


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def fail_while_writing(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("stopped").cast("string"))


def test_resume_skips_completed_stages_and_rejects_mismatched_runs(spark, tmp_path):
    data_dir, other_dir, work_dir = (
        str(tmp_path / name) for name in ("data", "other", "work")
    )
    for input_dir in (data_dir, other_dir):
        documents(spark, {1: "one", 2: "two"}).write.parquet(
            f"{input_dir}/documents.parquet"
        )
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark,
            [("filter", drop_first), ("rewrite", fail_while_writing)],
            data_dir,
            work_dir,
        )
    resumed = run_stages(
        spark, [("filter", fail_while_writing), ("rewrite", shout)], data_dir, work_dir
    )
    assert resumed.collect() == [(2, "TWO")]
    for stage_name, input_dir in (("filter", other_dir), ("renamed", data_dir)):
        with pytest.raises(ValueError, match="holds the result of"):
            run_stages(spark, [(stage_name, drop_first)], input_dir, work_dir)
