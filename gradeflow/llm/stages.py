"""Sequential pipeline runner that checkpoints each stage so that an interrupted run can resume."""

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradeflow.llm.tables import read_corpus_table
from gradeflow.storage import Journal, join_path

# A (name, transform) pair. The transform takes the session, the current documents and the input directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Apply the stages to the `documents` table in `data_dir`, checkpointing each result as Parquet in `work_dir`.

    A stage is complete once its record is committed to the `finished` journal, and a rerun with the same
    `work_dir` resumes after the last completed stage. Every attempt writes to a new directory, so partial output
    is never read. Raises ValueError if `work_dir` was created with a different input directory or different
    stage names. Changes to the input data or to a stage's code are not detected.
    """
    journal = Journal(spark, join_path(work_dir, "finished"))
    completed = journal.numbers()
    docs = read_corpus_table(spark, data_dir, "documents")
    for index, (name, transform) in enumerate(stages):
        task = {"stage": name, "input": join_path(data_dir)}
        if index not in completed:
            start_time = time.monotonic()
            table_name = f"{name}-{uuid.uuid4().hex}"
            result = transform(spark, docs, data_dir)
            result.write.parquet(join_path(work_dir, table_name))
            metadata = {
                "table": table_name,
                "schema": result.schema.jsonValue(),
                "seconds": time.monotonic() - start_time,
            }
            journal.append(index, {"task": task, **metadata})
        record = journal.read(index)
        if record["task"] != task:
            raise ValueError(
                f"{work_dir} holds the result of {record['task']}, not of {task}"
            )
        docs = spark.read.schema(StructType.fromJson(record["schema"])).parquet(
            join_path(work_dir, record["table"])
        )
    return docs
