"""Streaming jobs for training logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.numeric import finite_or_null
from gradeflow.functions.times import to_utc_date
from gradeflow.operators.runs import lowest, merge_sessions, build_partial_sessions
from gradeflow.sources.keyed_table import KeyedTable
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import stream_table
from gradeflow.storage import materialize
from gradeflow.streaming.runner import StreamOptions, deduplicate_batch, run_stream

BEST_CHECKPOINTS_SCHEMA = (
    "run_id bigint, n_entries bigint, last_epoch int, best_val_loss double, best_entry_id bigint, best_epoch int, "
    "last_entry_id bigint"
)
SESSIONS_SCHEMA = (
    "run_id bigint, started_at timestamp, ended_at timestamp, n_steps bigint, n_images bigint, first_epoch int, "
    "last_epoch int, n_bad_losses bigint"
)


def _deduplicate_log_entries(
    log_df: DataFrame, output: OutputFolder, batch_id: int
) -> DataFrame:
    dated_df = log_df.withColumn("logged_on", to_utc_date(F.col("logged_at")))
    return deduplicate_batch(dated_df, "entry_id", "logged_on", output, batch_id)


def stream_best_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream the epoch log and track each run's best model checkpoint in the keyed table `best_checkpoints`.

    An entry remains a candidate even if its epoch is logged again later, because its model was already saved.
    """
    output = OutputFolder(spark, output_dir, "stream_best_checkpoint")
    path = output.path("best_checkpoints")
    table = KeyedTable(
        spark, path, BEST_CHECKPOINTS_SCHEMA, ["run_id"], buckets=options.buckets
    )

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        run_updates = _deduplicate_log_entries(entries, output, batch_id).select(
            "run_id",
            F.lit(1).alias("n_entries"),
            finite_or_null(F.col("val_loss")).alias("best_val_loss"),
            *[
                F.col(name).alias(f"{prefix}_{name}")
                for prefix in ("best", "last")
                for name in ("entry_id", "epoch")
            ],
        )
        existing_runs = table.read(
            before=batch_id, matching=run_updates.select("run_id").distinct()
        )
        best_entry = lowest(F.col("best_val_loss"), "best_entry_id", "best_epoch")
        grouped_runs = existing_runs.unionByName(run_updates).groupBy("run_id")
        merged_runs = grouped_runs.agg(
            F.sum("n_entries").alias("n_entries"),
            F.max("last_entry_id").alias("last_entry_id"),
            F.max_by("last_epoch", "last_entry_id").alias("last_epoch"),
            best_entry["value"].alias("best_val_loss"),
            best_entry["best_entry_id"].alias("best_entry_id"),
            best_entry["best_epoch"].alias("best_epoch"),
        )
        table.upsert(merged_runs, batch_id)

    log_df = stream_table(spark, data_dir, "epoch_log", options.files_per_batch)
    run_stream(
        log_df.select("entry_id", "run_id", "epoch", "val_loss", "logged_at"),
        process_batch,
        output,
        options,
    )
    return table.read().drop("last_entry_id")


def stream_training_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sessionize each run's step log by inactivity gaps and maintain the result in the keyed table `sessions`.

    Spark's session windows are finalized once the watermark passes. This job instead merges each micro-batch
    with the stored sessions of its runs, so a row can merge two sessions no matter how late it arrives.
    """
    output = OutputFolder(spark, output_dir, "stream_training_sessions")
    path = output.path("sessions")
    key = ["run_id", "started_at"]
    table = KeyedTable(
        spark, path, SESSIONS_SCHEMA, key, divide_by=["run_id"], buckets=options.buckets
    )

    def process_batch(steps: DataFrame, batch_id: int) -> None:
        partial_sessions = materialize(
            build_partial_sessions(_deduplicate_log_entries(steps, output, batch_id))
        )
        existing_sessions = table.read(
            before=batch_id, matching=partial_sessions.select("run_id").distinct()
        )
        merged_sessions = merge_sessions(
            existing_sessions.unionByName(partial_sessions)
        )
        keys_to_delete = existing_sessions.select(*table.key).join(
            merged_sessions, table.key, "left_anti"
        )
        changes = merged_sessions.unionByName(keys_to_delete, allowMissingColumns=True)
        table.upsert(changes, batch_id, delete_where=F.col("n_steps").isNull())

    log_df = stream_table(spark, data_dir, "step_log", options.files_per_batch).drop(
        "phase", "step", "n_correct"
    )
    run_stream(log_df, process_batch, output, options)
    return table.read()
