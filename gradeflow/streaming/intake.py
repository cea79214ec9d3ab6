"""Streaming jobs for uploaded files and incoming photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_A
from gradeflow.functions.images import detect_file_format, photo_validation_error
from gradeflow.functions.numeric import percent_change, population_std
from gradeflow.functions.times import to_utc_date
from gradeflow.operators.confusion import in_dataset
from gradeflow.operators.photos import PHOTO_KEY, measure
from gradeflow.operators.uploads import count_intake
from gradeflow.sources.keyed_table import KeyedTable
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table, stream_table
from gradeflow.storage import materialize
from gradeflow.streaming.runner import (
    StreamOptions,
    upsert_counts,
    append_batch,
    computed_once,
    filter_unseen_rows,
    run_stream,
)

INTAKE_SCHEMA = "camera string, sent_on date, n_png bigint, n_jpeg bigint, n_rejected bigint, n_misnamed bigint, total_bytes bigint"
DAILY_CONTRAST_SCHEMA = (
    "dataset string, taken_on date, n bigint, mean_contrast double, std_contrast double, gap_pct double, "
    "baseline double"
)


def stream_upload_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Ingest uploaded image files, classify them by detected format, and count them per camera and UTC date.

    Each file is stored once, partitioned by date: complete PNG and JPEG files in `files`, the rest in
    `quarantine`. New uploads are deduplicated against those tables, so the stream is stateless. The
    counts are stored in the keyed table `counts`.
    """
    output = OutputFolder(spark, output_dir, "stream_upload_intake")
    counts = KeyedTable(
        spark,
        output.path("counts"),
        INTAKE_SCHEMA,
        ["camera", "sent_on"],
        buckets=options.buckets,
    )
    sinks = {
        output.claim("files"): F.col("format").isNotNull(),
        output.claim("quarantine"): F.col("format").isNull(),
    }

    def process_batch(uploads: DataFrame, batch_id: int) -> None:
        dated_df = uploads.withColumn("sent_on", to_utc_date(F.col("sent_at")))
        deduped_df = filter_unseen_rows(
            dated_df, list(sinks), "upload_id", "sent_on", batch_id
        )
        with computed_once(
            deduped_df.withColumn("format", detect_file_format(F.col("file_bytes")))
        ) as classified_df:
            for path, condition in sinks.items():
                append_batch(
                    classified_df.filter(condition), path, batch_id, ["sent_on"]
                )
            upsert_counts(counts, count_intake(classified_df), batch_id)

    run_stream(
        stream_table(spark, data_dir, "uploads", options.files_per_batch),
        process_batch,
        output,
        options,
    )
    return counts.read()


def _merge_daily_stats(
    new_stats: DataFrame, existing_stats: DataFrame, key: list[str]
) -> DataFrame:
    """Pool the new count, mean and standard deviation of each key with the existing ones (Chan et al., 1979)."""
    stat_columns = [column for column in new_stats.columns if column not in key]
    n, mean, std = map(F.col, stat_columns)
    old_n, old_mean, old_std = (
        F.coalesce(f"old.{column}", F.lit(0)) for column in stat_columns
    )
    weight = n / (n + old_n)
    old_weight = old_n / (n + old_n)
    variance = (
        weight * std**2
        + old_weight * old_std**2
        + weight * old_weight * (mean - old_mean) ** 2
    )
    pooled_stats = (n + old_n, mean + old_weight * (old_mean - mean), F.sqrt(variance))
    joined_df = new_stats.join(
        existing_stats.select(*key, F.struct(*stat_columns).alias("old")), key, "left"
    )
    return joined_df.withColumns(dict(zip(stat_columns, pooled_stats)))


def stream_contrast_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Monitor photo contrast drift per dataset and UTC date, relative to the mean of dataset A's stored photos.

    The keyed table `daily_contrast` stores each day's statistics, the `baseline` and the percent change from it.
    The baseline is computed at job start, and existing rows are updated to use it. Unreadable and undated
    photos are written to `quarantine`.
    """
    output = OutputFolder(spark, output_dir, "stream_contrast_drift")
    table = KeyedTable(
        spark,
        output.path("daily_contrast"),
        DAILY_CONTRAST_SCHEMA,
        ["dataset", "taken_on"],
        buckets=1,
    )
    training_photos = read_table(spark, data_dir, "photos").filter(
        in_dataset(DATASET_A)
    )
    (mean_contrast,) = measure(training_photos, []).agg(F.avg("contrast")).first()
    baseline = F.lit(mean_contrast).cast("double")
    drift_columns = {
        "gap_pct": percent_change(F.col("mean_contrast"), baseline),
        "baseline": baseline,
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        photos = materialize(batch)
        append_batch(
            photos.filter(F.col("reason").isNotNull()),
            output.claim("quarantine"),
            batch_id,
        )
        new_stats = (
            photos.filter(F.col("reason").isNull())
            .groupBy(*table.key)
            .agg(
                F.count("*").alias("n"),
                F.avg("contrast").alias("mean_contrast"),
                population_std(F.col("contrast")).alias("std_contrast"),
            )
        )
        existing_stats = table.read(before=batch_id)
        stale_stats = existing_stats.filter(
            ~F.col("baseline").eqNullSafe(baseline)
        ).join(new_stats, table.key, "left_anti")
        updates = _merge_daily_stats(new_stats, existing_stats, table.key).unionByName(
            stale_stats, allowMissingColumns=True
        )
        table.upsert(updates.withColumns(drift_columns), batch_id)

    reason = F.coalesce(
        photo_validation_error(), F.when(F.col("taken_at").isNull(), "undated")
    )
    stream = stream_table(spark, data_dir, "photos", options.files_per_batch)
    keep_cols = [*PHOTO_KEY, "taken_on", "reason"]
    photo_stats = measure(
        stream.withColumns(
            {"taken_on": to_utc_date(F.col("taken_at")), "reason": reason}
        ),
        keep_cols,
    )
    run_stream(
        photo_stats.select(*keep_cols, "contrast"), process_batch, output, options
    )
    return table.read().withColumns(drift_columns).drop("baseline")
