"""Streaming jobs for model outputs and feature vectors."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import FEATURE_WIDTH, IMAGE_KEY
from gradeflow.functions.logits import prediction
from gradeflow.functions.times import to_utc_date
from gradeflow.operators import confusion, heads, outputs
from gradeflow.operators.confusion import CELL_KEY
from gradeflow.operators.outputs import SLICE_KEY
from gradeflow.operators.ranking import latest_per_key
from gradeflow.sources.keyed_table import KeyedTable
from gradeflow.sources.models import read_ordinal_models
from gradeflow.sources.output import OutputFolder, create_small_dataframe
from gradeflow.sources.tables import stream_table
from gradeflow.streaming.runner import (
    StreamOptions,
    upsert_counts,
    append_batch,
    computed_once,
    deduplicate_batch,
    run_stream,
)
from gradeflow.streaming.scorings import compute_confusion_deltas

COUNTS_SCHEMA = (
    "model_id bigint, dataset string, true_grade int, prediction int, n_images bigint"
)
DAILY_QUALITY_SCHEMA = (
    "model_id bigint, dataset string, scored_on date, n bigint, accuracy double, within_one double, qwk double, "
    "cells array<struct<true_grade: int, prediction: int, n: bigint>>"
)
GRADES_SCHEMA = (
    "dataset string, id_code string, feature_id bigint, model_id bigint, prediction int"
)


def stream_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain confusion matrix counts per model and dataset, using the latest prediction for each image.

    Spark's state store tracks each image's current cells, so a micro-batch updates the keyed table `counts`
    using only the state of its own images. Invalid outputs are written to `quarantine`.
    """
    output = OutputFolder(spark, output_dir, "stream_confusion_counts")
    counts = KeyedTable(
        spark, output.path("counts"), COUNTS_SCHEMA, [*SLICE_KEY, *CELL_KEY], buckets=1
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as events:
            append_batch(
                events.dropna(subset="refused").select("refused.*"),
                output.claim("quarantine"),
                batch_id,
            )
            deltas = confusion.count_cells(
                events.dropna(subset="change"), SLICE_KEY, "change"
            )
            upsert_counts(
                counts,
                deltas.withColumnRenamed("n", "n_images"),
                batch_id,
                F.col("n_images") == 0,
            )

    stream = stream_table(spark, data_dir, "model_outputs", options.files_per_batch)
    invalid_df = outputs.filter_invalid_outputs(stream, need_grade=True).select(
        F.struct("*").alias("refused")
    )
    run_stream(
        compute_confusion_deltas(stream).unionByName(
            invalid_df, allowMissingColumns=True
        ),
        process_batch,
        output,
        options,
    )
    return counts.read()


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each model's accuracy and kappa per dataset and UTC date in the keyed table `daily_quality`.

    The table also stores each day's confusion matrix in `cells`, so that late data can be merged in.
    """
    output = OutputFolder(spark, output_dir, "stream_daily_quality")
    table = KeyedTable(
        spark,
        output.path("daily_quality"),
        DAILY_QUALITY_SCHEMA,
        [*SLICE_KEY, "scored_on"],
        buckets=1,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_batch(
            batch, "output_id", "scored_on", output, batch_id
        )
        new_cells = confusion.count_cells(deduped_df, table.key)
        existing_cells = table.read(
            before=batch_id, matching=new_cells.select(*table.key)
        ).select(*table.key, F.inline("cells"))
        cells_by_day = confusion.count_cells(
            existing_cells.unionByName(new_cells), table.key, "n"
        ).groupBy(*table.key)
        daily_metrics = cells_by_day.agg(
            F.sum("n").alias("n"),
            confusion.accuracy().alias("accuracy"),
            confusion.share_within_distance(1).alias("within_one"),
            confusion.kappa().alias("qwk"),
            F.collect_list(F.struct(*CELL_KEY, "n")).alias("cells"),
        )
        table.upsert(daily_metrics, batch_id)

    predictions = outputs.graded(
        stream_table(spark, data_dir, "model_outputs", options.files_per_batch)
    ).select(
        "output_id",
        *SLICE_KEY,
        to_utc_date(F.col("scored_at")).alias("scored_on"),
        "true_grade",
        prediction(F.col("logits")).alias("prediction"),
    )
    run_stream(predictions, process_batch, output, options)
    return table.read().drop("cells")


def stream_grade_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
    feature_width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Grade incoming feature vectors with the latest saved ordinal head, keeping one grade per image.

    Each head has its own output directory, and `current.json` points to the active one, so a run that finds
    a newer head regrades all images. The keyed table `grades` resolves each image to its highest `feature_id`,
    so a micro-batch is written without reading the table and an older vector never replaces a newer one.
    Invalid vectors are written to `quarantine`. If there is no head, the vectors stay unread until a later run.
    """
    models = read_ordinal_models(spark, data_dir, feature_width)
    head_page = next(
        heads.iter_head_pages(
            models.orderBy(F.desc("saved_at"), F.desc("model_id")).limit(1)
        ),
        None,
    )
    if head_page is None:
        return create_small_dataframe(spark, [], GRADES_SCHEMA)
    root = OutputFolder(spark, output_dir, "stream_grade_images")
    model_dir = f"model_{head_page[0].model_id}_{hashlib.sha256(head_page[0].coefficients.tobytes()).hexdigest()[:12]}"
    root.save_json("current.json", {"folder": model_dir})
    output = OutputFolder(spark, root.path(model_dir), root.job)
    table = KeyedTable(
        spark,
        output.path("grades"),
        GRADES_SCHEMA,
        IMAGE_KEY,
        ["feature_id"],
        buckets=options.buckets,
    )

    def process_batch(features: DataFrame, batch_id: int) -> None:
        append_batch(
            heads.rejected_vectors(features, feature_width),
            output.claim("quarantine"),
            batch_id,
        )
        grades = heads.apply_heads(
            heads.filter_valid_vectors(features, feature_width),
            head_page,
            ["feature_id", *IMAGE_KEY],
        )
        table.upsert(
            latest_per_key(grades.drop("logits"), IMAGE_KEY, "feature_id"), batch_id
        )

    run_stream(
        stream_table(spark, data_dir, "image_features", options.files_per_batch),
        process_batch,
        output,
        options,
    )
    return table.read()
