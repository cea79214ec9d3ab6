"""Streaming job that grades uploaded image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import SEED
from gradeflow.functions.numeric import all_finite
from gradeflow.operators.extraction import FeatureExtractor
from gradeflow.operators.heads import Head, apply_heads
from gradeflow.operators.tensors import PAD
from gradeflow.operators.uploads import stage_files, write_decoded
from gradeflow.plans.inputs import read_validated_labels_a
from gradeflow.plans.photo_examples import (
    PHOTO_EPOCHS,
    train_ordinal_head,
    extract_labelled_vectors,
)
from gradeflow.sources.folders import stream_upload_folder
from gradeflow.sources.keyed_table import KeyedTable
from gradeflow.sources.models import load_photo_model
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table, stream_table
from gradeflow.storage import HadoopFileClient, join_path
from gradeflow.streaming.runner import (
    StreamOptions,
    append_batch,
    computed_once,
    run_stream,
)

UPLOAD_GRADES_SCHEMA = "upload_id bigint, camera string, status string, width int, height int, logits array<double>, prediction int"


def _get_or_train_model(
    data_dir: str, backbone_path: str | None, output: OutputFolder
) -> str:
    """Return the model directory, training the model as in `evaluate_from_photos` unless a previous run already did."""
    spark = output.spark
    fs = HadoopFileClient(output.spark)
    model_output = OutputFolder(spark, output.claim("model"), output.job)
    if not fs.exists(model_output.path("learned.json")):
        extractor = (
            FeatureExtractor(backbone_path, PAD)
            if backbone_path
            else FeatureExtractor()
        )
        labels = read_validated_labels_a(spark, data_dir)
        photos = read_table(spark, data_dir, "photos")
        vectors = extract_labelled_vectors(labels, photos, extractor, SEED)
        train_ordinal_head(vectors, extractor, model_output, PHOTO_EPOCHS, SEED)
        fs.publish_json(model_output.path("learned.json"), vars(extractor))
    return model_output.root


def _grade_uploads(
    uploads: DataFrame, extractor: FeatureExtractor, head: Head, folder: str
) -> DataFrame:
    """Grade deduplicated uploads, returning the `UPLOAD_GRADES_SCHEMA` columns plus `file_name` and `reason`.

    Files are staged in `folder`. Each image is decoded and scored in the same task, so pixel data is never
    persisted or shuffled.
    """

    def score_images(images: DataFrame) -> DataFrame:
        vectors = extractor.features(
            images.withColumn("sides", F.struct("width", "height")),
            ["upload_id", "sides"],
        )
        scored = apply_heads(
            vectors.filter(all_finite(F.col("features"))),
            [head],
            ["upload_id", "sides"],
        )
        return scored.select("upload_id", "sides.*", "logits", "prediction")

    staged = stage_files(uploads, folder, ["camera", "file_name"])
    logits_path = join_path(folder, "logits")
    write_decoded(staged, score_images, logits_path)
    is_graded = F.col("logits").isNotNull()
    return staged.join(
        staged.sparkSession.read.parquet(logits_path), "upload_id", "left"
    ).withColumns(
        {
            "status": F.when(is_graded, "graded").otherwise("unreadable"),
            "reason": F.when(
                ~is_graded,
                F.coalesce("reason", F.lit("the pixels cannot be decoded in full")),
            ),
        }
    )


def stream_grade_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
    upload_folder: str | None = None,
    models_dir: str | None = None,
    backbone_path: str | None = None,
) -> DataFrame:
    """Grade a stream of PNG and JPEG uploads and upsert one row per upload into the keyed table `grades`.

    Files are read from `upload_folder` if given, otherwise from the `uploads` table. The latest model in `models_dir`
    is used, with its recorded backbone or the one at `backbone_path`. Without `models_dir`, the first run trains the
    `evaluate_from_photos` model and saves it to `model`. In both cases the saved model is loaded, and images get the
    same preprocessing as in training. Uploads are deduplicated in Spark's state store without a watermark, so
    duplicates are dropped however late they arrive. Unreadable files are also recorded in `quarantine`.
    """
    output = OutputFolder(spark, output_dir, "stream_grade_uploads")
    fs = HadoopFileClient(spark)
    models_dir = models_dir or _get_or_train_model(data_dir, backbone_path, output)
    extractor, head = load_photo_model(spark, models_dir, backbone_path)
    table = KeyedTable(
        spark,
        output.path("grades"),
        UPLOAD_GRADES_SCHEMA,
        ["upload_id"],
        buckets=options.buckets,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with fs.temporary_folder() as folder, computed_once(
            _grade_uploads(batch, extractor, head, folder)
        ) as graded:
            unreadable = graded.dropna(subset="reason").select(
                "upload_id", "file_name", "camera", "reason"
            )
            append_batch(unreadable, output.claim("quarantine"), batch_id)
            table.upsert(graded, batch_id)

    if upload_folder:
        uploads = stream_upload_folder(spark, upload_folder, options.files_per_batch)
    else:
        uploads = stream_table(spark, data_dir, "uploads", options.files_per_batch)
    run_stream(uploads.dropDuplicates(["upload_id"]), process_batch, output, options)
    return table.read()
