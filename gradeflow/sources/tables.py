"""Input table schemas and readers. Each table is a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradeflow.storage import HadoopFileClient, join_path

SCHEMAS = {
    "labels_a": "row_no bigint, id_code string, diagnosis int",
    "labels_b": "row_no bigint, split string, image_name string, retinopathy_grade int",
    "label_sheets": "sheet_id bigint, dataset string, graded_at timestamp, csv_text string",
    "file_listing": "file_path string, size_bytes bigint, modified_at timestamp",
    "photos": (
        "file_path string, dataset string, id_code string, camera string, taken_at timestamp, "
        "height int, width int, channels int, pixels binary"
    ),
    "uploads": "upload_id bigint, file_name string, camera string, sent_at timestamp, file_bytes binary",
    "image_features": (
        "feature_id bigint, dataset string, id_code string, true_grade int, features array<float>, "
        "extracted_at timestamp"
    ),
    "saved_models": (
        "model_id bigint, model_name string, backbone string, prep string, mixup boolean, "
        "head_weights array<array<float>>, head_bias array<float>, saved_at timestamp"
    ),
    "model_outputs": (
        "output_id bigint, model_id bigint, dataset string, id_code string, prep string, true_grade int, "
        "logits array<float>, scored_at timestamp"
    ),
    "layer_captures": (
        "capture_id bigint, model_id bigint, dataset string, id_code string, n_maps int, side int, "
        "activations array<float>, gradients array<float>"
    ),
    "epoch_log": (
        "entry_id bigint, run_id bigint, model_id bigint, epoch int, planned_epochs int, train_loss double, "
        "val_loss double, val_acc double, logged_at timestamp"
    ),
    "step_log": (
        "entry_id bigint, run_id bigint, epoch int, phase string, step int, n_images int, loss double, "
        "n_correct int, logged_at timestamp"
    ),
}


class MissingColumnError(ValueError):
    """Raised when an input table is missing a column declared in its schema."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Raises `MissingColumnError` for missing columns, which Spark would otherwise fill with nulls.
    """
    path = get_table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    input_files = df._jdf.inputFiles()
    # Checking one Parquet footer is usually enough. Schema inference lists the files again and starts a Spark job.
    if not (
        len(input_files)
        and HadoopFileClient(spark)
        .parquet_columns(input_files[0])
        .issuperset(df.columns)
    ):
        actual_columns = spark.read.parquet(path).columns
        if missing_columns := [
            column for column in df.columns if column not in actual_columns
        ]:
            raise MissingColumnError(
                f"{path} lacks the column(s) {', '.join(missing_columns)}"
            )
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = get_table_path(data_dir, name)
    # A streaming file source requires a directory or a glob, so a single-file table is read through a glob.
    return reader.parquet(
        join_path(data_dir, f"{{{name}}}.parquet")
        if HadoopFileClient(spark).is_file(path)
        else path
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select, order and cast columns to match an input table's schema, so that jobs can read the result."""
    return df.select(
        *[
            df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        ]
    )
