"""Job that ingests a directory of label files and images into input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_A, DATASET_B
from gradeflow.operators.labels import A_FOLDER, B_FOLDER, B_SPLITS, IMAGE_FOLDERS
from gradeflow.sources.folders import list_folder, read_label_csv, read_photo_folder
from gradeflow.sources.output import OutputFolder
from gradeflow.storage import join_path

A_LABEL_FILE = "a/train.csv"


def import_store(
    spark: SparkSession, store_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tables `labels_a`, `labels_b`, `file_listing` and `photos` from raw files, and return the listing.

    Expects `store_folder` to contain `a/train.csv` with `a/images/`, and `b/train.csv` and `b/test.csv` with
    `b/train/` and `b/test/`. `output_dir` can then be used as the input directory for the other jobs.
    """

    def read_split_labels(split_index: int, split: str) -> DataFrame:
        return read_label_csv(
            spark, join_path(store_folder, B_FOLDER, f"{split}.csv")
        ).select(
            (F.col("row_no") * len(B_SPLITS) + split_index).alias("row_no"),
            F.lit(split).alias("split"),
            F.col("id_code").alias("image_name"),
            F.col("diagnosis").alias("retinopathy_grade"),
        )

    def read_photos(folder: str) -> DataFrame:
        dataset = DATASET_A if folder == A_FOLDER else DATASET_B
        photos = read_photo_folder(spark, join_path(store_folder, folder), dataset)
        return photos.withColumn(
            "file_path", F.concat(F.lit(f"{folder}/"), "file_path")
        )

    tables = {
        "labels_a.parquet": read_label_csv(
            spark, join_path(store_folder, A_LABEL_FILE)
        ),
        "labels_b.parquet": reduce(
            DataFrame.unionByName,
            [read_split_labels(*split) for split in enumerate(B_SPLITS)],
        ),
        "photos.parquet": reduce(
            DataFrame.unionByName, map(read_photos, IMAGE_FOLDERS)
        ),
    }
    output = OutputFolder(spark, output_dir, "import_store")
    return output.save(
        "file_listing.parquet", list_folder(spark, store_folder), **tables
    )
