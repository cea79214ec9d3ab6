"""Jobs that build clean label sets from label files and incoming CSV label sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import HOLDOUT_PERCENT, IMAGE_KEY, SEED
from gradeflow.functions.grades import encode_thresholds, grade_name
from gradeflow.operators import sheets
from gradeflow.operators.balance import split_sizes
from gradeflow.operators.labels import (
    B_SPLITS,
    audit,
    has_id,
    flag_file_found,
    union_sort_order,
)
from gradeflow.operators.outputs import reconcile_with_labels
from gradeflow.operators.ranking import number_rows
from gradeflow.operators.sampling import TRAIN, stratified_split
from gradeflow.plans.inputs import (
    accepted,
    read_labels,
    read_labels_a,
    read_labels_b,
    reject_where,
    validate_labels,
    get_rejected_labels,
)
from gradeflow.sources.folders import read_sheet_folder
from gradeflow.sources.keyed_table import KeyedTable
from gradeflow.sources.output import OutputFolder
from gradeflow.sources.tables import read_table
from gradeflow.storage import materialize


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    held_out_percent: int = HOLDOUT_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Encode, split and weight the dataset A labels that have a valid grade and an image file.

    Each training row's sample weight is 1 / the number of training rows with its grade. Writes
    `training_set` (partitioned by split), `split_sizes` and `quarantine`.
    """
    output = OutputFolder(spark, output_dir, "prepare_training_set")
    validated = materialize(
        validate_labels(
            read_labels_a(spark, data_dir), read_table(spark, data_dir, "file_listing")
        )
    )
    training_set = stratified_split(
        accepted(validated), percent=held_out_percent, seed=seed
    ).select(
        "row_no",
        "id_code",
        "diagnosis",
        "file_path",
        encode_thresholds(F.col("diagnosis")).alias("thresholds"),
        "split",
        F.when(F.col("split") == TRAIN, 1 / F.col("split_size")).alias("sample_weight"),
    )
    return output.save(
        "training_set",
        training_set,
        "split",
        split_sizes=split_sizes(training_set),
        quarantine=get_rejected_labels(validated),
    )


def build_external_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and union dataset B's two label files, conform them to dataset A's schema and add image paths.

    `set_index` is a consecutive row index over the training file followed by the test file. Writes
    `external_set`, `split_sizes` and `quarantine`.
    """
    output = OutputFolder(spark, output_dir, "build_external_set")
    file_listing = read_table(spark, data_dir, "file_listing")
    validated = validate_labels(
        reject_where(read_labels_b(spark, data_dir), ~has_id(), "no_id")
    )
    validated = reject_where(
        validated, ~F.col("split").isin(*B_SPLITS), "unknown_split"
    )
    external_set = flag_file_found(
        number_rows(accepted(validated), [], union_sort_order()).rows, file_listing
    ).select(
        "row_no",
        F.col("position").alias("set_index"),
        "split",
        "id_code",
        "diagnosis",
        grade_name(F.col("diagnosis")).alias("grade_name"),
        encode_thresholds(F.col("diagnosis")).alias("thresholds"),
        F.col("file_path").alias("full_path"),
        "file_found",
    )
    sizes = split_sizes(accepted(validated))
    return output.save(
        "external_set",
        external_set,
        split_sizes=sizes,
        quarantine=get_rejected_labels(validated),
    )


def _read_sheet_lines(
    spark: SparkSession, data_dir: str, sheet_folder: str | None
) -> DataFrame:
    raw_sheets = (
        read_sheet_folder(spark, sheet_folder)
        if sheet_folder
        else read_table(spark, data_dir, "label_sheets")
    )
    return materialize(sheets.parse_sheets(raw_sheets))


def ingest_label_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sheet_folder: str | None = None,
) -> DataFrame:
    """Parse CSV label sheets in either layout into a common schema, with a validation status for each line.

    Reads from the `label_sheets` table, or from `<sheet_folder>/<dataset>/*.csv`. Writes valid lines
    to `labels` (partitioned by dataset) and invalid lines, with their raw text, to `quarantine`.
    """
    output = OutputFolder(spark, output_dir, "ingest_label_sheets")
    lines = _read_sheet_lines(spark, data_dir, sheet_folder)
    is_valid = F.col("status") == "ok"
    output.save(
        "labels",
        lines.filter(is_valid).drop("status", "raw_text"),
        "dataset",
        quarantine=lines.filter(~is_valid),
    )
    return lines.drop("graded_at", "raw_text")


def merge_label_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sheet_folder: str | None = None,
) -> DataFrame:
    """Upsert grades from label sheets into the labels of both datasets, keeping one current grade per image.

    The first run seeds the keyed table `current_labels` from the label tables. Each run then upserts its
    input sheets; the merge is idempotent and order-independent. Invalid lines are written to `quarantine`.
    """
    output = OutputFolder(spark, output_dir, "merge_label_sheets")
    lines = _read_sheet_lines(spark, data_dir, sheet_folder)
    table = KeyedTable(
        spark, output.path("current_labels"), sheets.CURRENT_LABELS_SCHEMA, IMAGE_KEY
    )
    table.upsert(sheets.build_initial_labels(read_labels(spark, data_dir)), commit=0)
    table.upsert(sheets.get_label_upserts(table.read(), lines), table.next_commit)
    output.save("quarantine", lines.filter(F.col("status") != "ok"))
    return table.read().select(
        *IMAGE_KEY, "diagnosis", "sheet_id", sheets.merge_outcome().alias("outcome")
    )


def label_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report label quality issues that would silently corrupt training or evaluation, one row per issue.

    Writes `audit`.
    """
    return OutputFolder(spark, output_dir, "label_audit").save(
        "audit", audit(read_labels(spark, data_dir))
    )


def match_outputs_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged outputs with labels per model and dataset, since reliable metrics need a one-to-one match.

    Counts rescored images, images with no label or multiple labels, unscored labels, and outputs
    whose logged grade matches none of the image's labels (`n_stale`).
    """
    return reconcile_with_labels(
        read_table(spark, data_dir, "model_outputs"), read_labels(spark, data_dir)
    )
