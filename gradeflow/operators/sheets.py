"""Parse incoming CSV label sheets and merge their grades into the current labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import IMAGE_KEY
from gradeflow.functions.grades import is_valid_grade
from gradeflow.functions.text import split_csv_fields, split_csv_lines, csv_value, strip
from gradeflow.operators.arrow import repartition_if_needed
from gradeflow.operators.labels import has_id
from gradeflow.operators.ranking import latest_per_key

# Column headers in the label files of datasets A and B.
ID_HEADERS = ("id_code", "Image name")
GRADE_HEADERS = ("diagnosis", "Retinopathy grade")

# One row per image. `first_diagnosis` is its grade in the label tables. `graded_at`, `sheet_id` and `line_no`
# identify the sheet line that supplied the current grade, and are null if it comes from the label tables.
CURRENT_LABELS_SCHEMA = (
    "dataset string, id_code string, diagnosis int, first_diagnosis int, graded_at timestamp, "
    "sheet_id bigint, line_no int"
)
_PRECEDENCE = ("graded_at", "sheet_id", "line_no")


def _find_header_index(headers: Column, accepted: tuple[str, ...]) -> Column:
    """Return the 0-based index of the first accepted header, or null if there is none."""
    is_accepted = F.transform(headers, lambda header: header.isin(*accepted))
    return (F.nullif(F.array_position(is_accepted, True), F.lit(0)) - 1).cast("int")


def parse_sheets(sheets: DataFrame) -> DataFrame:
    """Parse sheets into one row per non-empty data line, with `raw_text`, `id_code`, `diagnosis` and `status`.

    The status is 'ok', 'no_id' or 'bad_grade'. A sheet missing the id or grade column yields only
    its first line, with status 'bad_header'.
    """
    lines = split_csv_lines(F.coalesce("csv_text", F.lit("")))
    indexed_sheets = (
        sheets.select("sheet_id", "dataset", "graded_at", lines.alias("lines"))
        .withColumn(
            "headers", F.transform(split_csv_fields(F.col("lines")[0]), csv_value)
        )
        .withColumn("id_place", _find_header_index(F.col("headers"), ID_HEADERS))
        .withColumn("grade_place", _find_header_index(F.col("headers"), GRADE_HEADERS))
    )
    has_valid_header = F.col("id_place").isNotNull() & F.col("grade_place").isNotNull()
    is_header = F.col("index") == 0
    should_emit = F.when(
        has_valid_header, ~is_header & (F.col("raw_text") != "")
    ).otherwise(is_header)
    raw_lines = indexed_sheets.select(
        "*", F.posexplode("lines").alias("index", "raw_text")
    ).drop("lines", "headers")
    fields = F.when(has_valid_header, split_csv_fields(F.col("raw_text")))
    records = repartition_if_needed(raw_lines.filter(should_emit), sheets).withColumn(
        "fields", fields
    )
    id_text, grade_text = (
        csv_value(F.get("fields", F.col(index_col)))
        for index_col in ("id_place", "grade_place")
    )
    status = (
        F.when(~has_valid_header, "bad_header")
        .when(F.col("id_code").isNull(), "no_id")
        .when(F.col("diagnosis").isNull(), "bad_grade")
        .otherwise("ok")
    )
    return records.withColumns(
        {
            "line_no": F.col("index") + 1,
            "id_code": F.nullif(id_text, F.lit("")),
            "diagnosis": F.regexp_extract(grade_text, r"^([0-4])(\.0)?\z", 1).try_cast(
                "int"
            ),
        }
    ).select(
        "sheet_id",
        "line_no",
        "dataset",
        "id_code",
        "diagnosis",
        status.alias("status"),
        "graded_at",
        "raw_text",
    )


def build_initial_labels(labels: DataFrame) -> DataFrame:
    """Initialize the current labels from the label tables, keeping the last row with a valid grade per trimmed id."""
    return (
        labels.withColumn("id_code", strip(F.col("id_code")))
        .filter(has_id() & is_valid_grade(F.col("diagnosis")))
        .groupBy(*IMAGE_KEY)
        .agg(F.max_by("diagnosis", "row_no").alias("diagnosis"))
        .withColumns(
            {
                "first_diagnosis": F.col("diagnosis"),
                "graded_at": F.lit(None).cast("timestamp"),
                "sheet_id": F.lit(None).cast("bigint"),
                "line_no": F.lit(None).cast("int"),
            }
        )
    )


def get_label_upserts(current_labels: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Return the rows to upsert: each image's latest valid sheet line, if it is newer than the stored label.

    Lines are ordered by grading time, then sheet id, then line number. The upsert is therefore
    order-independent and idempotent: reapplying a sheet yields no rows.
    """
    valid_lines = sheet_lines.filter(F.col("status") == "ok").select(
        *IMAGE_KEY, "diagnosis", *_PRECEDENCE
    )
    precedence = F.struct(*_PRECEDENCE)
    stored = current_labels.select(
        *IMAGE_KEY,
        "first_diagnosis",
        F.when(F.col("sheet_id").isNotNull(), precedence).alias("stored_rank")
    )
    return (
        latest_per_key(valid_lines, IMAGE_KEY, precedence)
        .join(stored, list(IMAGE_KEY), "left")
        .filter(F.col("stored_rank").isNull() | (precedence > F.col("stored_rank")))
        .drop("stored_rank")
    )


def merge_outcome() -> Column:
    """Classify a current label's merge outcome as 'kept', 'inserted', 'confirmed' or 'updated'."""
    return (
        F.when(F.col("sheet_id").isNull(), "kept")
        .when(F.col("first_diagnosis").isNull(), "inserted")
        .when(F.col("first_diagnosis") == F.col("diagnosis"), "confirmed")
        .otherwise("updated")
    )
