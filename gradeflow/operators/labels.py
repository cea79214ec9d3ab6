"""Normalize both datasets' labels to a common schema, resolve their image files, and audit them.

Unless noted otherwise, `labels` has the schema returned by `normalize_labels_a` and `normalize_labels_b`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_A, DATASET_B, IMAGE_KEY
from gradeflow.functions.grades import is_valid_grade
from gradeflow.functions.text import (
    file_extension,
    file_name,
    file_stem,
    folder_name,
    strip,
)
from gradeflow.operators.joins import salted_join
from gradeflow.operators.ranking import top_n_per_group

# Dataset B's label files, in union order.
B_SPLITS = ("train", "test")

# Image folders, and the extensions to try for an id in order of preference.
A_FOLDER = "a/images"
B_FOLDER = "b"
IMAGE_FOLDERS = (A_FOLDER, *(f"{B_FOLDER}/{split}" for split in B_SPLITS))
FALLBACK_EXTENSIONS = ("png", "jpg")


def _with_expected_path(labels: DataFrame, folder: Column, extension: str) -> DataFrame:
    file_path = F.concat(folder, F.lit("/"), "id_code", F.lit(f".{extension}"))
    return labels.withColumns({"folder": folder, "file_path": file_path})


def normalize_labels_a(labels_a: DataFrame) -> DataFrame:
    """Dataset A's labels as `dataset, row_no, split, id_code, diagnosis, folder, file_path`.

    Ids stay as written. `split` is null, and `file_path` is where the image is expected.
    """
    labels = labels_a.select(
        F.lit(DATASET_A).alias("dataset"),
        "row_no",
        F.lit(None).cast("string").alias("split"),
        "id_code",
        "diagnosis",
    )
    return _with_expected_path(labels, F.lit(A_FOLDER), "png")


def normalize_labels_b(labels_b: DataFrame) -> DataFrame:
    """Normalize dataset B's labels to the schema of `normalize_labels_a`, trimming whitespace from image names."""
    labels = labels_b.select(
        F.lit(DATASET_B).alias("dataset"),
        "row_no",
        "split",
        strip(F.col("image_name")).alias("id_code"),
        F.col("retinopathy_grade").alias("diagnosis"),
    )
    return _with_expected_path(labels, F.concat(F.lit(f"{B_FOLDER}/"), "split"), "jpg")


def union_sort_order() -> list[Column]:
    """Return the sort keys for the union of dataset B's label files: all of 'train', then all of 'test'."""
    return [F.array_position(F.lit(list(B_SPLITS)), F.col("split")), F.col("row_no")]


def has_id() -> Column:
    """Check that a label's id is neither null nor empty."""
    return F.col("id_code").isNotNull() & (F.col("id_code") != "")


def flag_file_found(labels: DataFrame, listing: DataFrame) -> DataFrame:
    """Add `file_found`, indicating whether the label's `file_path` has an exact match in the listing."""
    listed_paths = listing.select("file_path", F.lit(True).alias("listed"))
    joined = salted_join(
        labels, listed_paths, ["file_path"], "left", spread_by=["row_no"]
    )
    return joined.select(
        *labels.columns, F.col("listed").isNotNull().alias("file_found")
    )


def summarize_missing(
    labels: DataFrame, missing: DataFrame, max_examples: int
) -> DataFrame:
    """Count the found and `missing` labels per folder, and list the first `max_examples` missing ids."""
    label_counts = labels.groupBy("folder").agg(F.count("*").alias("n_labels"))
    missing_counts = missing.groupBy("folder").agg(F.count("*").alias("n_missing"))
    example_ids = (
        top_n_per_group(
            missing.filter(F.col("id_code").isNotNull()),
            ["folder"],
            ["row_no"],
            max_examples,
        )
        .groupBy("folder")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "id_code")))["id_code"].alias(
                "ids"
            )
        )
    )
    return (
        label_counts.join(missing_counts, "folder", "left")
        .join(example_ids, "folder", "left")
        .fillna(0, "n_missing")
        .withColumn("n_found", F.col("n_labels") - F.col("n_missing"))
        .withColumn("first_missing", F.coalesce("ids", F.array()))
        .drop("ids")
    )


def resolve_paths(labels: DataFrame, listing: DataFrame) -> DataFrame:
    """Set `file_path` to the first of `<id>.png`, `<id>.jpg` and `<id>` found in the listing, and add `matched_by`.

    Each file is expanded into the join keys it can match, so one join replaces three.
    """
    path = F.col("file_path")
    extension = file_extension(F.col("file_path"))
    match_types = F.lit([*FALLBACK_EXTENSIONS, "as_given"])
    candidates = F.array(
        F.struct(path.alias("wanted"), F.lit("as_given").alias("matched_by")),
        F.struct(
            F.when(extension.isin(*FALLBACK_EXTENSIONS), file_stem(path)).alias(
                "wanted"
            ),
            extension.alias("matched_by"),
        ),
    )
    best_matches = (
        listing.select(F.inline(candidates))
        .filter(F.col("wanted").isNotNull())
        .groupBy("wanted")
        .agg(
            F.min(F.array_position(match_types, F.col("matched_by")))
            .cast("int")
            .alias("choice")
        )
    )
    keyed_labels = labels.withColumn(
        "wanted", F.concat("folder", F.lit("/"), "id_code")
    )
    matched_by = F.get(match_types, F.col("choice") - 1)
    resolved_path = F.when(matched_by == "as_given", F.col("wanted")).otherwise(
        F.concat("wanted", F.lit("."), matched_by)
    )
    return (
        salted_join(
            keyed_labels, best_matches, ["wanted"], "left", spread_by=["row_no"]
        )
        .withColumns(
            {
                "file_path": resolved_path,
                "matched_by": F.coalesce(matched_by, F.lit("missing")),
            }
        )
        .select(*labels.columns, "matched_by")
    )


def require_images(resolved: DataFrame) -> DataFrame:
    """Add a lazy check to the output of `resolve_paths` that fails the job if a label has no image file.

    The check runs as a filter in the consuming job, so it needs no second join and survives column pruning.
    """
    message = F.format_string(
        "no file for image '%s' in folder %s", "id_code", "folder"
    )
    return resolved.filter(
        F.when(F.col("matched_by") == "missing", F.raise_error(message)).otherwise(True)
    )


def summarize_image_folders(listing: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total, unlabelled and empty files, and sum their sizes, per image folder and extension."""
    name = file_name(F.col("file_path"))
    files = listing.select(
        folder_name(F.col("file_path")).alias("folder"),
        name.alias("name"),
        file_stem(name).alias("stem"),
        file_extension(name).alias("extension"),
        "size_bytes",
    ).filter(F.col("folder").isin(*IMAGE_FOLDERS))
    ids = labels.select("folder", "id_code").distinct()

    def build_id_lookup(key_col: str) -> DataFrame:
        return ids.select(
            "folder",
            F.col("id_code").alias(key_col),
            F.lit(True).alias(f"{key_col}_labelled"),
        )

    return (
        salted_join(
            files,
            build_id_lookup("stem"),
            ["folder", "stem"],
            "left",
            spread_by=["name"],
        )
        .join(build_id_lookup("name"), ["folder", "name"], "left")
        .groupBy("folder", "extension")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.coalesce("stem_labelled", "name_labelled").isNull()).alias(
                "n_unlabelled"
            ),
            F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
            F.sum(F.coalesce("size_bytes", F.lit(0))).alias("total_bytes"),
        )
    )


def audit(labels: DataFrame) -> DataFrame:
    """Return one row per label and failed check: missing or duplicate id, or missing, invalid or conflicting grade."""
    grade = F.col("diagnosis")
    valid_grade = F.when(is_valid_grade(grade), grade)
    has_nonblank_id = F.coalesce(strip(F.col("id_code")) != "", F.lit(False))
    duplicate_ids = (
        labels.filter(has_nonblank_id)
        .groupBy(*IMAGE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_no").alias("first_row"),
            (F.min(valid_grade) < F.max(valid_grade)).alias("in_conflict"),
        )
        .filter(F.col("n_rows") > 1)
    )
    checks = {
        "no_id": ~has_nonblank_id,
        "no_grade": grade.isNull(),
        "grade_out_of_range": grade.isNotNull() & ~is_valid_grade(grade),
        "repeated_id": F.col("row_no") > F.col("first_row"),
        "conflicting_grades": F.col("in_conflict"),
    }
    problems = F.array(
        *[F.when(condition, problem) for problem, condition in checks.items()]
    )
    return (
        salted_join(labels, duplicate_ids, IMAGE_KEY, "left", spread_by=["row_no"])
        .select(
            "dataset",
            "row_no",
            F.explode(problems).alias("problem"),
            "id_code",
            grade.alias("grade"),
        )
        .filter(F.col("problem").isNotNull())
    )
