"""Jobs that measure domain shift between the two datasets' photos and features. Each photo file is counted once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_A, DATASET_B, FEATURE_WIDTH, IMAGE_KEY
from gradeflow.functions.images import (
    has_valid_dimensions,
    is_readable_photo,
    photo_validation_error,
)
from gradeflow.functions.numeric import percent_change, population_std
from gradeflow.operators import outputs
from gradeflow.operators.confusion import error_distance, in_dataset
from gradeflow.operators.distributions import (
    HISTOGRAM_BINS,
    density_histogram,
    compute_distribution_distances,
)
from gradeflow.operators.heads import get_latest_vectors
from gradeflow.operators.joins import join_summary
from gradeflow.operators.photos import (
    PHOTO_KEY,
    STATS,
    border_profile,
    measure,
    normalization_profile,
    readable,
    stat_values,
)
from gradeflow.operators.ranking import top_n_per_group
from gradeflow.operators.uploads import UNKNOWN_CAMERA
from gradeflow.sources.output import OutputFolder, create_small_dataframe
from gradeflow.sources.tables import read_table
from gradeflow.storage import materialize

CONTRAST_BAND = 10

# Statistics range from 0 to 255. At this precision and bucket width, a bucket holds at most 250,000 distinct values.
STAT_DECIMALS = 6
STAT_BAND_WIDTH = 0.25

_SIDES = {"a": DATASET_A, "b": DATASET_B}


def _per_dataset_aggregates() -> list[Column]:
    """Build aggregates for the count, mean and population standard deviation of `value` in each dataset."""
    aggregates = []
    for suffix, dataset in _SIDES.items():
        value = F.when(in_dataset(dataset), F.col("value"))
        aggregates_by_name = {
            "n": F.count(value),
            "mean": F.avg(value),
            "std": population_std(value),
        }
        aggregates += [
            aggregate.alias(f"{name}_{suffix}")
            for name, aggregate in aggregates_by_name.items()
        ]
    return aggregates


def _fill_missing_stats(report: DataFrame) -> DataFrame:
    stats = create_small_dataframe(
        report.sparkSession, [{"stat": stat} for stat in STATS], "stat string"
    )
    return stats.join(report, "stat", "left").fillna(0, ["n_a", "n_b"])


def photo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brightness, contrast and channel means for each photo, with nulls for unreadable photos."""
    photos = read_table(spark, data_dir, "photos").withColumn(
        "readable", is_readable_photo()
    )
    return measure(photos, ["file_path", "dataset", "readable"])


def domain_shift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare brightness, contrast and colour of all photos between the datasets in a single pass over the pixels.

    Writes `report`, `histograms` and `quarantine`.
    """
    photos = read_table(spark, data_dir, "photos").withColumn(
        "reason", photo_validation_error()
    )
    stats = materialize(measure(photos, [*PHOTO_KEY, "reason"]))
    values = stat_values(stats)
    report = _fill_missing_stats(values.groupBy("stat").agg(*_per_dataset_aggregates()))
    return OutputFolder(spark, output_dir, "domain_shift_report").save(
        "report",
        report.withColumn("gap_pct", percent_change(F.col("mean_b"), F.col("mean_a"))),
        histograms=density_histogram(values, ["dataset", "stat"], "value"),
        quarantine=stats.filter(F.col("reason").isNotNull()).drop(*STATS),
    )


def photo_stat_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute density histograms of brightness, contrast and channel means per dataset."""
    stats = materialize(measure(read_table(spark, data_dir, "photos"), ["dataset"]))
    return density_histogram(
        stat_values(stats), ["dataset", "stat"], "value", bins=bins
    )


def _compute_first_photo_stats(photos: DataFrame, count: int) -> DataFrame:
    """Compute statistics for each dataset's first `count` photos by path, pushing down the path bounds for A and B."""
    first_paths = top_n_per_group(
        photos.select("dataset", "file_path"), ["dataset"], ["file_path"], count
    )
    last_paths = materialize(
        first_paths.groupBy("dataset").agg(F.max("file_path").alias("last_path"))
    )
    for dataset, last_path in last_paths.filter(
        F.col("dataset").isin(*_SIDES.values())
    ).collect():
        photos = photos.filter(~in_dataset(dataset) | (F.col("file_path") <= last_path))
    candidates = join_summary(photos, last_paths, ["dataset"]).filter(
        F.col("file_path") <= F.col("last_path")
    )
    return measure(candidates, ["dataset", "file_path"])


def quick_shift_check(
    spark: SparkSession, data_dir: str, *, count: int = 200
) -> DataFrame:
    """Estimate each dataset's brightness, contrast and colour from its first `count` readable photos by path.

    Candidates are selected by path and dimensions alone, and only their pixels are read. If too many are
    unreadable, the job retries with twice as many candidates.
    """
    photos = read_table(spark, data_dir, "photos").filter(has_valid_dimensions())
    n_candidates = count
    while True:
        n_candidates *= 2
        stats = materialize(_compute_first_photo_stats(photos, n_candidates))
        needs_more_candidates = (F.count("*") == n_candidates) & (
            F.count(STATS[0]) < count
        )
        if (
            stats.groupBy("dataset")
            .agg(needs_more_candidates.alias("is_short"))
            .filter("is_short")
            .isEmpty()
        ):
            break
    values = stat_values(
        top_n_per_group(stats.dropna(), ["dataset"], ["file_path"], count)
    )
    return values.groupBy("dataset", "stat").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        population_std(F.col("value")).alias("std"),
    )


def shift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances between the datasets' distributions of each photo statistic.

    `max_gap` is the largest CDF difference (Kolmogorov-Smirnov); `area_gap` is the area between the CDFs (Wasserstein).
    """
    photos = read_table(spark, data_dir, "photos").filter(
        F.col("dataset").isin(*_SIDES.values())
    )
    values = stat_values(measure(photos, ["dataset"])).withColumn(
        "value", F.round("value", STAT_DECIMALS)
    )
    return _fill_missing_stats(
        compute_distribution_distances(
            values, "stat", "value", in_dataset(DATASET_A), STAT_BAND_WIDTH
        )
    )


def channel_normalization_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how well the fixed normalization centres each dataset's pixels, and that denormalization reverses it."""
    return normalization_profile(
        readable(read_table(spark, data_dir, "photos")), ["dataset"]
    )


def camera_border_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile border size, border brightness and the brightness of the illuminated disc per dataset and camera."""
    photos = readable(read_table(spark, data_dir, "photos")).fillna(
        UNKNOWN_CAMERA, "camera"
    )
    return border_profile(photos, ["dataset", "camera"])


def feature_shift(
    spark: SparkSession, data_dir: str, *, feature_width: int = FEATURE_WIDTH
) -> DataFrame:
    """Measure each backbone feature's shift between the datasets as a standardized mean difference."""
    values = get_latest_vectors(
        read_table(spark, data_dir, "image_features"), feature_width
    ).select("dataset", F.posexplode("features").alias("feature_no", "value"))
    feature_indices = spark.range(0, feature_width, numPartitions=1).select(
        F.col("id").cast("int").alias("feature_no")
    )
    pooled_std = F.sqrt((F.col("std_a") ** 2 + F.col("std_b") ** 2) / 2)
    return (
        feature_indices.join(
            values.groupBy("feature_no").agg(*_per_dataset_aggregates()),
            "feature_no",
            "left",
        )
        .withColumn(
            "effect_size", F.try_divide(F.col("mean_b") - F.col("mean_a"), pooled_std)
        )
        .drop("n_a", "n_b")
    )


def accuracy_by_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean grading error per dataset and contrast bucket, across all models' outputs.

    Photos and outputs are each aggregated to one row per image first, so the join is one-to-one.
    """
    contrasts = (
        measure(readable(read_table(spark, data_dir, "photos")), PHOTO_KEY)
        .groupBy(*IMAGE_KEY)
        .agg(F.min_by("contrast", "file_path").alias("contrast"))
    )
    error = error_distance()
    prediction_stats = (
        outputs.predictions(read_table(spark, data_dir, "model_outputs"), "id_code")
        .groupBy(*IMAGE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.count_if(error == 0).alias("n_correct"),
            F.sum(error).alias("errors"),
        )
    )
    bucket_start = (F.floor(F.col("contrast") / CONTRAST_BAND) * CONTRAST_BAND).cast(
        "int"
    )
    return (
        contrasts.join(prediction_stats, list(IMAGE_KEY))
        .groupBy("dataset", bucket_start.alias("contrast_from"))
        .agg(
            F.count("*").alias("n_images"),
            F.sum("n").alias("n_outputs"),
            (F.sum("n_correct") / F.sum("n")).alias("accuracy"),
            (F.sum("errors") / F.sum("n")).alias("mean_error"),
        )
    )
