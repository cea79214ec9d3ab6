"""Jobs for class balance: grade counts and weights, resampling, batching, mixup, and example selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.constants import (
    BATCH_SIZE,
    DATASET_A,
    DATASET_B,
    FEATURE_WIDTH,
    GRADES,
    MIXUP_ALPHA,
    MIXUP_PROBABILITY,
    SEED,
)
from gradeflow.functions.draws import KeyedRandom
from gradeflow.functions.grades import (
    decode_thresholds,
    encode_thresholds,
    grade_name,
    is_valid_grade,
)
from gradeflow.operators import outputs
from gradeflow.operators.balance import count_grades, fill_missing_grades, with_weights
from gradeflow.operators.confusion import in_dataset
from gradeflow.operators.heads import filter_valid_vectors
from gradeflow.operators.labels import B_SPLITS, flag_file_found, union_sort_order
from gradeflow.operators.ranking import top_n_per_group
from gradeflow.operators.sampling import (
    sample_balanced,
    batch_index,
    split_into_batches,
    mixup,
)
from gradeflow.operators.weighted import sample_weighted
from gradeflow.plans.inputs import (
    read_labels,
    read_labels_a,
    read_labels_b,
    read_training_labels,
)
from gradeflow.sources.tables import read_table, get_table_path

# Row positions of the standard example panel within the union of dataset B's label files.
PANEL_POSITIONS = (0, 50, 100, 150, 200, 250, 300, 400)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade's name, label count, share and frequency rank for A, B and B's two splits."""
    label_sets = [DATASET_A, DATASET_B, *(f"{DATASET_B}_{split}" for split in B_SPLITS)]
    row_label_sets = F.array_distinct(
        F.array("dataset", F.concat_ws("_", "dataset", "split"))
    )
    counts = count_grades(read_labels(spark, data_dir), ["dataset", "split"])
    window = Window.partitionBy("label_set")
    return fill_missing_grades(
        counts.withColumn("label_set", F.explode(row_label_sets)),
        "label_set",
        label_sets,
    ).select(
        "label_set",
        "grade",
        grade_name(F.col("grade")).alias("grade_name"),
        "n",
        F.try_divide("n", F.sum("n").over(window)).alias("share"),
        F.row_number().over(window.orderBy(F.desc("n"), "grade")).alias("freq_rank"),
    )


def imbalance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling, stage and threshold weights per dataset and grade to correct for class imbalance."""
    counts = count_grades(read_labels(spark, data_dir), ["dataset"])
    return with_weights(
        fill_missing_grades(counts, "dataset", [DATASET_A, DATASET_B]), ["dataset"]
    )


def balanced_resample(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = 10,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample batches from dataset A with replacement for each epoch, with equal probability per grade."""
    labels = read_table(spark, data_dir, "labels_a").filter(
        is_valid_grade(F.col("diagnosis")) & F.col("id_code").isNotNull()
    )
    return sample_balanced(labels, epochs, seed=seed).select(
        "epoch",
        "draw_no",
        batch_index(F.col("draw_no"), batch_size).alias("batch_no"),
        "row_no",
        "id_code",
        "diagnosis",
    )


def resample_by_row_weight(
    spark: SparkSession,
    data_dir: str,
    *,
    weight_column: str | None = None,
    weights_path: str | None = None,
    epochs: int = 10,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample batches of training rows with replacement for each epoch, using per-row weights.

    The default weight is 1 / the count of the row's grade, times the models' mean absolute error on the row if it
    has been scored. This oversamples rare grades and hard images. Custom weights are read from `weight_column`
    of the Parquet table at `weights_path` (default: the label table), which must have one row per `row_no`. The job
    fails if a weight is missing, duplicated, negative or non-finite.
    """
    labels = read_training_labels(spark, data_dir, seed)
    if weight_column or weights_path:
        weights_by_row = spark.read.parquet(
            weights_path or get_table_path(data_dir, "labels_a")
        ).groupBy("row_no")
        weight = F.when(
            F.count("*") == 1, F.max(F.col(weight_column or "weight").cast("double"))
        )
        weighted = labels.join(
            weights_by_row.agg(weight.alias("weight")), "row_no", "left"
        )
    else:
        with_mae = outputs.with_mean_absolute_error(
            labels,
            read_table(spark, data_dir, "model_outputs").filter(in_dataset(DATASET_A)),
        )
        weighted = with_mae.withColumn(
            "weight", 1 / F.col("split_size") * F.coalesce("mean_miss", F.lit(1.0))
        )
    return sample_weighted(
        weighted.select("row_no", "diagnosis", "weight"), epochs, seed=seed
    ).select(
        "epoch",
        "draw_no",
        batch_index(F.col("draw_no"), batch_size).alias("batch_no"),
        "row_no",
        "diagnosis",
        "weight",
    )


def _batch_in_file_order(
    spark: SparkSession, data_dir: str, batch_size: int
) -> DataFrame:
    labels = read_labels(spark, data_dir).filter(is_valid_grade(F.col("diagnosis")))
    df = labels.select(
        F.concat_ws("_", "dataset", "split").alias("loader"), "row_no", "diagnosis"
    )
    return split_into_batches(df, ["loader"], ["row_no"], batch_size)


def _count_grades_per_batch(batched: DataFrame, group_column: str) -> DataFrame:
    counts = F.array(
        *[F.count_if(F.col("diagnosis") == grade).cast("int") for grade in GRADES]
    )
    present_grades = F.filter(
        F.lit(list(GRADES)), lambda grade: F.get("grade_counts", grade) > 0
    )
    return (
        batched.groupBy(group_column, "batch_no")
        .agg(F.count("*").cast("int").alias("batch_size"), counts.alias("grade_counts"))
        .select(
            group_column,
            "batch_no",
            "batch_size",
            present_grades.alias("grades"),
            "grade_counts",
        )
    )


def assign_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each label with a valid grade an evaluation batch and slot in file order, one loader per label file."""
    return _batch_in_file_order(spark, data_dir, batch_size).drop("diagnosis")


def batch_grade_counts(
    spark: SparkSession, data_dir: str, *, batch_size: int = 16
) -> DataFrame:
    """Count the grades in each unshuffled batch to show the class imbalance before resampling."""
    return _count_grades_per_batch(
        _batch_in_file_order(spark, data_dir, batch_size), "loader"
    )


def resampled_batch_grade_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = 10,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Count the grades in each `balanced_resample` batch to verify that the classes are balanced."""
    samples = balanced_resample(
        spark, data_dir, epochs=epochs, batch_size=batch_size, seed=seed
    )
    return _count_grades_per_batch(samples, "epoch")


def mixup_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    alpha: float = MIXUP_ALPHA,
    probability: float = MIXUP_PROBABILITY,
    seed: int = SEED,
    feature_width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Apply mixup to dataset A's graded feature vectors and ordinal labels, pairing rows randomly within a batch."""
    grade = F.col("true_grade")
    vectors = filter_valid_vectors(
        read_table(spark, data_dir, "image_features"), feature_width
    )
    examples = vectors.filter(in_dataset(DATASET_A) & is_valid_grade(grade)).select(
        "feature_id",
        F.col("features").alias("mixed_features"),
        encode_thresholds(grade).alias("soft_thresholds"),
    )
    batched = split_into_batches(examples, [], ["feature_id"], batch_size)
    mixed = mixup(
        batched,
        "feature_id",
        ["mixed_features", "soft_thresholds"],
        alpha=alpha,
        probability=probability,
        seed=seed,
    )
    return mixed.withColumn("soft_grade", decode_thresholds(F.col("soft_thresholds")))


def sample_for_review(
    spark: SparkSession,
    data_dir: str,
    *,
    from_a: int = 4,
    from_b: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Uniformly sample labels that have an image file from dataset A and B's test split for manual review."""
    labels = read_labels_a(spark, data_dir).unionByName(
        read_labels_b(spark, data_dir, ["test"])
    )
    candidates = flag_file_found(
        labels, read_table(spark, data_dir, "file_listing")
    ).filter("file_found")
    random_order = [KeyedRandom(seed, "dataset", "row_no").order("sample"), "row_no"]
    return (
        top_n_per_group(
            candidates, ["dataset"], random_order, max(from_a, from_b), "pick_no"
        )
        .filter(
            F.col("pick_no") <= F.when(in_dataset(DATASET_A), from_a).otherwise(from_b)
        )
        .select("dataset", "pick_no", "row_no", "file_path")
    )


def pick_right_and_wrong(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Select the first `count` correct and `count` misclassified B images per model and split for attention maps."""
    model_outputs = read_table(spark, data_dir, "model_outputs").filter(
        in_dataset(DATASET_B)
    )
    predictions = outputs.get_latest_predictions(outputs.usable(model_outputs)).select(
        "model_id", "id_code", "prediction"
    )
    return outputs.select_examples_by_correctness(
        predictions, read_labels_b(spark, data_dir), count
    ).select(*outputs.EXAMPLE_COLUMNS)


def pick_by_position(
    spark: SparkSession, data_dir: str, *, positions: Sequence[int] = PANEL_POSITIONS
) -> DataFrame:
    """Select a stable panel of examples at fixed positions in the union of dataset B's label files.

    Only rows up to the highest requested position are needed, so this uses a top-k instead of a full sort.
    """
    top_k = (
        read_labels_b(spark, data_dir, B_SPLITS)
        .orderBy(*union_sort_order())
        .limit(max(positions) + 1)
    )
    set_index = F.row_number().over(Window.orderBy(*union_sort_order())) - 1
    return top_k.select(
        set_index.cast("bigint").alias("set_index"),
        "row_no",
        "split",
        "id_code",
        F.col("file_path").alias("full_path"),
        grade_name(F.col("diagnosis")).alias("grade_name"),
    ).filter(F.col("set_index").isin(*positions))
