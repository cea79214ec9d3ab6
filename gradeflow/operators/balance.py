"""Grade frequencies and the weights that correct for class imbalance."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.constants import GRADES
from gradeflow.functions.grades import explode_grades, is_valid_grade
from gradeflow.functions.numeric import ratio_or_zero


def count_grades(labels: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the label count `n` per group and valid `grade`."""
    grade = F.col("diagnosis")
    return (
        labels.filter(is_valid_grade(grade))
        .groupBy(*group_by, grade.alias("grade"))
        .agg(F.count("*").alias("n"))
    )


def fill_missing_grades(
    counts: DataFrame, group_col: str, groups: Sequence[str]
) -> DataFrame:
    """Sum grade counts into exactly five rows for each of `groups`, filling missing grades with zero."""
    zero_counts = (
        counts.sparkSession.range(0, 1, numPartitions=1)
        .select(F.explode(F.lit(list(groups))).alias(group_col))
        .select(group_col, explode_grades().alias("grade"), F.lit(0).alias("n"))
    )
    group_counts = counts.filter(F.col(group_col).isin(*groups)).select(
        *zero_counts.columns
    )
    return (
        group_counts.unionByName(zero_counts)
        .repartition(group_col)
        .groupBy(group_col, "grade")
        .agg(F.sum("n").alias("n"))
    )


def split_sizes(labels: DataFrame) -> DataFrame:
    """Count labels per split and grade, and add each split's total as `split_size`."""
    return count_grades(labels, ["split"]).withColumn(
        "split_size", F.sum("n").over(Window.partitionBy("split"))
    )


def with_weights(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add three weight columns to grade counts. A missing grade has weight 0 and does not affect the others.

    `class_weight` (1 / n) is used to sample rows. `stage_weight` is that weight normalized within the group.
    `threshold_weight` sums the stage weights at or above the grade, and weights an ordinal loss's positive terms.
    """
    group_window = Window.partitionBy(*group_by)
    reverse_cumsum = F.sum("stage_weight").over(group_window.orderBy(F.desc("grade")))
    return (
        counts.withColumn("class_weight", ratio_or_zero(F.lit(1), F.col("n")))
        .withColumn(
            "stage_weight",
            ratio_or_zero(
                F.col("class_weight"), F.sum("class_weight").over(group_window)
            ),
        )
        .withColumn(
            "threshold_weight", F.when(F.col("grade") > GRADES[0], reverse_cumsum)
        )
    )


def class_weights(counts: Mapping[int, int]) -> np.ndarray:
    """Compute `class_weight` (see `with_weights`) for grades 0 to 4 from in-memory counts."""
    return np.array(
        [1 / counts[grade] if counts.get(grade) else 0.0 for grade in GRADES]
    )


def threshold_weights(counts: Mapping[int, int]) -> np.ndarray:
    """Compute `threshold_weight` (see `with_weights`) for thresholds 1 to 4. At least one count must be nonzero."""
    reverse_cumsum = np.cumsum(class_weights(counts)[::-1])[::-1]
    return reverse_cumsum[1:] / reverse_cumsum[0]
