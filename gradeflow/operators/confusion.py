"""Confusion matrix counts and the metrics derived from them.

Only `count_cells` reads raw predictions. The other operators take its output, `cells`: the row count `n`
per group, `true_grade` and `prediction`. Each group has at most 25 rows, so window functions and
`collect_list` over a group are cheap regardless of the number of predictions.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.constants import DATASET_A, DATASET_B, GRADES, SEED
from gradeflow.functions.agreement import quadratic_kappa, retention_percent
from gradeflow.functions.draws import KeyedRandom
from gradeflow.functions.grades import explode_grades
from gradeflow.functions.numeric import ratio_or_zero, sum_where
from gradeflow.operators.arrow import map_rows

CELL_KEY = ("true_grade", "prediction")


def count_cells(
    predictions: DataFrame, group_by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count predictions per group and confusion matrix cell, optionally weighted by `weight_col`."""
    n = F.count("*") if weight_col is None else F.sum(weight_col)
    return predictions.groupBy(*group_by, *CELL_KEY).agg(n.alias("n"))


def _count(where: Column | None) -> Column:
    return F.col("n") if where is None else F.when(where, F.col("n"))


def error_distance() -> Column:
    """Return the absolute difference between the true and predicted grades."""
    return F.abs(F.col("true_grade") - F.col("prediction"))


def in_dataset(dataset: str) -> Column:
    """Return a predicate that matches rows from `dataset`."""
    return F.col("dataset") == dataset


def share_within_distance(max_distance: int, where: Column | None = None) -> Column:
    """Aggregate cells into the fraction of predictions within `max_distance` of the true grade."""
    return F.try_divide(
        sum_where(error_distance() <= max_distance, _count(where)), F.sum(_count(where))
    )


def accuracy(where: Column | None = None) -> Column:
    """Aggregate cells into the fraction of correct predictions."""
    return share_within_distance(0, where)


def kappa(where: Column | None = None) -> Column:
    """Aggregate cells into quadratic weighted kappa, or null when it is undefined."""
    return quadratic_kappa(F.col("true_grade"), F.col("prediction"), _count(where))


def build_confusion_matrix(
    y_true: np.ndarray, y_pred: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Build a 5x5 confusion matrix from a task's in-memory arrays, optionally weighted by `counts`."""
    return np.bincount(y_true * len(GRADES) + y_pred, counts, len(GRADES) ** 2).reshape(
        len(GRADES), -1
    )


def matrix_kappa(matrices: np.ndarray) -> np.ndarray:
    """Compute quadratic weighted kappa for each 5x5 confusion matrix in a stack, or NaN where it is undefined."""
    counts = np.asarray(matrices, dtype=np.float64)
    penalty = np.subtract.outer(GRADES, GRADES) ** 2
    observed = (counts * penalty).sum(axis=(-2, -1)) * counts.sum(axis=(-2, -1))
    expected = ((counts.sum(axis=-1) @ penalty) * counts.sum(axis=-2)).sum(axis=-1)
    with np.errstate(invalid="ignore"):
        return 1 - observed / expected


def per_grade(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute `support`, `n_predicted`, `n_correct`, `prec`, `recall` and `f1` for all five grades of each group.

    Undefined ratios are 0. Every row also includes the group-level `accuracy` and `qwk`.
    """
    is_true, is_predicted = (F.col(name) == F.col("grade") for name in CELL_KEY)
    support = F.col("support")
    n_predicted = F.col("n_predicted")
    n_correct = F.col("n_correct")
    return (
        cells.repartition(*group_by)
        .withColumn("grade", explode_grades())
        .groupBy(*group_by, "grade")
        .agg(
            sum_where(is_true, F.col("n")).alias("support"),
            sum_where(is_predicted, F.col("n")).alias("n_predicted"),
            sum_where(is_true & is_predicted, F.col("n")).alias("n_correct"),
            accuracy().alias("accuracy"),
            kappa().alias("qwk"),
        )
        .withColumns(
            {
                "prec": ratio_or_zero(n_correct, n_predicted),
                "recall": ratio_or_zero(n_correct, support),
                "f1": ratio_or_zero(2 * n_correct, support + n_predicted),
            }
        )
    )


def _observed_grades(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return per_grade(cells, group_by).filter(
        F.col("support") + F.col("n_predicted") > 0
    )


def summarize_metrics(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each group's `n`, accuracy, kappa, and macro averages over its observed true or predicted grades."""
    return (
        _observed_grades(cells, group_by)
        .groupBy(*group_by)
        .agg(
            F.sum("support").alias("n"),
            F.max("accuracy").alias("accuracy"),
            F.avg("prec").alias("macro_precision"),
            F.avg("recall").alias("macro_recall"),
            F.avg("f1").alias("macro_f1"),
            F.max("qwk").alias("qwk"),
        )
    )


def classification_report(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Build a report per group: a `report_line` per observed grade, plus 'accuracy', 'macro avg' and 'weighted avg'."""
    metrics = ("prec", "recall", "f1")
    n = F.sum("support")

    def build_line(name: Column, values: Sequence[Column], support: Column) -> Column:
        metric_cols = [
            value.cast("double").alias(metric) for metric, value in zip(metrics, values)
        ]
        return F.struct(
            name.alias("report_line"), *metric_cols, support.alias("support")
        )

    grade_line = build_line(
        F.col("grade").cast("string"),
        [F.col(metric) for metric in metrics],
        F.col("support"),
    )
    summary_lines = F.array(
        build_line(
            F.lit("accuracy"), [F.lit(None), F.lit(None), F.sum("n_correct") / n], n
        ),
        build_line(F.lit("macro avg"), [F.avg(metric) for metric in metrics], n),
        build_line(
            F.lit("weighted avg"),
            [F.sum(F.col(metric) * F.col("support")) / n for metric in metrics],
            n,
        ),
    )
    return (
        _observed_grades(cells, group_by)
        .groupBy(*group_by)
        .agg(
            F.concat(F.sort_array(F.collect_list(grade_line)), summary_lines).alias(
                "lines"
            )
        )
        .select(*group_by, F.inline("lines"))
    )


def _cell_index(true_grade: Column, prediction: Column) -> Column:
    return true_grade * len(GRADES) + prediction


def _counts_by_cell() -> Column:
    return F.map_from_entries(
        F.collect_list(F.struct(_cell_index(*map(F.col, CELL_KEY)), "n"))
    )


def _count_at(counts_col: str, true_grade: Column, prediction: Column) -> Column:
    return F.coalesce(
        F.try_element_at(counts_col, _cell_index(true_grade, prediction)), F.lit(0)
    )


def build_full_matrix(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return all 25 cells per group, with `row_share` normalized by true grade (null if that grade is absent)."""
    row_total = F.sum("n").over(Window.partitionBy(*group_by, "true_grade"))
    return (
        cells.groupBy(*group_by)
        .agg(_counts_by_cell().alias("counts"))
        .withColumn("true_grade", explode_grades())
        .withColumn("prediction", explode_grades())
        .select(
            *group_by,
            *CELL_KEY,
            _count_at("counts", F.col("true_grade"), F.col("prediction")).alias("n"),
        )
        .withColumn("row_share", F.try_divide("n", row_total))
    )


def build_observed_matrix(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each group's observed `grades`, their confusion matrix `counts`, and two variants of kappa.

    `qwk_observed` measures errors by position among the observed grades, like tools that infer the label
    set from the data. `qwk` uses the grade values. They differ when an intermediate grade is absent.
    """
    group_window = Window.partitionBy(*group_by)
    observed_grades = F.array_sort(
        F.array_union(*[F.collect_set(name).over(group_window) for name in CELL_KEY])
    )
    true_position, predicted_position = (
        F.array_position("grades", F.col(name)) for name in CELL_KEY
    )
    matrix = F.transform(
        "grades",
        lambda y_true: F.transform(
            "grades", lambda y_pred: _count_at("counts", y_true, y_pred)
        ),
    )
    return (
        cells.withColumn("grades", observed_grades)
        .groupBy(*group_by, "grades")
        .agg(
            _counts_by_cell().alias("counts"),
            quadratic_kappa(true_position, predicted_position, F.col("n")).alias(
                "qwk_observed"
            ),
            kappa().alias("qwk"),
        )
        .withColumn("counts", matrix)
    )


def count_error_distances(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count predictions at each error `distance`, with the cumulative percentage, giving five rows per group."""
    distance = F.col("distance")
    return (
        cells.withColumn("distance", explode_grades())
        .groupBy(*group_by, "distance")
        .agg(
            sum_where(error_distance() == distance, F.col("n")).alias("n"),
            (
                100 * sum_where(error_distance() <= distance, F.col("n")) / F.sum("n")
            ).alias("within_pct"),
        )
    )


def compare_kappa(cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each model's row count and kappa per dataset, `extra_aggs`, and kappa retention from A to B."""
    in_a = in_dataset(DATASET_A)
    in_b = in_dataset(DATASET_B)
    return (
        cells.groupBy("model_id")
        .agg(
            sum_where(in_a, F.col("n")).alias("n_a"),
            sum_where(in_b, F.col("n")).alias("n_b"),
            *extra_aggs,
            kappa(in_a).alias("qwk_a"),
            kappa(in_b).alias("qwk_b"),
        )
        .withColumn("retention_pct", retention_percent(F.col("qwk_a"), F.col("qwk_b")))
    )


def compare_grades(cells: DataFrame) -> DataFrame:
    """Compute support, sensitivity and precision on each dataset for all five grades of each model.

    `sens_drop_pct` is the drop in sensitivity from A to B, in percentage points.
    """
    is_true, is_predicted = (F.col(name) == F.col("grade") for name in CELL_KEY)
    metrics = []
    for suffix, dataset in (("a", DATASET_A), ("b", DATASET_B)):
        n = _count(in_dataset(dataset))
        support = sum_where(is_true, n)
        n_correct = sum_where(is_true & is_predicted, n)
        metrics += [
            support.alias(f"n_{suffix}"),
            ratio_or_zero(n_correct, support).alias(f"sens_{suffix}"),
            ratio_or_zero(n_correct, sum_where(is_predicted, n)).alias(
                f"prec_{suffix}"
            ),
        ]
    return (
        cells.withColumn("grade", explode_grades())
        .groupBy("model_id", "grade")
        .agg(*metrics)
        .withColumn("sens_drop_pct", 100 * (F.col("sens_a") - F.col("sens_b")))
    )


def find_top_confusions(cells: DataFrame, top_n: int) -> DataFrame:
    """Return each model's `top_n` misclassifications by share of the true grade on B, with their share on A."""
    grade_window = Window.partitionBy("model_id", "true_grade")
    rank_window = Window.partitionBy("model_id").orderBy(F.desc("share_b"), *CELL_KEY)
    return (
        cells.repartition("model_id")
        .groupBy("model_id", *CELL_KEY)
        .agg(
            sum_where(in_dataset(DATASET_A), F.col("n")).alias("n_a"),
            sum_where(in_dataset(DATASET_B), F.col("n")).alias("n_b"),
        )
        .withColumns(
            {
                f"share_{s}": F.try_divide(f"n_{s}", F.sum(f"n_{s}").over(grade_window))
                for s in "ab"
            }
        )
        .filter((F.col("n_b") > 0) & (error_distance() > 0))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("model_id", "place", *CELL_KEY, "n_b", "share_b", "share_a")
    )


def decompose_accuracy_drop(cells: DataFrame) -> DataFrame:
    """Decompose the accuracy drop from A to B into two effects, for each model with rows in both datasets.

    `expected_b` is the accuracy that A's per-grade recalls would give on B's grade distribution. `mix_effect`
    is the drop from A's accuracy to `expected_b`, and `shift_effect` is the remaining drop.
    """
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    recall_a = F.col("sens_a")
    recall_b = F.col("sens_b")
    return (
        compare_grades(cells.repartition("model_id"))
        .groupBy("model_id")
        .agg(
            F.try_divide(F.sum(recall_a * n_a), F.sum(n_a)).alias("accuracy_a"),
            F.try_divide(F.sum(recall_b * n_b), F.sum(n_b)).alias("accuracy_b"),
            F.try_divide(F.sum(recall_a * n_b), F.sum(n_b)).alias("expected_b"),
        )
        .dropna()
        .withColumn("mix_effect", F.col("accuracy_a") - F.col("expected_b"))
        .withColumn("shift_effect", F.col("expected_b") - F.col("accuracy_b"))
    )


def bootstrap_kappa(
    cells: DataFrame,
    group_by: Sequence[str],
    *,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each group's `n`, `qwk` and percentile bootstrap confidence interval (`qwk_low`, `qwk_high`).

    Sampling n rows with replacement is equivalent to one multinomial draw over the group's cells, so
    this is the exact bootstrap at a cost independent of n.
    """
    tail_prob = (1 - level) / 2

    def compute_interval(observed_cells: list[dict], group_seed: int) -> dict:
        y_true, y_pred, counts = (
            np.array([cell[name] for cell in observed_cells])
            for name in (*CELL_KEY, "n")
        )
        rng = np.random.default_rng(group_seed % 2**64)
        matrices = np.zeros((resamples, len(GRADES), len(GRADES)))
        matrices[:, y_true, y_pred] = rng.multinomial(
            counts.sum(), counts / counts.sum(), resamples
        )
        kappas = matrix_kappa(matrices)
        if np.isnan(kappas).all():
            return {}
        return dict(
            zip(
                ("qwk_low", "qwk_high"),
                np.nanquantile(kappas, [tail_prob, 1 - tail_prob]),
            )
        )

    groups = cells.groupBy(*group_by).agg(
        F.sum("n").alias("n"),
        kappa().alias("qwk"),
        F.sort_array(F.collect_list(F.struct(*CELL_KEY, "n"))).alias("occupied"),
    )
    arguments = ["occupied", KeyedRandom(seed, *group_by).order("bootstrap")]
    return map_rows(
        groups,
        compute_interval,
        arguments,
        "qwk_low double, qwk_high double",
        keep=[*group_by, "n", "qwk"],
    )
