"""Exact histograms, distances between distributions, and ROC AUC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradeflow.functions.numeric import sum_where
from gradeflow.operators.joins import join_summary
from gradeflow.storage import materialize

HISTOGRAM_BINS = 30

# `roc_summary` partitions scores into this many log-scale bands per power of two. For single-precision
# scores, this gives fewer than 10,000 bands, each with fewer than a million distinct values.
BANDS_PER_DOUBLING = 16
_SMALLEST_EXPONENT = -1075


def value_ranges(
    df: DataFrame, series_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the minimum (`low`) and maximum (`high`) of each series."""
    return df.groupBy(*series_cols).agg(
        F.min(value_col).alias("low"), F.max(value_col).alias("high")
    )


def density_histogram(
    df: DataFrame,
    series_cols: Sequence[str],
    value_col: str,
    *,
    bins: int = HISTOGRAM_BINS,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Compute edges, counts and densities of equal-width bins over each series' range, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. A constant series gets a range of
    width 1 centred on its value. `df` is scanned twice unless `ranges` supplies a cheaper `value_ranges` result.
    """
    is_constant = F.col("low") == F.col("high")
    margin = F.when(is_constant, 0.5).otherwise(0.0)
    low = F.col("low") - margin
    high = F.col("high") + margin
    bin_width = (high - low) / bins

    def get_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + index * bin_width)

    # Floating-point division can put a value on an edge in the adjacent bin, so correct the index against the edges.
    approx_bin = F.col("guess")
    corrected_bin = (
        approx_bin
        - (F.col(value_col) < get_edge(approx_bin)).cast("int")
        + (F.col(value_col) >= get_edge(approx_bin + 1)).cast("int")
    )
    bin_no = F.when(is_constant, bins // 2).otherwise(
        F.least(corrected_bin, F.lit(bins - 1))
    )
    bin_counts = (
        join_summary(
            df,
            value_ranges(df, series_cols, value_col) if ranges is None else ranges,
            series_cols,
        )
        .withColumn(
            "guess",
            F.least(
                F.floor((F.col(value_col) - low) / bin_width), F.lit(bins - 1)
            ).cast("int"),
        )
        .groupBy(*series_cols, "low", "high", bin_no.alias("bin_no"))
        .agg(F.count("*").alias("n"))
    )
    n = F.coalesce(F.try_element_at("counts", "bin_no"), F.lit(0))
    return (
        bin_counts.groupBy(*series_cols, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "n"))).alias("counts"),
            F.sum("n").alias("size"),
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            *series_cols,
            "bin_no",
            get_edge(F.col("bin_no")).alias("lower_edge"),
            get_edge(F.col("bin_no") + 1).alias("upper_edge"),
            n.alias("n"),
            (n / (F.col("size") * bin_width)).alias("density"),
        )
    )


def compute_distribution_distances(
    df: DataFrame,
    series_col: str,
    value_col: str,
    in_sample_a: Column,
    band_width: float,
) -> DataFrame:
    """Compare rows matching `in_sample_a` with the rest of each series, returning `n_a`, `n_b` and two distances.

    `max_gap` is the Kolmogorov-Smirnov statistic and `area_gap` the first Wasserstein distance. Both
    need cumulative counts, which are computed within bands of `band_width` and then offset by the totals
    of the preceding bands, so no task sorts an entire series.
    """
    value_counts = materialize(
        df.groupBy(series_col, F.col(value_col).alias("value"))
        .agg(F.count_if(in_sample_a).alias("a"), F.count_if(~in_sample_a).alias("b"))
        .withColumn("band", F.floor(F.col("value") / band_width))
    )
    series_window = Window.partitionBy(series_col)
    cross_band_window = series_window.orderBy("band")
    band_offsets = (
        value_counts.groupBy(series_col, "band")
        .agg(
            F.sum("a").alias("a"), F.sum("b").alias("b"), F.min("value").alias("lowest")
        )
        .select(
            series_col,
            "band",
            F.lead("lowest").over(cross_band_window).alias("next_band_value"),
            *[
                (F.sum(sample).over(cross_band_window) - F.col(sample)).alias(
                    f"{sample}_below"
                )
                for sample in "ab"
            ],
            *[
                F.sum(sample).over(series_window).alias(f"n_{sample}")
                for sample in "ab"
            ],
        )
    )
    band_window = Window.partitionBy(series_col, "band").orderBy("value")
    cdf_a, cdf_b = (
        F.try_divide(F.col(f"{s}_below") + F.sum(s).over(band_window), f"n_{s}")
        for s in "ab"
    )
    next_value = F.coalesce(
        F.lead("value").over(band_window), "next_band_value", "value"
    )
    return (
        value_counts.join(band_offsets, [series_col, "band"])
        .withColumns({"gap": F.abs(cdf_a - cdf_b), "span": next_value - F.col("value")})
        .groupBy(series_col, "n_a", "n_b")
        .agg(
            F.max("gap").alias("max_gap"),
            F.sum(F.col("gap") * F.col("span")).alias("area_gap"),
        )
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    """Apply a cumulative row frame. Without ties, it is equivalent to the default range frame but faster."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _score_band(score: Column) -> Column:
    """Map a score to a log-scale band index that is monotonically non-decreasing in the score."""
    magnitude = F.floor(
        (F.log2(F.abs(score)) - _SMALLEST_EXPONENT) * BANDS_PER_DOUBLING
    )
    return F.when(score > 0, magnitude).when(score < 0, -magnitude).otherwise(0)


def roc_summary(
    df: DataFrame, group_by: Sequence[str], score_col: str, is_positive: Column
) -> DataFrame:
    """Compute each group's positive and negative counts, sensitivity and specificity at score > 0, and `auc`.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as
    half. Pairs are never materialized: rows are aggregated by score, pairs are counted within each score
    band, and cross-band pairs are derived from the band totals.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    band_window = _cumulative_window(
        Window.partitionBy("band", *group_by).orderBy(score_col)
    )
    cross_band_window = Window.partitionBy(*group_by).orderBy("band")
    band_totals = (
        df.groupBy(*group_by, score_col)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
        .withColumn("band", _score_band(F.col(score_col)))
        .withColumn(
            "won", positives * (F.sum(negatives).over(band_window) - negatives / 2)
        )
        .groupBy(*group_by, "band")
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "won")])
    )
    cross_band_concordant = positives.cast("double") * (
        F.sum(negatives).over(cross_band_window) - negatives
    )
    return (
        band_totals.withColumn("won", F.col("won") + cross_band_concordant)
        .groupBy(*group_by)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            F.try_divide(
                sum_where(F.col("band") > 0, positives), F.sum(positives)
            ).alias("sensitivity"),
            F.try_divide(
                sum_where(F.col("band") <= 0, negatives), F.sum(negatives)
            ).alias("specificity"),
            F.try_divide(
                F.sum("won"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )
