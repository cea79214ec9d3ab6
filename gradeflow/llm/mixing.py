"""Sample a corpus to match target distributions over several columns by raking (Deming and Stephan, 1940).

Tokens are summed per cell, e.g. one combination of source, language and topic. Cell weights are rescaled
iteratively, one column at a time, until the expected sample meets all targets. The weight, capped at 1, is
then a document's sampling probability. Quotas and weights are columns of the cell table, so column cardinality
is unbounded and each iteration over all columns is a single query.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from gradeflow.functions.draws import KeyedRandom
from gradeflow.llm.columns import or_empty, unpack_result
from gradeflow.llm.tables import LookupTable, new_scratch_path, stored
from gradeflow.operators import joins
from gradeflow.sources.output import create_small_dataframe

# Raking has converged once an iteration increases no probability by more than this fraction of the tolerance.
_AT_REST = 0.01
_NAMED_MISSES = 10
_WHOLE = "whole"


@dataclass(frozen=True)
class SmoothedTarget:
    """A target proportional to each value's token count raised to `exponent`: 1 preserves the mix, 0 is uniform.

    `within` names an earlier target column. Each of its quotas is then split among the values that co-occur with it,
    so the two targets cannot conflict, however strongly the columns are correlated.
    """

    exponent: float
    within: str | None = None


# Unnormalized weights by value, or a rule that derives them. Values missing from the mapping get zero weight.
Target = Mapping[str, float] | SmoothedTarget


@dataclass(frozen=True)
class _Margin:
    """A raking margin: document column `name`, cell column `key`, and the key of the `parent` whose quotas it splits."""

    name: str
    key: str
    target: Target
    parent: str


def _quota(key: str) -> Column:
    return F.col(f"quota_of_{key}")


def _filter_target_cells(cells: DataFrame, margin: _Margin) -> DataFrame:
    """Filter to the cells included in the margin's target. Explicit weights are added as `share_of_<key>`."""
    if isinstance(margin.target, SmoothedTarget):
        return cells
    if not all(0 <= weight < math.inf for weight in margin.target.values()):
        raise ValueError("target weights must be finite and not negative")
    records = [
        {"value": str(value), "share": float(weight)}
        for value, weight in margin.target.items()
        if weight
    ]
    shares = create_small_dataframe(
        cells.sparkSession, records, "value string, share double"
    )
    return cells.join(
        F.broadcast(shares.toDF(margin.key, f"share_of_{margin.key}")), margin.key
    )


class _CellTable:
    """The materialized cell table. Totals use window functions if it fits in one task, and salted joins otherwise."""

    def __init__(self, df: DataFrame, count: int):
        self._fits_one_task = count <= joins.BROADCAST_ROWS
        self.rows = df.coalesce(1) if self._fits_one_task else df

    def with_totals(self, df: DataFrame, key: str, **totals: Column) -> DataFrame:
        """Add the aggregates `totals`, grouped by `key`, to each row of `df`, which must derive from this table."""
        if self._fits_one_task:
            return df.withColumns(
                {
                    name: total.over(Window.partitionBy(key))
                    for name, total in totals.items()
                }
            )
        totals_by_key = df.groupBy(key).agg(
            *(total.alias(name) for name, total in totals.items())
        )
        margin_keys = [column for column in df.columns if column.startswith("margin_")]
        return joins.salted_join(
            df.drop(*totals),
            totals_by_key,
            [key],
            spread_by=margin_keys,
            keys_like=self.rows,
        )

    def replace(self, df: DataFrame, *metrics: Column) -> list:
        """Materialize `df` as the new table and return the `metrics` observed during the write."""
        observation = Observation()
        aliased_metrics = (metric.alias(str(i)) for i, metric in enumerate(metrics))
        df = stored(df.observe(observation, *aliased_metrics), "cells")
        self.rows = df.coalesce(1) if self._fits_one_task else df
        return [observation.get[str(i)] for i in range(len(metrics))]


def _allocate_quotas(cells: _CellTable, margin: _Margin) -> None:
    """Add a margin's quotas by splitting its parent's by target weight, redistributing any value's shortfall."""
    supply = F.col("supply")
    level = F.col("level")
    is_smoothed = isinstance(margin.target, SmoothedTarget)
    share = (
        supply**margin.target.exponent
        if is_smoothed
        else F.col(f"share_of_{margin.key}")
    )
    is_exhausted = supply <= share * level
    df = cells.with_totals(
        cells.rows, margin.key, supply=F.sum("tokens"), n_cells=F.count("*")
    )
    df = df.withColumn("level", F.lit(0.0))
    newly_exhausted = True
    # Water-filling: raise the tokens per unit of weight until no more values are exhausted.
    while newly_exhausted:
        exhausted_tokens = F.sum(F.when(is_exhausted, F.col("tokens")).otherwise(0))
        remaining_share = F.sum(F.when(~is_exhausted, share / F.col("n_cells")))
        next_level = F.greatest(
            level, (_quota(margin.parent) - F.col("supplied")) / F.col("unserved")
        )
        df = (
            cells.with_totals(
                df, margin.parent, supplied=exhausted_tokens, unserved=remaining_share
            )
            .withColumns({"was_exhausted": is_exhausted, "level": next_level})
            .withColumn(f"quota_of_{margin.key}", F.least(supply, share * level))
        )
        (newly_exhausted,) = cells.replace(
            df, F.count_if(is_exhausted & ~F.col("was_exhausted"))
        )
        df = cells.rows


def _probability(weight: str = "weight") -> Column:
    return F.least(weight, F.lit(1.0))


def _relative_quota_error(quota: Column) -> Column:
    return F.zeroifnull(F.abs(F.try_divide(quota, "expected") - 1))


def _sweep(cells: _CellTable, margins: Sequence[_Margin]) -> list[float]:
    """Fit each margin once, in reverse order. Return the maximum relative quota error and probability increase."""
    weight = F.col("weight")
    tokens = F.col("tokens")
    expected = F.col("expected")
    # Cells already capped at probability 1 cannot contribute more tokens.
    totals = {
        "expected": F.sum(tokens * _probability()),
        "from_open": F.sum(F.when(weight < 1, tokens * weight)),
    }
    df = cells.rows.withColumns({"last_weight": weight, "miss": F.lit(0.0)})
    for margin in reversed(margins):
        quota = _quota(margin.key)
        upscale_factor = 1 + F.zeroifnull(F.try_divide(quota - expected, "from_open"))
        fitted_weight = weight * F.when(quota < expected, quota / expected).otherwise(
            upscale_factor
        )
        df = cells.with_totals(df, margin.key, **totals)
        df = df.withColumns(
            {
                "weight": fitted_weight,
                "miss": F.greatest("miss", _relative_quota_error(quota)),
            }
        )
    relative_increase = F.try_divide(_probability(), _probability("last_weight")) - 1
    return cells.replace(df, F.max("miss"), F.zeroifnull(F.max(relative_increase)))


def _warn_on_missed_quotas(
    cells: DataFrame, margins: Sequence[_Margin], tolerance: float
) -> None:
    """Write all values that miss their quota to Parquet, and warn with the path and the largest errors."""
    totals = (
        cells.groupBy(
            F.lit(margin.name).alias("column"), F.col(margin.key).alias("value")
        ).agg(
            F.max(_quota(margin.key)).alias("quota"),
            F.sum(F.col("tokens") * _probability()).alias("expected"),
        )
        for margin in margins
    )
    missed = (
        reduce(DataFrame.union, totals)
        .withColumn("miss", _relative_quota_error(F.col("quota")))
        .filter(F.col("miss") > tolerance)
    )
    path = new_scratch_path(cells.sparkSession, "missed-targets")
    missed.write.parquet(path)
    missed = cells.sparkSession.read.schema(missed.schema).parquet(path)
    if worst_rows := missed.orderBy(F.desc("miss"), "column", "value").take(
        _NAMED_MISSES
    ):
        details = "; ".join(
            f"{row.column} {row.value!r} gets {row.expected:g} of {row.quota:g} tokens"
            for row in worst_rows
        )
        warnings.warn(
            f"{missed.count()} targets are missed, because they contradict others. "
            f"All are listed in {path}. The worst: {details}",
            stacklevel=4,
        )


def _rake(
    df: DataFrame, margins: Sequence[_Margin], keep_share: float, tolerance: float
) -> DataFrame:
    """Compute the `weight` of every cell included in the targets by iterative proportional fitting."""
    (total_tokens,) = df.agg(F.zeroifnull(F.sum("tokens"))).first()
    df = reduce(_filter_target_cells, margins, df).withColumn("weight", F.lit(1.0))
    n_cells, eligible_tokens = df.agg(F.count("*"), F.sum("tokens")).first()
    if not n_cells:
        return df
    token_budget = F.lit(float(min(keep_share * total_tokens, eligible_tokens)))
    cells = _CellTable(df.withColumn(f"quota_of_{_WHOLE}", token_budget), n_cells)
    for margin in margins:
        _allocate_quotas(cells, margin)
    # All probabilities start at 1, so the first iteration cannot increase any of them.
    max_error = _sweep(cells, margins)[0]
    max_increase = math.inf
    while max_error > tolerance and max_increase > _AT_REST * tolerance:
        max_error, max_increase = _sweep(cells, margins)
    if max_error > tolerance and not all(
        isinstance(margin.target, SmoothedTarget) for margin in margins
    ):
        _warn_on_missed_quotas(cells.rows, margins, tolerance)
    return cells.rows


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target],
    *,
    keep_share: float,
    seed: int = 0,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return every row with its raked `weight`, sampling `probability` and a `selected` flag.

    `targets` specifies the columns to balance. The sample is expected to contain `keep_share` of the total `n_tokens`.
    Raking iterates until every target is met within the relative `tolerance` or the probabilities converge.
    Sampling is without replacement, so a value with too few tokens is kept in full and its shortfall is
    redistributed. Selection is determined by a hash of `seed` and `doc_id`.

    Targets can conflict, e.g. when a language occurs in only one source. The first column's targets are still
    met in that case. If every target is a `SmoothedTarget`, the later ones are relaxed to what is feasible; if any
    has explicit weights, a warning lists the values that miss their quota.

    Null values are treated as empty strings, and null or negative token counts as 0. Rows with no tokens are sampled
    like the rest of their cell. Duplicate rows all count and share one random draw, as do rows with a null doc_id.
    Other columns pass through unless an output column has the same name. Empty input yields empty output.
    """
    if not targets or not 0 < keep_share <= 1 or tolerance < 1e-12:
        raise ValueError(
            "there must be a target, keep_share must lie in (0, 1], and tolerance be at least 1e-12"
        )
    keys = {None: _WHOLE}
    margins = []
    key_exprs = {_WHOLE: F.lit("")}
    for i, (name, target) in enumerate(targets.items()):
        within = getattr(target, "within", None)
        value = or_empty(F.col(name).cast("string"))
        if within not in keys:
            raise ValueError(
                f"{within} must have a target that comes before that of {name}"
            )
        keys[name] = f"margin_{i}"
        margins.append(_Margin(name, keys[name], target, keys[within]))
        key_exprs[keys[name]] = (
            F.to_json(F.array(key_exprs[keys[within]], value)) if within else value
        )
    key_columns = [expr.alias(key) for key, expr in key_exprs.items()]
    doc_tokens = docs.select(
        *key_columns, F.greatest("n_tokens", F.lit(0)).cast("long").alias("tokens")
    )
    cells = stored(
        doc_tokens.groupBy(*key_exprs).agg(F.sum("tokens").alias("tokens")), "cells"
    )
    weights = LookupTable(
        _rake(cells, margins, keep_share, tolerance).select(*key_exprs, "weight"),
        *key_exprs,
    )

    keyed_docs = docs.select(F.struct("*").alias("row"), *key_columns)
    result = F.struct(F.zeroifnull("cell.weight").alias("weight"))
    weighted_docs = weights.attach(
        keyed_docs, "cell", ["row.doc_id", "row.n_tokens"]
    ).withColumn("result", result)
    is_selected = KeyedRandom(seed, "doc_id").uniform("mix") < _probability()
    return unpack_result(weighted_docs).withColumns(
        {"probability": _probability(), "selected": is_selected}
    )
