"""Numeric expressions that safely handle nulls, NaN, infinities and very large values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def all_finite(values: Column) -> Column:
    """Check whether an array is non-empty and contains only finite values. Never returns null.

    Uses `array_contains` because `forall` would disable whole-stage code generation. It returns null
    when there is no match and the array contains a null, so null elements are rejected as well.
    """
    no_negative_inf = ~F.array_contains(values, F.lit(-math.inf).cast("float"))
    return F.coalesce(no_negative_inf & (F.array_max(values) < math.inf), F.lit(False))


def is_finite_vector(values: Column, *lengths: int) -> Column:
    """Check whether an array has one of the given lengths and only finite values. Never returns null."""
    return F.array_size(values).isin(*lengths) & all_finite(values)


def vector_validation_error(values: Column, *lengths: int) -> Column:
    """Return why an array fails `is_finite_vector` ('missing', 'wrong_length' or 'not_finite'), or null if valid."""
    return (
        F.when(values.isNull(), "missing")
        .when(~F.array_size(values).isin(*lengths), "wrong_length")
        .when(~all_finite(values), "not_finite")
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percentage change from a baseline, or null if the baseline is 0."""
    return F.try_divide(100 * (value - baseline), baseline)


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def population_std(value: Column) -> Column:
    """Return the population standard deviation of a group, or exactly 0 if its values are constant.

    Merging partial aggregates can leave a rounding error of about 1e-17, which must not be treated as real variation.
    """
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))
