"""Quadratic weighted kappa (Cohen, 1968) as a mergeable aggregate."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def kappa_from_sums(
    n: Column, sum_x: Column, sum_y: Column, sum_xy: Column, sum_squares: Column
) -> Column:
    """Compute kappa between ratings x and y from five sums, where `sum_squares` is the sum of x * x + y * y.

    With quadratic weights, both observed and expected disagreement expand into these sums, so no
    confusion matrix is needed. Products use double precision to avoid bigint overflow. Equal
    products still cancel exactly: the result is 0 if one rating is constant, and null if both
    are the same constant.
    """
    count = n.cast("double")
    chance_term = sum_x.cast("double") * sum_y
    return F.try_divide(
        2 * (count * sum_xy - chance_term), count * sum_squares - 2 * chance_term
    )


def quadratic_kappa(x: Column, y: Column, count: Column) -> Column:
    """Aggregate two ratings into kappa, weighting each row by its image `count`. Null counts are ignored."""
    return kappa_from_sums(
        F.sum(count),
        F.sum(count * x),
        F.sum(count * y),
        F.sum(count * x * y),
        F.sum(count * (x * x + y * y)),
    )


def retention_percent(in_domain: Column, cross_domain: Column) -> Column:
    """Return cross-domain kappa as a percentage of in-domain kappa, or null if in-domain kappa is 0."""
    return F.try_divide(100 * cross_domain, in_domain)
