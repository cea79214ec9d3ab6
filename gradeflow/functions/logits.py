"""Predictions, probabilities and losses from the logits of ordinal and five-class models.

Logit arrays have a small, fixed length, so the expressions are unrolled element by element.
Unlike higher-order functions, unrolled expressions support whole-stage code generation.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeflow.constants import GRADES, THRESHOLDS
from gradeflow.functions.numeric import softplus, total

ORDINAL_WIDTH = len(THRESHOLDS)
CLASS_WIDTH = len(GRADES)
LOGIT_WIDTHS = (ORDINAL_WIDTH, CLASS_WIDTH)


def _unpack_logits(logits: Column, width: int) -> list[Column]:
    return [F.get(logits, i).cast("double") for i in range(width)]


def _threshold_flags(logits: Column) -> list[Column]:
    return [F.get(logits, i) > 0 for i in range(ORDINAL_WIDTH)]


def _shifted_exponentials(logits: Column) -> list[Column]:
    max_logit = F.array_max(logits).cast("double")
    return [F.exp(logit - max_logit) for logit in _unpack_logits(logits, CLASS_WIDTH)]


def ordinal_prediction(logits: Column) -> Column:
    """Predict the grade by counting positive logits in any position, e.g. signs (+, -, +, -) give grade 2."""
    return total(flag.cast("int") for flag in _threshold_flags(logits))


def class_prediction(logits: Column) -> Column:
    """Predict the grade as the argmax of the logits, choosing the lowest grade on ties."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def prediction(logits: Column) -> Column:
    """Predict the grade, inferring the model type (ordinal or five-class) from the number of logits."""
    is_ordinal = F.array_size(logits) == ORDINAL_WIDTH
    return F.when(is_ordinal, ordinal_prediction(logits)).otherwise(
        class_prediction(logits)
    )


def is_rank_consistent(logits: Column) -> Column:
    """Check that threshold predictions are monotonic, i.e. no positive prediction follows a negative one."""
    return reduce(
        operator.and_,
        [lower | ~higher for lower, higher in pairwise(_threshold_flags(logits))],
    )


def threshold_probabilities(logits: Column) -> Column:
    """Return the sigmoid of each ordinal logit."""
    return F.array(
        *[1 / (1 + F.exp(-logit)) for logit in _unpack_logits(logits, ORDINAL_WIDTH)]
    )


def class_probabilities(logits: Column) -> Column:
    """Return the softmax of five-class logits."""
    exponentials = _shifted_exponentials(logits)
    normalizer = total(exponentials)
    return F.array(*[exponential / normalizer for exponential in exponentials])


def confidence(logits: Column) -> Column:
    """Return the maximum softmax probability."""
    return 1 / total(_shifted_exponentials(logits))


def cross_entropy(logits: Column, grade: Column) -> Column:
    """Return the negative log softmax probability of the true grade, without clipping."""
    logit_gap = F.array_max(logits).cast("double") - F.get(logits, grade)
    return logit_gap + F.log(total(_shifted_exponentials(logits)))


def binary_cross_entropy(
    logits: Column,
    grade: Column,
    positive_weights: Sequence[float] = (1.0,) * ORDINAL_WIDTH,
) -> Column:
    """Return the mean binary cross-entropy over the four thresholds. Weights apply where grade >= threshold."""
    losses = []
    for threshold, logit, weight in zip(
        THRESHOLDS, _unpack_logits(logits, ORDINAL_WIDTH), positive_weights
    ):
        is_positive = grade >= threshold
        loss = softplus(F.when(is_positive, -logit).otherwise(logit))
        losses.append(loss * F.when(is_positive, float(weight)).otherwise(1.0))
    return total(losses) / ORDINAL_WIDTH
