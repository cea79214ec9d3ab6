"""Grade validation, name lookup and ordinal encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeflow.constants import GRADE_NAMES, GRADES, THRESHOLDS
from gradeflow.functions.numeric import total


def is_valid_grade(value: Column) -> Column:
    """Check whether a value is one of the five grades. Never returns null and supports predicate pushdown."""
    return value.isNotNull() & value.between(GRADES[0], GRADES[-1])


def explode_grades() -> Column:
    """Generate one row per grade."""
    return F.explode(F.sequence(F.lit(GRADES[0]), F.lit(GRADES[-1])))


def grade_name(grade: Column) -> Column:
    """Return the name of a grade, or null if the grade is invalid."""
    return F.get(F.lit(list(GRADE_NAMES)), grade)


def encode_thresholds(grade: Column) -> Column:
    """Encode a grade as one 0/1 flag per threshold (grade >= threshold), e.g. 2 becomes [1, 1, 0, 0]."""
    return F.array(*[(grade >= threshold).cast("int") for threshold in THRESHOLDS])


def decode_thresholds(flags: Column) -> Column:
    """Decode hard or soft threshold flags into a grade by counting the values above 0.5."""
    return total((F.get(flags, i) > 0.5).cast("int") for i in range(len(THRESHOLDS)))
