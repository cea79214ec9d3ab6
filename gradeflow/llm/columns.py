"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate an expression inside an array function's lambda for every element.
    """
    return F.transform(F.array(value), func)[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a literal of the given type from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the `result` struct as columns, replacing existing columns of the same name."""
    return unpack_result(df.select(F.struct("*").alias("row"), result.alias("result")))


def unpack_result(df: DataFrame) -> DataFrame:
    """Flatten the `row` and `result` structs into columns. `result` takes precedence on name collisions."""
    fields = {
        name.lower(): F.col(struct)[name].alias(name)
        for struct in ("row", "result")
        for name in df.schema[struct].dataType.names
    }
    return df.select(*fields.values())
