"""Helpers for operators implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from earshot.cluster.joins import quoted

# A word is a run of non-whitespace characters. Java regexes only recognize ASCII whitespace.
WORD = r"\S+"


def words_of(text: Column) -> Column:
    """Split text into an ordered array of words. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it.

    Spark's subexpression elimination does not apply inside lambda functions, so the value would
    otherwise be recomputed for each element.
    """
    return transform(array(value), lambda x: body(x))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum an array's elements using an accumulator of type `data_type`."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, or 0 if both are 0."""
    return numerator / greatest(denominator, lit(1))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Using a generator prevents a downstream filter from making Spark evaluate the struct twice.
    """
    expanded = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    other_cols = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, expanded)
