"""Prevent the optimizer from evaluating expensive expressions more than once."""

from pyspark.sql import DataFrame


def compute_once(input_df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive SQL expressions as columns that Spark evaluates once per row.

    The optimizer inlines a projected expression at every reference in downstream filters.
    Wrapping the expressions in a generator acts as an optimization barrier and prevents this.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return input_df.selectExpr("*", f"inline(array(struct({fields})))")
