"""Helpers for adding DataFrame columns from Spark SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Always true, but the optimizer treats it as nondeterministic.
_OPTIMIZER_BARRIER = "spark_partition_id() >= 0"


def to_aliased_columns(**exprs: str | Column) -> list[Column]:
    """Return one aliased column per expression, for use in ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def derive(df: DataFrame, /, **exprs: str | Column) -> DataFrame:
    """Return ``df`` with one new column per expression."""
    return df.select("*", *to_aliased_columns(**exprs))


def derive_once(df: DataFrame, /, **exprs: str | Column) -> DataFrame:
    """Like :func:`derive`, but evaluate each expression at most once per row.

    The optimizer inlines deterministic expressions into downstream filters and even into array
    lambdas, where they are re-evaluated for every element. It does not inline nondeterministic ones.
    """
    guarded_exprs = {
        name: (
            f"if({_OPTIMIZER_BARRIER}, {expr}, NULL)"
            if isinstance(expr, str)
            else when(F.expr(_OPTIMIZER_BARRIER), expr)
        )
        for name, expr in exprs.items()
    }
    return derive(df, **guarded_exprs)
