"""Flag and aggregate expressions with the data types used by the published tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def flag(condition: Column | str) -> Column:
    """Return 1 if the condition (a Column or SQL string) is true, and 0 if it is false or null."""
    if isinstance(condition, str):
        return F.expr(f"if({condition}, 1, 0)")
    return F.when(condition, 1).otherwise(0)


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the ``MONEY`` type, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def total_money(amount: Column | str) -> Column:
    """Sum a revenue column as ``MONEY``, defaulting to 0."""
    return to_money(F.sum(amount))


def total_units(quantity: Column | str) -> Column:
    """Sum a quantity column, defaulting to 0."""
    return F.coalesce(F.sum(quantity), F.lit(0))


def sales_totals() -> list[Column]:
    """Return the ``quantity`` and ``nsr`` (net sales revenue) sums for grouped sales lines."""
    return [total_units("quantity").alias("quantity"), total_money("nsr").alias("nsr")]
