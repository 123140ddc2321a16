"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conditional_count(predicate: Column) -> Column:
    """Number of rows where the predicate is true (null counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def exact_sum(c: Column | str) -> Column:
    """Sum of the values as decimals, the same in any order of the rows."""
    return F.sum(_c(c).try_cast("decimal(28,10)"))


def rounded_mean(c: Column | str, digits: int = 1) -> Column:
    """Mean of the non-null values rounded half away from zero; a double.

    Summed as decimals of ten places, so a mean at a rounding tie doesn't
    depend on the order of the rows.
    """
    return F.round(F.try_divide(exact_sum(c), F.count(_c(c).try_cast("decimal(28,10)"))), digits).cast("double")


def sla_rate(flag: Column | str, digits: int = 1) -> Column:
    """100 * sum(flag) / all rows, rounded half away from zero; a double."""
    return F.round(F.lit(100.0) * F.sum(_c(flag)).cast("double") / F.count(F.lit(1)), digits)


def partial_sums() -> list[Column]:
    """Orders, minutes and on-time orders of a group, to be added up by `report_measures`."""
    return [
        F.count(F.lit(1)).alias("_orders"),
        exact_sum("delivery_minutes").alias("_minutes"),
        F.count(F.col("delivery_minutes").try_cast("decimal(28,10)")).alias("_timed"),
        F.sum("is_on_time").alias("_on_time"),
    ]


def report_measures(orders: str, minutes: str, share: str) -> list[Column]:
    """Order count, average minutes and SLA share from rows of `partial_sums`."""
    return [
        F.sum("_orders").alias(orders),
        F.round(F.try_divide(F.sum("_minutes"), F.sum("_timed")), 1).cast("double").alias(minutes),
        F.round(F.lit(100.0) * F.sum("_on_time") / F.sum("_orders"), 1).alias(share),
    ]
