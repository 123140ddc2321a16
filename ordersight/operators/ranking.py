"""Ranking, top-k and row-to-row differences over grouped results.

Top-k by rank uses a global window filtered on the rank, which Spark plans
with a per-partition group limit before the single-partition exchange, so
only about k rows per partition move. A full ranking of every row instead
counts rows per distinct sort key: the rank of a key is one plus the rows of
all better keys, computed on the table of distinct keys and joined back, so
no task ever holds all ranked rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_column(name: str, descending: bool) -> Column:
    """Sort expression with nulls last in both directions."""
    return F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_last()


def rank_within_top(df: DataFrame, order: Sequence[tuple[str, bool]], k: int, rank_col: str = "_rank") -> DataFrame:
    """Rows whose SQL RANK() under `order` is at most k; ties share a rank and may exceed k."""
    w = Window.orderBy(*[order_column(c, d) for c, d in order])
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_bottom(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    k: int = 10,
    tag_col: str = "performance_group",
    tags: tuple[str, str] = ("TOP", "BOTTOM"),
) -> DataFrame:
    """Rows ranked within k from each end, tagged; a row may be in both groups.

    The bottom end reverses every sort direction. Each end is ranked on its
    own so that both keep the per-partition rank limit.
    """
    reverse = [(c, not d) for c, d in order]
    top = rank_within_top(df, order, k).drop("_rank").withColumn(tag_col, F.lit(tags[0]))
    bottom = rank_within_top(df, reverse, k).drop("_rank").withColumn(tag_col, F.lit(tags[1]))
    return top.unionByName(bottom)


def global_ranks(df: DataFrame, orders: Mapping[str, Sequence[tuple[str, bool]]]) -> DataFrame:
    """Add one SQL RANK() column per named order, without gathering rows into one task.

    Every order must sort on the same columns (directions may differ, as for
    a ranking from the top and from the bottom). Rows are counted once per
    distinct sort key; each rank is one plus the rows of all better keys,
    accumulated by a window over the distinct keys only, whose number is
    bounded by the values the keys can take (for rounded metrics, a fixed
    grid). The ranked keys are joined back to the rows once.
    """
    column_sets = {frozenset(c for c, _ in order) for order in orders.values()}
    if len(column_sets) != 1:
        raise ValueError("all orders must sort on the same columns")
    cols = [c for c, _ in next(iter(orders.values()))]
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    ranks = []
    for rank_col, order in orders.items():
        w = Window.orderBy(*[order_column(c, d) for c, d in order]).rowsBetween(Window.unboundedPreceding, -1)
        ranks.append((F.coalesce(F.sum("_n").over(w), F.lit(0)) + F.lit(1)).cast("int").alias(rank_col))
    ranked = counts.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *ranks)
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return df.join(ranked, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def global_rank(df: DataFrame, order: Sequence[tuple[str, bool]], rank_col: str) -> DataFrame:
    """Add SQL RANK() over the whole frame; see `global_ranks`."""
    return global_ranks(df, {rank_col: order})


def top_k(df: DataFrame, order: Sequence[tuple[str, bool]], k: int, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The first k rows under `order`, ties at the cut broken by `tie_keys`."""
    return df.orderBy(*[order_column(c, d) for c, d in order], *[F.col(t).asc_nulls_last() for t in tie_keys]).limit(k)


def lag_difference(df: DataFrame, col: str, order_by: str, out_col: str, digits: int = 1) -> DataFrame:
    """Value minus the previous row's value under `order_by` (nulls last), rounded; null first.

    Meant for small results such as one row per category.
    """
    w = Window.orderBy(F.col(order_by).asc_nulls_last())
    return df.withColumn(out_col, F.round(F.col(col) - F.lag(col).over(w), digits))
