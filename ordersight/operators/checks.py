"""Integrity checks of a star schema: primary keys, foreign keys, null keys, counts.

Spark tables do not enforce keys, so the checks run as aggregates and
anti-joins before anything is loaded. Each key is counted with a partial
aggregation, so a hot key costs one buffer per task rather than a skewed join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.schemas import FOREIGN_KEYS, STAR_TABLES, primary_key


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union of frames with the same column names, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(c) -> F.Column:
    """A key value as text; integers print in plain decimal."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def primary_key_violations(table: str, df: DataFrame, key: str | None = None) -> DataFrame:
    """Key values of one table that are null or held by two or more rows."""
    key = key or primary_key(table)
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counted.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table).alias("table_name"), key_text(key).alias("key_value"), "row_count")


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every primary-key violation of the star tables: (table_name, key_value, row_count)."""
    return union_all([primary_key_violations(t, tables[t]) for t in STAR_TABLES if t in tables])


def _dimension_keys(tables: Mapping[str, DataFrame], dim: str, key: str) -> DataFrame:
    return tables[dim].select(F.col(key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()


def unmatched_foreign_keys(fact: DataFrame, fk: str, dim_keys: DataFrame) -> DataFrame:
    """Non-null values of one fact column with no equal key in the dimension, with row counts."""
    held = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("row_count"))
    missing = held.join(dim_keys, held[fk] == dim_keys["_dim_key"], "left_anti")
    return missing.select(F.lit(fk).alias("fk_column"), key_text(fk).alias("key_value"), "row_count")


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fact foreign-key values missing from their dimensions: (fk_column, key_value, row_count)."""
    fact = tables["fact_orders"]
    return union_all(
        [unmatched_foreign_keys(fact, fk, _dimension_keys(tables, dim, key)) for fk, (dim, key) in FOREIGN_KEYS.items()]
    )


def check_null_keys(fact: DataFrame) -> DataFrame:
    """Null count of each fact foreign key, one row per key column, in one pass."""
    counts = fact.agg(*[F.count_if(F.col(fk).isNull()).alias(fk) for fk in FOREIGN_KEYS])
    rows = F.array(*[F.struct(F.lit(fk).alias("fk_column"), F.col(fk).alias("null_count")) for fk in FOREIGN_KEYS])
    return counts.select(F.inline(rows))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each star table, every row counted."""
    return union_all(
        [
            tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in STAR_TABLES
            if t in tables
        ]
    )


def fact_violation_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of the fact and how many break a key, each row counted once.

    A row breaks a key when its order id is null or shared, or when a non-null
    foreign key is absent from its dimension. The foreign-key
    values without a match are found first, from one row for each value; there
    are usually none, and the joins flag only the rows that hold one. Then one
    aggregation per order id decides whether all its rows count (the id is
    null or shared) or only its rows with a bad foreign key.
    """
    fact = tables["fact_orders"]
    pk = primary_key("fact_orders")
    flagged = fact.select(pk, *FOREIGN_KEYS)
    bad_fk = F.lit(False)
    for i, (fk, (dim, key)) in enumerate(FOREIGN_KEYS.items()):
        keys = _dimension_keys(tables, dim, key)
        held = fact.where(F.col(fk).isNotNull()).select(F.col(fk).alias(f"_m{i}")).distinct()
        missing = held.join(keys, held[f"_m{i}"] == keys["_dim_key"], "left_anti")
        flagged = flagged.join(missing, flagged[fk] == missing[f"_m{i}"], "left")
        bad_fk = bad_fk | F.col(f"_m{i}").isNotNull()
    per_id = flagged.groupBy(pk).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(bad_fk).alias("_bad_fk"))
    shared = F.col(pk).isNull() | (F.col("_rows") > 1)
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("staged_rows"),
        F.coalesce(F.sum(F.when(shared, F.col("_rows")).otherwise(F.col("_bad_fk"))), F.lit(0)).alias("key_violations"),
    )


def dimension_violation_count(table: str, df: DataFrame) -> DataFrame:
    """Rows of a dimension and how many have a null or shared key, every copy counted."""
    key = primary_key(table)
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    shared = F.col(key).isNull() | (F.col("_rows") > 1)
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("staged_rows"),
        F.coalesce(F.sum(F.when(shared, F.col("_rows"))), F.lit(0)).alias("key_violations"),
    )


def key_violation_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, staged_rows, key_violations) for the six star tables."""
    frames = []
    for t in STAR_TABLES:
        counted = fact_violation_count(tables) if t == "fact_orders" else dimension_violation_count(t, tables[t])
        frames.append(
            counted.select(
                F.lit(t).alias("table_name"),
                F.col("staged_rows").cast("long"),
                F.col("key_violations").cast("long"),
            )
        )
    return union_all(frames)


def courier_attribute_drift(cleaned: DataFrame) -> DataFrame:
    """Couriers whose rows hold more than one (age, rating, vehicle condition) combination.

    The courier dimension keeps only the first combination; this shows what
    it hides. Columns: courier_id, orders (all its rows), variants (2 or more).
    """
    combo = F.struct("courier_age", "courier_rating", "vehicle_condition")
    return (
        cleaned.groupBy("courier_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct(combo).alias("variants"))
        .where(F.col("variants") > 1)
    )
