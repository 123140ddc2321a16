"""The typed warehouse: six Parquet catalog tables in one database.

Spark's Parquet tables do not enforce keys, so loading is guarded by the key
checks in `ordersight.operators.checks`; this module only creates, fills,
lists and queries the tables.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.numbers import round_half_even
from ordersight.schemas import STAR_TABLES, WAREHOUSE_TABLES, warehouse_ddl

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def warehouse_create(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if needed, then drop and recreate the six empty typed tables."""
    db = _checked(database)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    for table in STAR_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{table}")
        spark.sql(f"CREATE TABLE {db}.{table} ({warehouse_ddl(table)}) USING parquet")


def declared_columns(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the six warehouse tables as the catalog declares them."""
    db = _checked(database)
    rows = []
    for table in STAR_TABLES:
        for position, field in enumerate(spark.table(f"{db}.{table}").schema.fields, start=1):
            rows.append((table, position, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def _typed(table: str, columns: Sequence[str]) -> dict[str, tuple[Column, str]]:
    """Each declared column's source value and type, bound by position; fact minutes are whole, rounded half to even."""
    declared = WAREHOUSE_TABLES[table]
    if len(columns) != len(declared):
        raise ValueError(f"{table}: {len(columns)} columns, {len(declared)} declared")
    values = {}
    for source, (name, dtype) in zip(columns, declared, strict=True):
        whole = table == "fact_orders" and name == "delivery_minutes"
        values[name] = (round_half_even(F.col(source).cast("double"), 0) if whole else F.col(source), dtype)
    return values


def to_warehouse_types(table: str, df: DataFrame) -> DataFrame:
    """Bind columns by position and cast to the declared types; decimals keep their declared scale.

    A value that its type can't hold, such as a distance of 12,000 km in
    decimal(6,2), becomes null.
    """
    return df.select(*(c.try_cast(dtype).alias(name) for name, (c, dtype) in _typed(table, df.columns).items()))


def misfits(table: str, columns: Sequence[str]) -> dict[str, Column]:
    """For each declared column, whether a row's value doesn't fit its type."""
    return {name: c.isNotNull() & c.try_cast(dtype).isNull() for name, (c, dtype) in _typed(table, columns).items()}


def warehouse_insert(spark: SparkSession, database: str, tables: Mapping[str, DataFrame], append: bool = False) -> dict[str, int]:
    """Insert typed rows, dimensions before the fact, replacing the tables' content or adding to it.

    Returns how many values of each table didn't fit their type and are null
    now, counted while writing.
    """
    db, lost = _checked(database), {}
    for table in STAR_TABLES:
        if table in tables:
            counted, df = Observation(), tables[table]
            unfit = reduce(lambda a, b: a + b, (F.count_if(c) for c in misfits(table, df.columns).values()))
            df = df.observe(counted, unfit.alias("lost"))
            to_warehouse_types(table, df).write.insertInto(f"{db}.{table}", overwrite=not append)
            lost[table] = counted.get["lost"]
    return lost


def warehouse_list(spark: SparkSession, database: str) -> DataFrame:
    """Names of the database's tables, temporary views excluded."""
    db = _checked(database)
    return spark.sql(f"SHOW TABLES IN {db}").where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))


def warehouse_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """One stored warehouse table."""
    return spark.table(f"{_checked(database)}.{_checked(table)}")


def warehouse_query(spark: SparkSession, database: str, sql: str) -> DataFrame:
    """Answer ad-hoc SQL that names the warehouse's tables; the session's current database stays."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_checked(database))
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)
