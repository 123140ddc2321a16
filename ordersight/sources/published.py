"""A warehouse in versions: readers see the last one published, whole, while the next is written.

Each version has a folder of its own. A small table lists the published ones.
It gets its new row last, in one file that appears at once, so readers switch
to all tables of a version together, and a run that stops halfway changes
nothing for them. One run publishes at a time.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.checks import table_row_counts
from ordersight.schemas import DIMENSION_TABLES, FOREIGN_KEYS, STAR_TABLES, primary_key
from ordersight.sources.warehouse import misfits, to_warehouse_types

REPORT = "table_name string, staged_rows long, published_rows long, set_aside_rows long"


def latest_version(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """The number and folder of the version that readers see; None before the first."""
    try:
        last = spark.read.parquet(f"{folder}/published").orderBy(F.desc("version")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return last["version"], f"{folder}/{last['name']}"


def published_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the latest published version: a star table, `report`, or `set_aside_` and a star table's name."""
    found = latest_version(spark, folder)
    if not found:
        raise ValueError(f"nothing has been published in {folder}")
    return spark.read.parquet(f"{found[1]}/{table}")


def _reasons(table: str, rows: DataFrame, published: Mapping[str, DataFrame]) -> DataFrame:
    """Add why a row can't be published, null if it can. Expects rows that all differ."""
    key, fails = primary_key(table), misfits(table, rows.columns)
    shared = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_shared")).count().where("count > 1").drop("count")
    rows = rows.join(shared, F.col(key) == F.col("_shared"), "left")
    reason = F.when(F.col(key).isNull(), f"{key} is missing").when(F.col("_shared").isNotNull(), f"other rows have this {key}")
    reason = reason.when(reduce(lambda a, b: a | b, fails.values()), F.concat(F.lit("value doesn't fit: "), _first_name(fails)))
    helpers = ["_shared"]
    if table == "fact_orders":
        unknown: dict[str, Column] = {}
        for column, (dimension, dimension_key) in FOREIGN_KEYS.items():
            known = published[dimension].select(F.col(dimension_key).alias(f"_{column}"))
            rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
            unknown[column] = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
            helpers.append(f"_{column}")
        reason = reason.when(reduce(lambda a, b: a | b, unknown.values()), F.concat(F.lit("not in its dimension: "), _first_name(unknown)))
    return rows.withColumn("reason", reason).drop(*helpers)


def _first_name(conditions: Mapping[str, Column]) -> Column:
    """The name of the first condition that holds."""
    return F.coalesce(*(F.when(holds, name) for name, holds in conditions.items()))


def publish(spark: SparkSession, staged: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Publish the good rows of six staged star tables as a new version; returns its report.

    Rows equal in every column count once. Set aside are rows without a key,
    rows that share their key with a different one, rows with a value that its
    declared type can't hold, and orders that name a dimension row which isn't
    published. They are stored with their reason. Dimensions come first, so an
    order of a courier set aside is set aside too.
    """
    last = latest_version(spark, folder)
    number = last[0] + 1 if last else 1
    name = f"version-{number:06d}-{uuid4().hex[:8]}"
    staged_rows = {r["table_name"]: r["row_count"] for r in table_row_counts(staged).collect()}
    tables: dict[str, DataFrame] = {}
    report = []
    for table in (*DIMENSION_TABLES, "fact_orders"):
        counted, path = Observation(), f"{folder}/{name}"
        good = F.count_if(F.col("reason").isNull()).alias("good")
        judged = _reasons(table, staged[table].distinct(), tables).observe(counted, good, F.count_if(F.col("reason").isNotNull()).alias("bad"))
        judged.write.parquet(f"{path}/judged_{table}")
        judged = spark.read.parquet(f"{path}/judged_{table}")
        judged.where("reason is not null").write.parquet(f"{path}/set_aside_{table}")
        to_warehouse_types(table, judged.where("reason is null").drop("reason")).write.parquet(f"{path}/{table}")
        tables[table] = spark.read.parquet(f"{path}/{table}")
        report.append((table, staged_rows[table], counted.get["good"], counted.get["bad"]))
    result = spark.createDataFrame(report, REPORT).coalesce(1)
    result.write.parquet(f"{folder}/{name}/report")
    spark.createDataFrame([(number, name)], "version long, name string").coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return result
