"""Reading the job's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.schemas import RAW_COLUMNS, STAR_TABLES
from ordersight.session import run_folder

RAW_TABLE = "deliveries_raw"
STAGED_PREFIX = "staged_"


def table_path(folder: str, name: str) -> str:
    """Path of one table stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to a new folder of the shared storage and read it back, its size then being known."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str = "row_seq") -> DataFrame:
    """Deal rows to all cores by a key if their scan has fewer tasks than that, as with one row group."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw delivery export: `row_seq` and 20 text columns."""
    return read_table(spark, folder, RAW_TABLE).select(*RAW_COLUMNS)


def read_staged(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One staged star table, such as `staged_fact_orders` for `fact_orders`."""
    return read_table(spark, folder, STAGED_PREFIX + table)


def read_staged_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six staged star tables keyed by warehouse name."""
    return {t: read_staged(spark, folder, t) for t in STAR_TABLES}
