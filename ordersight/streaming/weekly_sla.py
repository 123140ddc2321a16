"""Streaming weekly SLA trend: running totals per week as fact rows arrive.

Fact rows join the date dimension (a fixed lookup) and add to per-week sums
kept in the stream's state. No watermark is set because late rows must still
update their week; the state holds one row per week, which the calendar
bounds. The report divides and rounds the sums when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.calendar import week_start
from ordersight.functions.metrics import exact_sum
from ordersight.schemas import STAGED_FACT_DDL
from ordersight.session import run_folder
from ordersight.sources.tables import read_staged, table_path
from ordersight.streaming.common import latest_rows, parquet_stream, run_until_done, start_batch_log, stream_source

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("on_time_orders", T.LongType()),
        T.StructField("minutes_sum", T.DecimalType(38, 10)),
        T.StructField("minutes_count", T.LongType()),
    ]
)


def weekly_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Running sums per week; additive, so they can be kept across batches."""
    joined = fact.join(dim_date.select("date_id", "order_date"), "date_id", "inner")
    return joined.groupBy(week_start("order_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("is_on_time").cast("long").alias("on_time_orders"),
        exact_sum("delivery_minutes").alias("minutes_sum"),
        F.count("delivery_minutes").alias("minutes_count"),
    )


def weekly_report(totals: DataFrame) -> DataFrame:
    """Weekly SLA rows from running sums: average minutes and SLA share rounded to 1 decimal."""
    return totals.select(
        "week_start",
        "total_orders",
        "on_time_orders",
        F.round(F.col("minutes_sum") / F.col("minutes_count"), 1).cast("double").alias("avg_delivery_min"),
        F.round(F.lit(100.0) * F.col("on_time_orders") / F.col("total_orders"), 1).alias("sla_pct"),
    ).orderBy(F.col("week_start").asc_nulls_last())


def run_weekly_sla_stream(
    spark: SparkSession,
    source: str,
    dim_date: DataFrame,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream fact files from `source`, keep weekly totals, return the current report."""
    fact_schema = T.StructType.fromDDL(STAGED_FACT_DDL)
    stream = parquet_stream(spark, source, fact_schema, pattern, max_files_per_trigger)
    run_until_done(start_batch_log(weekly_totals(stream, dim_date), sink, checkpoint))
    return weekly_report(latest_rows(spark, sink, ["week_start"], TOTALS_SCHEMA))


def stream_weekly_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly SLA trend after streaming the whole staged fact table."""
    out = run_folder(spark, "stream_weekly_sla")
    dates = read_staged(spark, folder, "dim_date")
    source, pattern = stream_source(spark, table_path(folder, "staged_fact_orders"))
    return run_weekly_sla_stream(spark, source, dates, f"{out}/log", f"{out}/checkpoint", pattern)
