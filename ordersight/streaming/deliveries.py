"""Streaming jobs over raw delivery lines as they arrive.

- standardize: the row-level part of cleaning (text fixes, the four drops,
  numbers, dates and features) appended to a Parquet table exactly once.
- dedupe: the first line of each order id, kept in state, even when a later
  line arrives first.
- drop funnel: running counts of the cleaning drop rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.clock import clock_hour
from ordersight.functions.geo import distance_km
from ordersight.functions.labels import on_time_flag, peak_flag
from ordersight.functions.text import strip_white_space
from ordersight.operators import cleaning, star
from ordersight.plans import raw_queries as raw_sql
from ordersight.schemas import RAW_COLUMNS, RAW_SCHEMA
from ordersight.session import run_folder
from ordersight.sources.tables import RAW_TABLE, stored, table_path
from ordersight.streaming.common import latest_rows, parquet_stream, run_until_done, start_batch_log, stream_source

STANDARDIZED_COLUMNS = [
    "row_seq", "order_id", "courier_id", "courier_age", "courier_rating", "restaurant_lat", "restaurant_lng",
    "delivery_lat", "delivery_lng", "order_date", "time_ordered", "time_picked", "weather", "traffic",
    "vehicle_condition", "order_type", "vehicle_type", "multi_deliveries", "is_festival", "city_type",
    "delivery_minutes", "distance_km", "order_hour", "is_peak_hour", "is_on_time",
]


def standardize_deliveries(raw: DataFrame) -> DataFrame:
    """Row-level cleaning without fitted statistics; works on a batch or a stream.

    Nothing is imputed or capped, so no state is needed and every line is
    handled on its own.
    """
    rows = cleaning.surviving_rows(raw).transform(cleaning.coerce_numeric).transform(cleaning.parse_dates)
    rows = rows.withColumns(
        {
            "distance_km": distance_km("restaurant_lat", "restaurant_lng", "delivery_lat", "delivery_lng"),
            "order_hour": clock_hour("time_ordered"),
        }
    ).withColumns(
        {"is_peak_hour": peak_flag("order_hour"), "is_on_time": on_time_flag("delivery_minutes")}
    )
    return rows.select(*STANDARDIZED_COLUMNS)


def run_standardize_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """Append standardised lines of every file in `source` to the Parquet table `sink`.

    The file sink commits each batch once in its log, and the checkpoint
    records the input consumed, so a restarted run resumes where it stopped.
    `spread_to` redistributes each batch over that many tasks by hashing
    `row_seq`, for inputs that arrive as a few large files. Returns the table
    as committed so far.
    """
    lines = parquet_stream(spark, source, RAW_SCHEMA, pattern, max_files_per_trigger)
    if spread_to:
        lines = lines.repartition(spread_to, "row_seq")
    append_lines(standardize_deliveries(lines), sink, checkpoint)
    return spark.read.parquet(sink)


def append_lines(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stream's rows to the Parquet table `sink`, each batch once."""
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    run_until_done(writer.outputMode("append").trigger(availableNow=True).start())


def order_first_positions(raw: DataFrame) -> DataFrame:
    """Per stripped order id, the smallest row_seq so far (stateful)."""
    return raw.groupBy(strip_white_space("ID").alias("order_key")).agg(F.min("row_seq").alias("first_seq"))


FIRSTS_SCHEMA = T.StructType([T.StructField("order_key", T.StringType()), T.StructField("first_seq", T.LongType())])


def run_dedupe_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the first line of every order id across batches; returns the current first lines.

    Lines are appended to a table as they arrive. A second stream follows that
    table and keeps only ids and positions in its state, so whole lines are
    never shuffled; those that aren't first are left out where they are read.
    """
    append_lines(parquet_stream(spark, source, RAW_SCHEMA, pattern, max_files_per_trigger), f"{sink}/lines", f"{checkpoint}/lines")
    arrived = parquet_stream(spark, f"{sink}/lines", RAW_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_until_done(start_batch_log(order_first_positions(arrived), f"{sink}/firsts", f"{checkpoint}/firsts"))
    firsts = latest_rows(spark, f"{sink}/firsts", ["order_key"], FIRSTS_SCHEMA).select("first_seq")
    lines = spark.read.schema(RAW_SCHEMA).parquet(f"{sink}/lines")
    positions = lines.select(F.col("row_seq").alias("_at"))
    later = stored(positions.join(firsts, F.col("_at") == F.col("first_seq"), "left_anti"), "later-rows")
    return star.leave_out(lines, later).select(*RAW_COLUMNS)


FUNNEL_SCHEMA = T.StructType(
    [T.StructField("_rows", T.LongType())] + [T.StructField(f"_drop{i}", T.LongType()) for i in range(1, 5)]
)


def run_funnel_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running drop funnel over raw lines as they arrive; returns the current funnel."""
    stream = cleaning.standardize_text(parquet_stream(spark, source, RAW_SCHEMA, pattern, max_files_per_trigger))
    counts = cleaning.with_drop_rule(stream).agg(*cleaning.funnel_aggregates())
    run_until_done(start_batch_log(counts, sink, checkpoint))
    return cleaning.funnel_rows(latest_rows(spark, sink, [], FUNNEL_SCHEMA))


def stream_standardize_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised raw lines after streaming the whole export."""
    out = run_folder(spark, "stream_standardize")
    source, pattern = stream_source(spark, table_path(folder, RAW_TABLE))
    return run_standardize_stream(spark, source, f"{out}/table", f"{out}/checkpoint", pattern)


def stream_dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """First line of each order id after streaming the whole export."""
    out = run_folder(spark, "stream_dedupe")
    source, pattern = stream_source(spark, table_path(folder, RAW_TABLE))
    return run_dedupe_stream(spark, source, f"{out}/log", f"{out}/checkpoint", pattern)


def stream_drop_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Drop funnel after streaming the whole export."""
    out = run_folder(spark, "stream_funnel")
    source, pattern = stream_source(spark, table_path(folder, RAW_TABLE))
    return run_funnel_stream(spark, source, f"{out}/log", f"{out}/checkpoint", pattern)


# DuckDB SQL for the standardised lines, over `deliveries_raw` as a view: the
# cleaning CTEs up to the coerced survivors, without imputation or the cap.
STANDARDIZED_SQL = raw_sql.sql_with(*raw_sql.UP_TO_COERCED) + (
    "SELECT row_seq, order_id, courier_id, courier_age, courier_rating, restaurant_lat, restaurant_lng, "
    f"delivery_lat, delivery_lng, {raw_sql.sql_date('order_date')} AS order_date, time_ordered, time_picked, "
    "weather, traffic, vehicle_condition, order_type, vehicle_type, multi_deliveries, is_festival, city_type, "
    "delivery_minutes, "
    f"{raw_sql.sql_distance('restaurant_lat', 'restaurant_lng', 'delivery_lat', 'delivery_lng')} AS distance_km, "
    f"{raw_sql.sql_hour('time_ordered')} AS order_hour, "
    f"coalesce({raw_sql.sql_hour('time_ordered')} IN (12, 13, 19, 20, 21), false) AS is_peak_hour, "
    "CASE WHEN delivery_minutes <= 30 THEN 1 ELSE 0 END AS is_on_time FROM coerced"
)
