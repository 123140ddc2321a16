"""Queries over the staged star tables: KPI reports, key checks and row features.

Every function takes a session and the folder holding the `staged_*.parquet`
tables and returns a DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.calendar import week_start
from ordersight.functions.clock import elapsed_seconds, is_clock_time
from ordersight.functions.labels import distance_bucket
from ordersight.operators import checks, kpi, summaries
from ordersight.sources.tables import read_staged, read_staged_star


def kpi_weekly_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly orders, on-time orders, average minutes and SLA share."""
    return kpi.kpi_weekly_sla(read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_date"))


def kpi_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery time and SLA share by traffic, weather, peak hour and vehicle."""
    return kpi.kpi_bottlenecks(read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_conditions"))


def kpi_courier_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top and bottom ten couriers with at least 20 orders."""
    return kpi.kpi_courier_ranking(read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_courier"))


def courier_rank_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every courier group with at least 20 orders and both ranks."""
    return kpi.courier_rank_all(read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_courier"))


def kpi_distance_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """SLA share by city type and distance band."""
    return kpi.kpi_distance_hotspots(
        read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_location")
    )


def kpi_restaurant_prep(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen slowest kitchens by order-to-pickup time."""
    return kpi.kpi_restaurant_prep(
        read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_restaurant")
    )


def kpi_festival_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Festival against normal orders."""
    return kpi.kpi_festival_impact(read_staged(spark, folder, "fact_orders"))


def kpi_worst_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten slowest weather and traffic pairs."""
    return kpi.kpi_worst_conditions(
        read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_conditions")
    )


def kpi_hourly_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, average minutes and SLA share per hour of day, with each hour's peak flag."""
    return kpi.kpi_hourly_sla(read_staged(spark, folder, "fact_orders"))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Additive totals for every combination of the dashboard's slicers."""
    dims = (read_staged(spark, folder, t) for t in ("dim_date", "dim_location", "dim_conditions"))
    return summaries.dashboard_summary(read_staged(spark, folder, "fact_orders"), *dims)


def delay_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of busy couriers and restaurants against what the conditions of their orders explain."""
    return summaries.delay_attribution(read_staged(spark, folder, "fact_orders"))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null and shared primary keys of the six staged tables."""
    return checks.check_primary_keys(read_staged_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact foreign-key values missing from their staged dimensions."""
    return checks.check_foreign_keys(read_staged_star(spark, folder))


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of each foreign key of the staged fact."""
    return checks.check_null_keys(read_staged(spark, folder, "fact_orders"))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each staged star table."""
    return checks.table_row_counts(read_staged_star(spark, folder))


def validate_times(fact: DataFrame) -> DataFrame:
    """Fact rows whose ordered or picked time is not a valid clock time."""
    bad_ordered = ~is_clock_time("time_ordered")
    bad_picked = ~is_clock_time("time_picked")
    which = (
        F.when(bad_ordered & bad_picked, F.lit("both"))
        .when(bad_ordered, F.lit("time_ordered"))
        .otherwise(F.lit("time_picked"))
    )
    return fact.where(bad_ordered | bad_picked).select(
        "order_id", "time_ordered", "time_picked", which.alias("bad_column")
    )


def validate_times_query(spark: SparkSession, folder: str) -> DataFrame:
    """Staged fact rows with a time that a typed time column would reject."""
    return validate_times(read_staged(spark, folder, "fact_orders"))


def elapsed_seconds_query(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from order to pickup of every staged fact row, not wrapped at midnight."""
    fact = read_staged(spark, folder, "fact_orders")
    return fact.select(
        "order_id",
        "time_ordered",
        "time_picked",
        elapsed_seconds("time_ordered", "time_picked").cast("int").alias("prep_seconds"),
    )


def week_start_query(spark: SparkSession, folder: str) -> DataFrame:
    """Monday starting the week of every staged calendar date."""
    dates = read_staged(spark, folder, "dim_date")
    return dates.select("date_id", "order_date", week_start("order_date").alias("week_start"))


def distance_bucket_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distance band of every staged delivery."""
    fact = read_staged(spark, folder, "fact_orders")
    return fact.select("order_id", "distance_km", distance_bucket("distance_km").alias("distance_bucket"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL stating what each query returns, over the staged tables
# registered as views under their names. The tests compare each query with it.

_SQL_CLOCK = "([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])"


def _sql_seconds(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_SQL_CLOCK}') THEN "
        f"CAST(split_part({c}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({c}, ':', 2) AS INTEGER) * 60 "
        f"+ CAST(split_part({c}, ':', 3) AS INTEGER) END)"
    )


_SQL_BUCKET = (
    "CASE WHEN f.distance_km < 5 THEN '0-5 km (short)' WHEN f.distance_km < 10 THEN '5-10 km (medium)' "
    "WHEN f.distance_km < 20 THEN '10-20 km (long)' ELSE '20+ km (very long)' END"
)

_PK_SQL = {
    "dim_courier": "courier_id",
    "dim_restaurant": "restaurant_id",
    "dim_date": "date_id",
    "dim_location": "location_id",
    "dim_conditions": "condition_id",
    "fact_orders": "order_id",
}

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM staged_{t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in _PK_SQL.items()
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{fk}' AS fk_column, CAST(f.{fk} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM staged_fact_orders AS f WHERE f.{fk} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM staged_{dim} AS d WHERE d.{fk} = f.{fk}) GROUP BY f.{fk}"
    for fk, dim in [
        ("courier_id", "dim_courier"),
        ("restaurant_id", "dim_restaurant"),
        ("date_id", "dim_date"),
        ("location_id", "dim_location"),
        ("condition_id", "dim_conditions"),
    ]
)

CHECK_NULL_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{fk}' AS fk_column, CAST(count(*) FILTER (WHERE {fk} IS NULL) AS BIGINT) AS null_count FROM staged_fact_orders"
    for fk in ["courier_id", "restaurant_id", "date_id", "location_id", "condition_id"]
)

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staged_{t}" for t in _PK_SQL
)

VALIDATE_TIMES_SQL = (
    "SELECT order_id, time_ordered, time_picked, CASE "
    f"WHEN NOT coalesce(regexp_full_match(time_ordered, '{_SQL_CLOCK}'), false) "
    f"AND NOT coalesce(regexp_full_match(time_picked, '{_SQL_CLOCK}'), false) THEN 'both' "
    f"WHEN NOT coalesce(regexp_full_match(time_ordered, '{_SQL_CLOCK}'), false) THEN 'time_ordered' "
    "ELSE 'time_picked' END AS bad_column FROM staged_fact_orders "
    f"WHERE NOT coalesce(regexp_full_match(time_ordered, '{_SQL_CLOCK}'), false) "
    f"OR NOT coalesce(regexp_full_match(time_picked, '{_SQL_CLOCK}'), false)"
)

ELAPSED_SECONDS_SQL = (
    "SELECT order_id, time_ordered, time_picked, "
    f"CAST({_sql_seconds('time_picked')} - {_sql_seconds('time_ordered')} AS INTEGER) AS prep_seconds "
    "FROM staged_fact_orders"
)

WEEK_START_SQL = (
    "SELECT date_id, order_date, CAST(date_trunc('week', order_date) AS DATE) AS week_start FROM staged_dim_date"
)

DISTANCE_BUCKET_SQL = f"SELECT f.order_id, f.distance_km, {_SQL_BUCKET} AS distance_bucket FROM staged_fact_orders AS f"
