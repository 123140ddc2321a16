"""Queries that run the whole pipeline or its modelling and warehouse stages.

Outputs go to a new run folder inside the session's shared folder (see
`ordersight.session`), and warehouse tables to a new catalog database, so a
query never touches tables written by another run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.operators import cleaning, forecast, kpi, star
from ordersight.plans import jobs
from ordersight.plans import raw_queries as raw_sql
from ordersight.schemas import CLEANED_SCHEMA, STAR_SCHEMAS, STAR_TABLES
from ordersight.session import fresh_name, run_folder
from ordersight.sources import csv, warehouse
from ordersight.sources.tables import read_raw, read_staged_star


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned orders table, written to a run folder and read back."""
    out = run_folder(spark, "clean_deliveries")
    return jobs.run_cleaning(spark, read_raw(spark, folder), f"{out}/orders_cleaned").cleaned


def predict_delivery_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted minutes of the latest fifth of the orders, learned from all earlier ones."""
    out = run_folder(spark, "predict_delivery_minutes")
    orders = star.dedupe_orders(read_raw(spark, folder))
    return forecast.predict_delivery_minutes(jobs.run_cleaning(spark, orders, f"{out}/orders_cleaned").cleaned)


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_deliveries(read_raw(spark, folder))


def _dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return star.build_dimensions(_cleaned(spark, folder), [name])[name]


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of the star schema built from the raw export."""
    out = run_folder(spark, "build_star_schema")
    cleaned = jobs.run_cleaning(spark, read_raw(spark, folder), f"{out}/orders_cleaned").cleaned
    return jobs.run_star_schema(spark, cleaned, f"{out}/star").fact


def dim_courier(spark: SparkSession, folder: str) -> DataFrame:
    """Courier dimension from the cleaned orders."""
    return _dimension(spark, folder, "dim_courier")


def dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant dimension from the cleaned orders."""
    return _dimension(spark, folder, "dim_restaurant")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension from the cleaned orders."""
    return _dimension(spark, folder, "dim_date")


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension from the cleaned orders."""
    return _dimension(spark, folder, "dim_location")


def dim_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions dimension from the cleaned orders."""
    return _dimension(spark, folder, "dim_conditions")


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table from the cleaned orders and their dimensions."""
    return build_star_schema(spark, folder)


def weekly_sla_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly 30-minute SLA trend computed from the raw export end to end."""
    out = run_folder(spark, "weekly_sla_from_raw")
    cleaned = jobs.run_cleaning(spark, read_raw(spark, folder), f"{out}/orders_cleaned").cleaned
    built = jobs.run_star_schema(spark, cleaned, f"{out}/star")
    return kpi.kpi_weekly_sla(built.fact, built.tables["dim_date"])


def load_warehouse(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load the staged star tables into a new warehouse database, all or nothing."""
    db = database or fresh_name("warehouse")
    return jobs.load_warehouse(spark, read_staged_star(spark, folder), db, f"{run_folder(spark, 'warehouse')}/{db}")


def warehouse_list(spark: SparkSession, folder: str) -> DataFrame:
    """Tables of the warehouse after loading the staged tables."""
    db = fresh_name("warehouse")
    load_warehouse(spark, folder, db)
    return warehouse.warehouse_list(spark, db)


def warehouse_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the six empty typed tables in a new database and list their declared columns."""
    db = fresh_name("warehouse")
    warehouse.warehouse_create(spark, db, f"{run_folder(spark, 'warehouse')}/{db}")
    return warehouse.declared_columns(spark, db)


def deliveries_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Whole run from the raw export to the warehouse, with per-table counts."""
    out = run_folder(spark, "deliveries_to_warehouse")
    return jobs.run_deliveries_to_warehouse(spark, read_raw(spark, folder), out, fresh_name("warehouse")).load


def _loaded_warehouse(spark: SparkSession, folder: str) -> str:
    """Load the first line of every order into a new warehouse; returns its database."""
    db = fresh_name("warehouse")
    raw = star.dedupe_orders(read_raw(spark, folder))
    jobs.run_deliveries_to_warehouse(spark, raw, run_folder(spark, "warehouse"), db)
    return db


def append_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact after loading the older half of the export and then adding the newer half."""
    raw, out, db = read_raw(spark, folder), run_folder(spark, "warehouse"), fresh_name("warehouse")
    cut = F.lit(star.row_seq_at(raw, -(-raw.count() // 2)))
    older = star.dedupe_orders(raw.where(F.col("row_seq") <= cut))
    loaded = jobs.run_deliveries_to_warehouse(spark, older, f"{out}/older", db)
    jobs.append_deliveries(spark, raw.where(F.col("row_seq") > cut), loaded.cleaning.statistics, f"{out}/newer", db)
    return star.conform(warehouse.warehouse_table(spark, db, "fact_orders"), "fact_orders")


#: How slow each weather and traffic pair is, as a question to the warehouse.
PAIR_MINUTES = """
SELECT weather, traffic, count(*) AS order_count,
  CAST(round(avg(CAST(delivery_minutes AS DECIMAL(20, 6))), 1) AS DOUBLE) AS avg_delivery_min,
  CAST(round(avg(CAST(100 * is_on_time AS DECIMAL(20, 6))), 1) AS DOUBLE) AS on_time_pct
FROM dim_conditions JOIN fact_orders USING (condition_id)
GROUP BY weather, traffic
"""


def warehouse_query(spark: SparkSession, folder: str, sql: str = PAIR_MINUTES) -> DataFrame:
    """Answer any SELECT over the stored tables of a warehouse loaded from the export."""
    return warehouse.warehouse_query(spark, _loaded_warehouse(spark, folder), sql)


def kpi_from_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """All seven KPI reports over the stored tables, one row for each report row and measure."""
    db = _loaded_warehouse(spark, folder)
    return kpi.all_reports({t: warehouse.warehouse_table(spark, db, t) for t in STAR_TABLES})


EXPORT_RESULT_SCHEMA = "table_name string, rows_written bigint, rows_read_back bigint"


def _fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-independent hash sum of all rows."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def export_star_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned orders and the six star tables as headed CSV folders and read them back.

    Each table is compared with its read-back copy by row count and by an
    order-independent hash of every row; a mismatch raises an error.
    """
    out = run_folder(spark, "export_star_csv")
    cleaned = jobs.run_cleaning(spark, read_raw(spark, folder), f"{out}/parquet/orders_cleaned").cleaned
    built = jobs.run_star_schema(spark, cleaned, f"{out}/parquet/star")
    tables = {"orders_cleaned": (cleaned, CLEANED_SCHEMA)}
    for name in STAR_TABLES:
        tables[name] = (built.tables[name], T.StructType.fromDDL(STAR_SCHEMAS[name]))
    rows = []
    for name, (df, schema) in tables.items():
        df = df.select(*schema.fieldNames())
        path = f"{out}/csv/{name}"
        csv.csv_write(df, path)
        back = csv.csv_scan(spark, path, schema)
        written, back_rows = _fingerprint(df), _fingerprint(back)
        if written != back_rows:
            raise RuntimeError(f"{name}: CSV copy differs from the table written")
        rows.append((name, written[0], back_rows[0]))
    return spark.createDataFrame(rows, EXPORT_RESULT_SCHEMA)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL for the modelling queries, over `deliveries_raw` registered as a
# view. It reuses the cleaning CTEs stated beside the raw-export queries.

_SQL_KEY = (
    f"{raw_sql.sql_key_part('restaurant_lat')} || '_' || {raw_sql.sql_key_part('restaurant_lng')}"
)

_SQL_DIMENSIONS = (
    "dim_courier AS (SELECT courier_id, arg_min(courier_age, row_seq) AS courier_age, "
    "arg_min(courier_rating, row_seq) AS courier_rating, arg_min(vehicle_condition, row_seq) AS vehicle_condition "
    "FROM cleaned GROUP BY courier_id)",
    f"keyed AS (SELECT *, {_SQL_KEY} AS restaurant_key FROM cleaned)",
    "dim_restaurant AS (SELECT CAST(row_number() OVER (ORDER BY min(row_seq)) AS BIGINT) AS restaurant_id, "
    "restaurant_key, arg_min(restaurant_lat, row_seq) AS restaurant_lat, arg_min(restaurant_lng, row_seq) AS restaurant_lng "
    "FROM keyed GROUP BY restaurant_key)",
    "dim_date AS (SELECT CAST(row_number() OVER (ORDER BY min(row_seq)) AS BIGINT) AS date_id, order_date, "
    "dayname(order_date) AS day_of_week, coalesce(dayofweek(order_date) IN (0, 6), false) AS is_weekend, "
    "monthname(order_date) AS month, CAST(year(order_date) AS INTEGER) AS year FROM cleaned GROUP BY order_date)",
    "dim_location AS (SELECT CAST(row_number() OVER (ORDER BY min(row_seq)) AS BIGINT) AS location_id, city_type "
    "FROM cleaned GROUP BY city_type)",
    "dim_conditions AS (SELECT CAST(row_number() OVER (ORDER BY min(row_seq)) AS BIGINT) AS condition_id, weather, traffic "
    "FROM cleaned GROUP BY weather, traffic)",
    "fact AS (SELECT k.order_id, k.courier_id, r.restaurant_id, d.date_id, l.location_id, c.condition_id, "
    "k.order_type, k.vehicle_type, k.multi_deliveries, k.is_festival, "
    "CAST(round_even(k.delivery_minutes, 0) AS INTEGER) AS delivery_minutes, k.distance_km, k.is_on_time, "
    "k.order_hour, k.is_peak_hour, k.time_ordered, k.time_picked, k.delivery_lat, k.delivery_lng FROM keyed AS k "
    "LEFT JOIN dim_restaurant AS r ON k.restaurant_key IS NOT DISTINCT FROM r.restaurant_key "
    "LEFT JOIN dim_date AS d ON k.order_date IS NOT DISTINCT FROM d.order_date "
    "LEFT JOIN dim_location AS l ON k.city_type IS NOT DISTINCT FROM l.city_type "
    "LEFT JOIN dim_conditions AS c ON k.weather IS NOT DISTINCT FROM c.weather "
    "AND k.traffic IS NOT DISTINCT FROM c.traffic)",
)

_SQL_MODEL = raw_sql.sql_with(*raw_sql.UP_TO_CLEANED, *_SQL_DIMENSIONS)

CLEAN_DELIVERIES_SQL = raw_sql.sql_with(*raw_sql.UP_TO_CLEANED) + "SELECT * FROM cleaned"
DIM_COURIER_SQL = _SQL_MODEL + "SELECT * FROM dim_courier"
DIM_RESTAURANT_SQL = _SQL_MODEL + "SELECT * FROM dim_restaurant"
DIM_DATE_SQL = _SQL_MODEL + "SELECT * FROM dim_date"
DIM_LOCATION_SQL = _SQL_MODEL + "SELECT * FROM dim_location"
DIM_CONDITIONS_SQL = _SQL_MODEL + "SELECT * FROM dim_conditions"
FACT_ORDERS_SQL = _SQL_MODEL + "SELECT * FROM fact"
WEEKLY_SLA_FROM_RAW_SQL = _SQL_MODEL + (
    "SELECT CAST(date_trunc('week', d.order_date) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS total_orders, "
    "CAST(sum(f.is_on_time) AS BIGINT) AS on_time_orders, round(avg(f.delivery_minutes), 1) AS avg_delivery_min, "
    "round(100.0 * sum(f.is_on_time) / count(*), 1) AS sla_pct "
    "FROM fact AS f JOIN dim_date AS d ON f.date_id = d.date_id GROUP BY 1"
)
