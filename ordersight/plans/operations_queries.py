"""Queries that help run the deliveries: couriers' history and load, kitchens, scorecards, maps, publishing.

Each takes a session and the folder holding the input tables. Reference SQL
for DuckDB over the same tables stands beside the queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators import cleaning, kitchens, kpi, star, timelines
from ordersight.plans import jobs
from ordersight.plans import raw_queries as raw_sql
from ordersight.schemas import STAR_SCHEMAS, WAREHOUSE_TABLES
from ordersight.session import run_folder
from ordersight.sources import published
from ordersight.sources.tables import read_raw, read_staged, read_staged_star, spread, stored


def courier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's courier age, rating and vehicle condition in force when it was placed.

    The courier dimension with its history is written on the way.
    """
    orders = cleaning.coerce_numeric(cleaning.surviving_rows(spread(read_raw(spark, folder))))
    history = stored(timelines.courier_history(cleaning.parse_dates(orders)), "courier-history")
    stored(timelines.courier_periods(history), "courier-periods")
    return history.drop("starts_period")


def courier_open_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """How many deliveries each courier had open at once, when and for how long."""
    return timelines.open_deliveries(read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_date"))


def merge_split_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants at most 20 metres apart as one kitchen, with the orders of both."""
    cleaned = jobs.run_cleaning(spark, read_raw(spark, folder), f"{run_folder(spark, 'kitchens')}/orders_cleaned").cleaned
    restaurants = stored(star.build_dimensions(cleaned, ["dim_restaurant"])["dim_restaurant"], "restaurants")
    return kitchens.kitchens(restaurants, cleaned)


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as readers see it after publishing the staged tables' good rows."""
    home = run_folder(spark, "published-warehouse")
    published.publish(spark, read_staged_star(spark, folder), home)
    return star.conform(published.published_table(spark, home, "fact_orders"), "fact_orders")


def kpi_difference_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How much delivery times differ by festival and by weather and traffic, with confidence intervals."""
    return kpi.kpi_difference_intervals(read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_conditions"))


def monthly_courier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every courier's latest month beside the month before, from a fact stored by month."""
    fact, dates = read_staged(spark, folder, "fact_orders"), read_staged(spark, folder, "dim_date")
    return kpi.monthly_courier_scorecard(kpi.store_by_month(fact, dates, run_folder(spark, "fact-by-month")))


def delivery_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for each tile of a zoomable map of deliveries."""
    return kpi.delivery_map_tiles(read_staged(spark, folder, "fact_orders"))


# ---------------------------------------------------------------- reference SQL


def _sql_at(date: str, time: str) -> str:
    """Date and clock time as a timestamp; null if the time isn't valid."""
    return f"(CASE WHEN {raw_sql.sql_hour(time)} IS NOT NULL THEN {date} + CAST({time} AS INTERVAL) END)"


_LATEST = ", ".join(
    f"last_value({c} IGNORE NULLS) OVER (PARTITION BY courier_id ORDER BY ordered_at, row_seq ROWS UNBOUNDED PRECEDING) AS {c}" for c in timelines.ATTRIBUTES
)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in timelines.ATTRIBUTES)

COURIER_HISTORY_SQL = raw_sql.sql_with(
    *raw_sql.UP_TO_COERCED,
    f"timed AS (SELECT *, {_sql_at(raw_sql.sql_date('order_date'), 'time_ordered')} AS ordered_at FROM coerced)",
    f"known AS (SELECT row_seq, courier_id, ordered_at, {_LATEST} FROM timed WHERE ordered_at IS NOT NULL AND courier_id IS NOT NULL)",
    f"marked AS (SELECT *, CAST(row_number() OVER w = 1 OR {_CHANGED} AS INTEGER) AS starts FROM known "
    "WINDOW w AS (PARTITION BY courier_id ORDER BY ordered_at, row_seq))",
    "numbered AS (SELECT *, sum(starts) OVER (PARTITION BY courier_id ORDER BY ordered_at, row_seq ROWS UNBOUNDED PRECEDING) AS period FROM marked)",
    "periods AS (SELECT courier_id, period, min(ordered_at) AS valid_from FROM numbered GROUP BY ALL)",
    "spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY courier_id ORDER BY period) AS valid_to FROM periods)",
) + (
    "SELECT t.row_seq, t.courier_id, n.courier_age, n.courier_rating, n.vehicle_condition, s.valid_from, s.valid_to "
    "FROM timed AS t LEFT JOIN numbered AS n USING (row_seq) LEFT JOIN spans AS s ON n.courier_id = s.courier_id AND n.period = s.period"
)

COURIER_OPEN_DELIVERIES_SQL = raw_sql.sql_with(
    f"timed AS (SELECT f.courier_id, {_sql_at('d.order_date', 'f.time_ordered')} AS ordered_at, CAST(round(f.delivery_minutes * 60) AS BIGINT) AS lasts "
    "FROM (SELECT DISTINCT * FROM staged_fact_orders) AS f JOIN staged_dim_date AS d ON f.date_id = d.date_id)",
    "held AS (SELECT * FROM timed WHERE ordered_at IS NOT NULL AND lasts > 0)",
    "events AS (SELECT courier_id, ordered_at, sum(step) AS step FROM (SELECT courier_id, ordered_at, 1 AS step FROM held "
    "UNION ALL SELECT courier_id, ordered_at + to_seconds(lasts), -1 FROM held) GROUP BY ALL)",
    "levels AS (SELECT courier_id, ordered_at, sum(step) OVER w AS level, epoch(lead(ordered_at) OVER w) - epoch(ordered_at) AS seconds FROM events "
    "WINDOW w AS (PARTITION BY courier_id ORDER BY ordered_at))",
    "peaks AS (SELECT courier_id, max(level) AS level FROM levels GROUP BY ALL)",
) + (
    "SELECT l.courier_id, (SELECT count(*) FROM held AS h WHERE h.courier_id = l.courier_id) AS deliveries, CAST(any_value(p.level) AS BIGINT) AS max_open, "
    "min(l.ordered_at) FILTER (l.level = p.level) AS max_open_from, CAST(coalesce(sum(l.seconds) FILTER (l.level >= 1), 0) AS BIGINT) AS open_seconds, "
    "CAST(coalesce(sum(l.seconds) FILTER (l.level >= 2), 0) AS BIGINT) AS stacked_seconds FROM levels AS l JOIN peaks AS p USING (courier_id) GROUP BY l.courier_id"
)

KPI_DIFFERENCE_INTERVALS_SQL = """
WITH named AS (
  SELECT 'conditions' AS comparison, weather || ' / ' || traffic AS group_name, delivery_minutes AS m
  FROM staged_fact_orders JOIN staged_dim_conditions USING (condition_id)
  UNION ALL SELECT 'festival', is_festival, delivery_minutes FROM staged_fact_orders WHERE is_festival IN ('Yes', 'No')
), names AS (SELECT DISTINCT comparison, group_name FROM named WHERE group_name <> 'No' OR comparison <> 'festival'),
sides AS (
  SELECT g.comparison, g.group_name, count(*) FILTER (n.group_name = g.group_name) AS orders, count(*) FILTER (n.group_name <> g.group_name) AS others,
    avg(m) FILTER (n.group_name = g.group_name) - avg(m) FILTER (n.group_name <> g.group_name) AS d,
    1.96 * sqrt(var_samp(m) FILTER (n.group_name = g.group_name) / count(m) FILTER (n.group_name = g.group_name)
      + var_samp(m) FILTER (n.group_name <> g.group_name) / count(m) FILTER (n.group_name <> g.group_name)) AS margin
  FROM names AS g JOIN named AS n USING (comparison) GROUP BY ALL
)
SELECT comparison, group_name, orders, d AS difference_min, d - margin AS low_min, d + margin AS high_min FROM sides WHERE orders >= 30 AND others >= 30
"""

MONTHLY_COURIER_SCORECARD_SQL = """
WITH dated AS (
  SELECT f.*, CAST(date_trunc('month', d.order_date) AS DATE) AS month FROM staged_fact_orders AS f JOIN staged_dim_date AS d ON f.date_id = d.date_id
), latest AS (SELECT max(month) AS month_start FROM dated),
sums AS (
  SELECT courier_id, month, count(*) AS orders, CAST(round(avg(CAST(delivery_minutes AS DECIMAL(20, 6))), 1) AS DOUBLE) AS minutes,
    round(100.0 * sum(is_on_time) / count(*), 1) AS pct FROM dated GROUP BY ALL
)
SELECT l.month_start, n.courier_id, n.orders, n.minutes AS avg_delivery_min, n.pct AS on_time_pct, coalesce(p.orders, 0) AS previous_orders,
  p.pct AS previous_on_time_pct, round(n.pct - p.pct, 1) AS on_time_change
FROM latest AS l JOIN sums AS n ON n.month = l.month_start
LEFT JOIN sums AS p ON p.courier_id IS NOT DISTINCT FROM n.courier_id AND p.month = l.month_start - INTERVAL 1 MONTH
"""

DELIVERY_MAP_TILES_SQL = """
WITH placed AS (SELECT * FROM staged_fact_orders WHERE delivery_lat BETWEEN -85 AND 85 AND delivery_lng >= -180 AND delivery_lng < 180)
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor((delivery_lng + 180) / 360 * pow(2, z)) AS INTEGER) AS tile_x,
  CAST(floor((1 - ln(tan(radians(delivery_lat)) + 1 / cos(radians(delivery_lat))) / pi()) / 2 * pow(2, z)) AS INTEGER) AS tile_y,
  count(*) AS orders, CAST(sum(is_on_time) AS BIGINT) AS on_time_orders, sum(delivery_minutes) AS total_minutes
FROM placed, range(5, 17) AS zooms(z) GROUP BY ALL
"""


def _sql_good(table: str) -> str:
    """A staged table's rows that differ, have a key of their own, and fit their declared types."""
    key = WAREHOUSE_TABLES[table][0][0]
    fits = " AND ".join(f"({c} IS NULL OR TRY_CAST({c} AS {dtype.upper()}) IS NOT NULL)" for c, dtype in WAREHOUSE_TABLES[table] if "decimal" in dtype)
    rows = f"(SELECT *, count(*) OVER (PARTITION BY {key}) AS alike FROM (SELECT DISTINCT * FROM staged_{table}))"
    return f"good_{table} AS (SELECT * EXCLUDE (alike) FROM {rows} WHERE alike = 1 AND {key} IS NOT NULL AND {fits or 'true'})"


_KNOWN = " AND ".join(
    f"({key} IS NULL OR {key} IN (SELECT {key} FROM good_{dim}))"
    for key, dim in (("courier_id", "dim_courier"), ("restaurant_id", "dim_restaurant"), ("date_id", "dim_date"), ("location_id", "dim_location"), ("condition_id", "dim_conditions"))
)
_PUBLISHED = {
    "delivery_minutes": "CAST(round_even(delivery_minutes, 0) AS INTEGER)",
    "distance_km": "CAST(CAST(distance_km AS DECIMAL(6,2)) AS DOUBLE)",
    "delivery_lat": "CAST(CAST(delivery_lat AS DECIMAL(10,6)) AS DOUBLE)",
    "delivery_lng": "CAST(CAST(delivery_lng AS DECIMAL(10,6)) AS DOUBLE)",
}
_FACT_COLUMNS = [column.split()[0] for column in STAR_SCHEMAS["fact_orders"].split(", ")]
PUBLISH_WAREHOUSE_SQL = raw_sql.sql_with(*(_sql_good(t) for t in WAREHOUSE_TABLES)) + (
    "SELECT " + ", ".join(f"{_PUBLISHED.get(c, c)} AS {c}" for c in _FACT_COLUMNS) + f" FROM good_fact_orders WHERE {_KNOWN}"
)
