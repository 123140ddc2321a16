"""Operational KPI reports over the star schema.

Each report joins the fact to at most one dimension and aggregates; Catalyst
pushes the partial aggregate below the shuffle and broadcasts a dimension when
its size allows. Averages are rounded to one decimal half away from zero, and
percentages are 100 * on-time rows / all rows, rounded the same way.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.calendar import week_start
from ordersight.functions.clock import elapsed_seconds
from ordersight.functions.labels import distance_bucket, peak_flag
from ordersight.functions.metrics import exact_sum, partial_sums, report_measures, rounded_mean, sla_rate
from ordersight.functions.text import factor_label
from ordersight.operators.checks import union_all
from ordersight.operators.ranking import global_ranks, lag_difference, top_bottom, top_k

MIN_COURIER_ORDERS = 20
MIN_RESTAURANT_ORDERS = 30
COURIER_RANK_LIMIT = 10
RESTAURANT_LIMIT = 15
CONDITIONS_LIMIT = 10

# Courier ranking order: on-time share best first, then the faster average.
COURIER_ORDER = (("on_time_pct", True), ("avg_delivery_min", False))


def kpi_weekly_sla(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, on-time orders, average minutes and SLA share per week starting Monday."""
    joined = fact.join(dim_date.select("date_id", "order_date"), "date_id", "inner")
    return (
        joined.groupBy(week_start("order_date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("is_on_time").cast("long").alias("on_time_orders"),
            rounded_mean("delivery_minutes").alias("avg_delivery_min"),
            sla_rate("is_on_time").alias("sla_pct"),
        )
        .orderBy(F.col("week_start").asc_nulls_last())
    )


def kpi_bottlenecks(fact: DataFrame, dim_conditions: DataFrame) -> DataFrame:
    """Orders, average minutes and SLA share by traffic, weather, peak hour and vehicle.

    One scan of the fact feeds four grouping sets. Traffic and weather come
    from a left join with the conditions, and rows without a matching
    condition are left out of those two breakdowns only.
    """
    conditions = dim_conditions.select(
        F.col("condition_id").alias("_cid"), F.col("weather").alias("_weather"), F.col("traffic").alias("_traffic")
    )
    joined = fact.join(conditions, fact["condition_id"] == conditions["_cid"], "left").withColumn(
        "_matched", F.col("_cid").isNotNull()
    )
    grouped = joined.groupingSets(
        [["_matched", "_traffic"], ["_matched", "_weather"], ["is_peak_hour"], ["vehicle_type"]],
        "_matched",
        "_traffic",
        "_weather",
        "is_peak_hour",
        "vehicle_type",
    ).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("order_count"),
        rounded_mean("delivery_minutes").alias("avg_delivery_min"),
        sla_rate("is_on_time").alias("sla_pct"),
    )
    # grouping_id bits follow the column order: _matched, _traffic, _weather, is_peak_hour, vehicle_type.
    traffic_set = 0b00111
    weather_set = 0b01011
    peak_set = 0b11101
    factor = (
        F.when(F.col("_set") == traffic_set, factor_label("Traffic: ", "_traffic"))
        .when(F.col("_set") == weather_set, factor_label("Weather: ", "_weather"))
        .when(
            F.col("_set") == peak_set,
            F.when(F.col("is_peak_hour"), F.lit("Peak Hour: Yes")).otherwise(F.lit("Peak Hour: No")),
        )
        .otherwise(factor_label("Vehicle: ", "vehicle_type"))
    )
    keep = ~F.col("_set").isin(traffic_set, weather_set) | F.col("_matched")
    return (
        grouped.where(keep)
        .select(factor.alias("factor"), "order_count", "avg_delivery_min", "sla_pct")
        .orderBy(F.col("avg_delivery_min").desc_nulls_last(), F.col("factor").asc_nulls_last())
    )


def courier_groups(fact: DataFrame, dim_courier: DataFrame, min_orders: int = MIN_COURIER_ORDERS) -> DataFrame:
    """Per courier and attribute row: orders, average minutes, on-time share; enough orders only.

    The fact is summed by courier before the join, so that a busy courier is
    one row there. A courier with several dimension rows joins each of them.
    """
    joined = fact.groupBy("courier_id").agg(*partial_sums()).join(dim_courier, "courier_id", "inner")
    return (
        joined.groupBy("courier_id", "courier_age", "courier_rating", "vehicle_condition")
        .agg(*report_measures("total_orders", "avg_delivery_min", "on_time_pct"))
        .where(F.col("total_orders") >= min_orders)
    )


def kpi_courier_ranking(
    fact: DataFrame, dim_courier: DataFrame, min_orders: int = MIN_COURIER_ORDERS, k: int = COURIER_RANK_LIMIT
) -> DataFrame:
    """Best and worst k couriers by rounded on-time share, then rounded average minutes."""
    groups = courier_groups(fact, dim_courier, min_orders)
    ranked = top_bottom(groups, COURIER_ORDER, k)
    return ranked.select(
        "courier_id",
        F.col("courier_age").cast("int"),
        F.col("courier_rating").cast("double"),
        "total_orders",
        "avg_delivery_min",
        "on_time_pct",
        "performance_group",
    ).orderBy(
        F.col("performance_group").asc(),
        F.col("on_time_pct").desc_nulls_last(),
        F.col("avg_delivery_min").asc_nulls_last(),
        F.col("courier_id").asc_nulls_last(),
    )


def courier_rank_all(fact: DataFrame, dim_courier: DataFrame, min_orders: int = MIN_COURIER_ORDERS) -> DataFrame:
    """Every qualifying courier group with its rank from the top and from the bottom."""
    groups = courier_groups(fact, dim_courier, min_orders)
    reverse = [(c, not d) for c, d in COURIER_ORDER]
    ranked = global_ranks(groups, {"top_rank": COURIER_ORDER, "bottom_rank": reverse})
    return ranked.select(
        "courier_id",
        F.col("courier_age").cast("int"),
        F.col("courier_rating").cast("double"),
        F.col("vehicle_condition").cast("int"),
        "total_orders",
        "avg_delivery_min",
        "on_time_pct",
        "top_rank",
        "bottom_rank",
    )


def kpi_distance_hotspots(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Orders, average minutes and SLA share per city type and distance band."""
    joined = fact.join(dim_location.select("location_id", "city_type"), "location_id", "inner")
    return (
        joined.groupBy("city_type", distance_bucket("distance_km").alias("distance_bucket"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            rounded_mean("delivery_minutes").alias("avg_delivery_min"),
            sla_rate("is_on_time").alias("sla_pct"),
        )
        .orderBy(F.col("city_type").asc_nulls_last(), F.col("avg_delivery_min").desc_nulls_last())
    )


def kpi_restaurant_prep(
    fact: DataFrame, dim_restaurant: DataFrame, min_orders: int = MIN_RESTAURANT_ORDERS, k: int = RESTAURANT_LIMIT
) -> DataFrame:
    """The k kitchens with the longest average order-to-pickup time, among busy ones."""
    prep = elapsed_seconds("time_ordered", "time_picked")
    sums = fact.groupBy("restaurant_id").agg(*partial_sums(), F.sum(prep).alias("_prep"), F.count(prep).alias("_prepared"))
    joined = sums.join(
        dim_restaurant.select("restaurant_id", "restaurant_lat", "restaurant_lng"), "restaurant_id", "inner"
    )
    grouped = (
        joined.groupBy("restaurant_id", "restaurant_lat", "restaurant_lng")
        .agg(
            *report_measures("total_orders", "avg_total_delivery_min", "sla_pct"),
            F.round(F.try_divide(F.sum("_prep"), F.sum("_prepared")) / F.lit(60.0), 1).alias("avg_prep_min"),
        )
        .where(F.col("total_orders") >= min_orders)
    )
    return top_k(grouped, [("avg_prep_min", True)], k, tie_keys=["restaurant_id"]).select(
        F.col("restaurant_id").cast("long"),
        F.col("restaurant_lat").cast("double"),
        F.col("restaurant_lng").cast("double"),
        "total_orders",
        "avg_prep_min",
        "avg_total_delivery_min",
        "sla_pct",
    )


def kpi_festival_impact(fact: DataFrame) -> DataFrame:
    """Festival against normal orders, with the rise in rounded average minutes."""
    grouped = fact.groupBy("is_festival").agg(
        F.count(F.lit(1)).alias("order_count"),
        rounded_mean("delivery_minutes").alias("avg_delivery_min"),
        rounded_mean("distance_km").alias("avg_distance_km"),
        sla_rate("is_on_time").alias("sla_pct"),
    )
    return lag_difference(
        grouped, "avg_delivery_min", "is_festival", "delivery_min_diff_vs_no_festival"
    ).orderBy(F.col("is_festival").asc_nulls_last())


def kpi_worst_conditions(fact: DataFrame, dim_conditions: DataFrame, k: int = CONDITIONS_LIMIT) -> DataFrame:
    """The k weather and traffic pairs with the slowest average delivery."""
    joined = fact.join(dim_conditions.select("condition_id", "weather", "traffic"), "condition_id", "inner")
    grouped = joined.groupBy("weather", "traffic").agg(
        F.count(F.lit(1)).alias("order_count"),
        rounded_mean("delivery_minutes").alias("avg_delivery_min"),
        sla_rate("is_on_time").alias("on_time_pct"),
    )
    return top_k(grouped, [("avg_delivery_min", True)], k, tie_keys=["weather", "traffic"])


def kpi_hourly_sla(fact: DataFrame) -> DataFrame:
    """Orders, average minutes and SLA share per hour of day at which orders were placed.

    A finer view of the peak-hour breakdown: each hour carries its peak flag,
    and rows whose order time is not a clock time form one group with a null
    hour. One partial aggregation over the fact; at most 25 groups.
    """
    return (
        fact.groupBy("order_hour")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            rounded_mean("delivery_minutes").alias("avg_delivery_min"),
            sla_rate("is_on_time").alias("sla_pct"),
        )
        .select(
            "order_hour",
            peak_flag("order_hour").alias("is_peak_hour"),
            "order_count",
            "avg_delivery_min",
            "sla_pct",
        )
        .orderBy(F.col("order_hour").asc_nulls_last())
    )


def _measures(report: str, rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """A report as (report, item_1, item_2, measure, value): its labels, and a row for each other column."""
    items = [F.col(c).cast("string") for c in labels] + [F.lit(None).cast("string")]
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in rows.columns if c not in labels]
    return rows.select(F.lit(report).alias("report"), items[0].alias("item_1"), items[1].alias("item_2"), F.inline(F.array(*values)))


def all_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The seven KPI reports of a star schema, measure by measure, in one table."""
    fact = tables["fact_orders"]
    reports = [
        ("kpi_weekly_sla", kpi_weekly_sla(fact, tables["dim_date"]), ["week_start"]),
        ("kpi_bottlenecks", kpi_bottlenecks(fact, tables["dim_conditions"]), ["factor"]),
        ("kpi_courier_ranking", kpi_courier_ranking(fact, tables["dim_courier"]), ["courier_id", "performance_group"]),
        ("kpi_distance_hotspots", kpi_distance_hotspots(fact, tables["dim_location"]), ["city_type", "distance_bucket"]),
        ("kpi_restaurant_prep", kpi_restaurant_prep(fact, tables["dim_restaurant"]), ["restaurant_id"]),
        ("kpi_festival_impact", kpi_festival_impact(fact), ["is_festival"]),
        ("kpi_worst_conditions", kpi_worst_conditions(fact, tables["dim_conditions"]), ["weather", "traffic"]),
    ]
    return union_all([_measures(*report) for report in reports])


def kpi_difference_intervals(fact: DataFrame, conditions: DataFrame, least: int = 30) -> DataFrame:
    """How much a group's mean minutes differ from the others', with a 95% confidence interval for each difference.

    Compares festival days with other days, and each weather and traffic pair
    with all other known ones. Orders are taken as independent. Sums are
    exact, so the bounds don't depend on how rows are partitioned.
    """
    minutes = F.col("delivery_minutes").try_cast("decimal(14,4)")
    sums = [F.count(minutes).alias("n"), F.sum(minutes).alias("s"), F.sum((minutes * minutes).cast("decimal(28,8)")).alias("q"), F.count(F.lit(1)).alias("orders")]
    summed = fact.groupBy("is_festival", "condition_id").agg(*sums)
    festival = summed.where("is_festival in ('Yes', 'No')").select(F.lit("festival").alias("comparison"), F.col("is_festival").alias("group_name"), "n", "s", "q", "orders")
    pair = F.concat_ws(" / ", "weather", "traffic").alias("group_name")
    known = summed.join(conditions.select("condition_id", pair), "condition_id")
    known = known.select(F.lit("conditions").alias("comparison"), "group_name", "n", "s", "q", "orders")
    names = ("n", "s", "q", "orders")
    groups = festival.unionByName(known).groupBy("comparison", "group_name").agg(*(F.sum(c).alias(c) for c in names))
    whole = groups.groupBy("comparison").agg(*(F.sum(c).alias(f"all_{c}") for c in names))
    both = groups.join(whole, "comparison").where("comparison = 'conditions' or group_name = 'Yes'")

    def mean_and_error(n: Column, s: Column, q: Column) -> tuple[Column, Column]:
        n, s, q = (c.cast("double") for c in (n, s, q))
        return s / n, (q - s * s / n) / (n - 1) / n

    rest = [F.col(f"all_{c}") - F.col(c) for c in names]
    both = both.withColumns({f"rest_{c}": r for c, r in zip(names, rest, strict=True)})
    both = both.where((F.col("orders") >= least) & (F.col("rest_orders") >= least) & (F.col("n") > 1) & (F.col("rest_n") > 1))
    (mean, error), (other, other_error) = (mean_and_error(*(F.col(f"{side}{c}") for c in names[:3])) for side in ("", "rest_"))
    margin = 1.96 * F.sqrt(F.greatest(error, F.lit(0.0)) + F.greatest(other_error, F.lit(0.0)))
    found = both.select("comparison", "group_name", "orders", (mean - other).alias("difference_min"), margin.alias("margin"))
    bounds = [(F.col("difference_min") - F.col("margin")).alias("low_min"), (F.col("difference_min") + F.col("margin")).alias("high_min")]
    return found.select("comparison", "group_name", "orders", "difference_min", *bounds)


def store_by_month(fact: DataFrame, dates: DataFrame, path: str) -> DataFrame:
    """Write the fact with each order's month, one folder for each month, and return it read back.

    Rows without a date are in a folder of their own. A month with many orders
    is written by several tasks.
    """
    dated = fact.join(dates.select("date_id", F.trunc("order_date", "month").alias("order_month")), "date_id", "left")
    dated.hint("rebalance", "order_month").write.partitionBy("order_month").parquet(path)
    return fact.sparkSession.read.schema(dated.schema).parquet(path)


def monthly_courier_scorecard(by_month: DataFrame) -> DataFrame:
    """Each courier's orders, average minutes and on-time share in the latest month, beside the month before.

    Expects the fact as `store_by_month` returns it; of its orders, only those
    of the two months are read. Without any dated order there are no rows.
    """
    latest = by_month.agg(F.max("order_month")).first()[0]
    month, before = F.lit(latest).cast("date"), F.add_months(F.lit(latest).cast("date"), -1)
    rows = by_month.where((F.col("order_month") == month) | (F.col("order_month") == before))
    now = F.col("order_month") == month
    sums = rows.groupBy("courier_id", "order_month").agg(F.count(F.lit(1)).alias("orders"), rounded_mean("delivery_minutes").alias("minutes"), sla_rate("is_on_time").alias("pct"))
    pick = lambda when, c: F.max(F.when(when, F.col(c)))
    both = sums.groupBy("courier_id").agg(
        pick(now, "orders").alias("orders"),
        pick(now, "minutes").alias("avg_delivery_min"),
        pick(now, "pct").alias("on_time_pct"),
        F.coalesce(pick(~now, "orders"), F.lit(0)).alias("previous_orders"),
        pick(~now, "pct").alias("previous_on_time_pct"),
    )
    change = F.round(F.col("on_time_pct") - F.col("previous_on_time_pct"), 1).alias("on_time_change")
    return both.where("orders is not null").select(month.alias("month_start"), *both.columns, change)


MAP_ZOOMS = range(5, 17)


def delivery_map_tiles(fact: DataFrame) -> DataFrame:
    """Orders, on-time orders and minutes for each tile of a web map, at every zoom level from 5 to 16.

    Orders are summed by the smallest tiles first; a tile of the next level
    holds four of them. Positions beyond 85 degrees or the date line are left out.
    """
    deepest = MAP_ZOOMS[-1]
    lat, side = F.radians("delivery_lat"), float(2**deepest)
    x = F.floor((F.col("delivery_lng") + 180) / 360 * side)
    y = F.floor((1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2 * side)
    inside = F.col("delivery_lat").between(-85, 85) & (F.col("delivery_lng") >= -180) & (F.col("delivery_lng") < 180)
    tiles = fact.where(inside).groupBy(x.alias("x"), y.alias("y"))
    tiles = tiles.agg(F.count(F.lit(1)).alias("orders"), F.sum("is_on_time").alias("on_time_orders"), exact_sum("delivery_minutes").alias("minutes"))
    level = lambda z: F.struct(
        F.lit(z).alias("zoom"), F.shiftright("x", deepest - z).cast("int").alias("tile_x"), F.shiftright("y", deepest - z).cast("int").alias("tile_y")
    )
    tiles = tiles.select(F.inline(F.array(*(level(z) for z in MAP_ZOOMS))), "orders", "on_time_orders", "minutes")
    sums = [F.sum(c).alias(c) for c in ("orders", "on_time_orders")]
    return tiles.groupBy("zoom", "tile_x", "tile_y").agg(*sums, F.sum("minutes").cast("double").alias("total_minutes"))
