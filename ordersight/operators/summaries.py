"""Summaries for dashboards and stakeholders.

The fact is summed by its own keys first, so joins with dimensions and group
means see a few rows for each key, however busy one courier is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.labels import distance_bucket
from ordersight.functions.metrics import exact_sum
from ordersight.operators import cleaning
from ordersight.operators.kpi import MIN_COURIER_ORDERS, MIN_RESTAURANT_ORDERS
from ordersight.operators.star import lookup_keys

#: What an order's expected minutes depend on.
ORDER_CONDITIONS = ["condition_id", "is_festival", "distance_bucket"]


def dashboard_summary(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame, dim_conditions: DataFrame) -> DataFrame:
    """Orders, on-time orders, minutes and km for every combination of slicer values that occurs.

    All four measures can be added up over any selection. Null or unknown ids
    give null slicer values; an id that a dimension holds twice counts once.
    """
    keys = ["date_id", "location_id", "condition_id"]
    own = ["distance_bucket", "vehicle_type", "is_festival", "is_peak_hour"]
    sums = (
        fact.withColumn("distance_bucket", distance_bucket("distance_km"))
        .groupBy(*keys, *own)
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("is_on_time").alias("_on_time"),
            exact_sum("delivery_minutes").alias("_minutes"),
            exact_sum("distance_km").alias("_km"),
        )
    )
    slicers = []
    for dim, key, names in ((dim_date, keys[0], ["order_date"]), (dim_location, keys[1], ["city_type"]), (dim_conditions, keys[2], ["weather", "traffic"])):
        once = dim.groupBy(key).agg(F.min(F.struct(*names)).alias("_values"))
        sums = sums.join(once.select(key, "_values.*"), key, "left")
        slicers += names
    return sums.groupBy(*slicers, *own).agg(
        F.sum("_orders").alias("orders"),
        F.sum("_on_time").cast("long").alias("on_time_orders"),
        F.sum("_minutes").cast("double").alias("total_minutes"),
        F.sum("_km").cast("double").alias("total_km"),
    )


def delay_attribution(fact: DataFrame, courier_orders: int = MIN_COURIER_ORDERS, restaurant_orders: int = MIN_RESTAURANT_ORDERS) -> DataFrame:
    """How each busy courier's and restaurant's minutes compare with those usual under the same conditions.

    An order's expected minutes are the mean of all orders with its weather
    and traffic, festival flag and distance band. A ratio above 1 means slower
    than these explain. Rows without an id belong to no party.
    """
    parties = F.explode(
        F.array(
            F.struct(F.lit("courier").alias("party"), F.col("courier_id").cast("string").alias("party_id")),
            F.struct(F.lit("restaurant").alias("party"), F.col("restaurant_id").cast("string").alias("party_id")),
        )
    )
    orders = fact.withColumn("distance_bucket", distance_bucket("distance_km"))
    measures = [F.count(F.lit(1)).alias("_orders"), exact_sum("delivery_minutes").alias("_minutes"), F.count("delivery_minutes").alias("_timed")]
    usual = orders.groupBy(*ORDER_CONDITIONS).agg(*measures)
    usual = usual.select(*ORDER_CONDITIONS, F.try_divide(F.col("_minutes").cast("double"), F.col("_timed")).alias("_usual"))
    sums = orders.select(*ORDER_CONDITIONS, "delivery_minutes", parties.alias("p")).where("p.party_id is not null")
    sums = sums.groupBy("p.party", "p.party_id", *ORDER_CONDITIONS).agg(*measures)
    known = F.when(F.col("_usual").isNotNull(), F.col("_orders"))
    least = F.when(F.col("party") == "courier", F.lit(courier_orders)).otherwise(F.lit(restaurant_orders))
    return (
        lookup_keys(sums, usual, ORDER_CONDITIONS, "_usual")
        .groupBy("party", "party_id")
        .agg(
            F.sum("_orders").alias("orders"),
            F.try_divide(F.sum("_minutes").cast("double"), F.sum("_timed")).alias("avg_delivery_min"),
            F.try_divide(F.sum(F.col("_orders") * F.col("_usual")), F.sum(known)).alias("expected_min"),
        )
        .where(F.col("orders") >= least)
        .withColumn("delay_ratio", F.try_divide("avg_delivery_min", "expected_min"))
    )


def cleaning_treatment_report(raw: DataFrame) -> DataFrame:
    """How many lines the cleaning dropped, imputed or capped, by column and in all.

    One pass fits the cleaning's statistics and one counts. A gap that no
    statistic can fill is not counted. Shares are null for an empty export.
    """
    lines = cleaning.coerce_numeric(cleaning.with_drop_rule(cleaning.standardize_text(raw)))
    rule, kept = F.col("_rule"), F.col("_rule") == 0
    stats = cleaning.fit_ruled(lines)[0]
    fills = {
        "courier_age": stats.age_median,
        "courier_rating": stats.rating_median,
        "multi_deliveries": 0.0,
        "traffic": stats.traffic_mode,
        "weather": stats.weather_mode,
        "is_festival": "No",
    }
    treated: dict[str, dict[str, Column]] = {
        "dropped": {"time_ordered": rule == 1, "city_type": rule == 2, "restaurant_lat": rule >= 3},
        "imputed": {c: kept & F.col(c).isNull() & F.lit(fill is not None) for c, fill in fills.items()},
        "capped": {"delivery_minutes": kept & F.coalesce(F.col("delivery_minutes") > F.lit(stats.p99_minutes), F.lit(False))},
    }
    counts = []
    for treatment, columns in treated.items():
        touched = F.greatest(*columns.values(), F.lit(False))
        for name, lines_hit in (columns | {"any": touched}).items():
            counts.append(F.struct(F.lit(treatment).alias("treatment"), F.lit(name).alias("column_name"), F.count_if(lines_hit).alias("affected_rows")))
    rows = lines.agg(F.count(F.lit(1)).alias("_lines"), F.array(*counts).alias("_counts")).select("_lines", F.inline("_counts"))
    whole = lambda c: c.cast("decimal(20,0)")
    share = F.round(F.try_divide(whole(F.col("affected_rows") * 100), whole(F.col("_lines"))), 2)
    return rows.select("treatment", "column_name", "affected_rows", share.cast("double").alias("pct"))
