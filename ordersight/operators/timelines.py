"""Couriers' orders in the order of time: attributes in force, and deliveries open at once.

One courier may hold a large share of all orders, so no task gets a courier's
whole timeline. It is cut into hours. Each hour is worked through by itself,
and what it needs from the hours before or after comes from one row for each.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordersight.functions.clock import moment, seconds_at
from ordersight.sources.tables import stored

ATTRIBUTES = ("courier_age", "courier_rating", "vehicle_condition")
HOUR = 3600
PART = ["courier_id", "_hour"]


class Hours(NamedTuple):
    """A courier's hours in order, all hours before one, and all after it, the nearest coming last."""

    all: WindowSpec
    before: WindowSpec
    after: WindowSpec


def _hours() -> Hours:
    courier, earlier = Window.partitionBy("courier_id"), (Window.unboundedPreceding, -1)
    order = courier.orderBy("_hour")
    return Hours(order, order.rowsBetween(*earlier), courier.orderBy(F.desc("_hour")).rowsBetween(*earlier))


def _in_hours(df: DataFrame) -> DataFrame:
    return df.withColumn("_hour", F.floor(F.col("at") / HOUR))


def courier_history(orders: DataFrame) -> DataFrame:
    """Each order's courier attributes in force when it was placed, and the period for which they held.

    Expects row_seq, courier_id, order_date, time_ordered and the attributes.
    An attribute in force is the latest that any order gave up to then;
    orders of one second follow each other by row_seq. A period is a stretch
    of orders with the same three attributes. It is valid from its first
    order up to the next period's. Orders without a courier or a time get
    nulls and affect no others. `starts_period` marks a period's first order.
    """
    orders = stored(orders.select("row_seq", "courier_id", seconds_at("order_date", "time_ordered").alias("at"), *ATTRIBUTES), "timed-orders")
    hours = _hours()
    placed = F.col("courier_id").isNotNull() & F.col("at").isNotNull()
    in_hour = Window.partitionBy(*PART).orderBy("at", "row_seq")
    upto = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    rows = _in_hours(orders.where(placed))
    given = lambda c: F.when(F.col(c).isNotNull(), F.struct("at", "row_seq"))
    latest = rows.groupBy(*PART).agg(*(F.max_by(c, given(c)).alias(f"_old_{c}") for c in ATTRIBUTES))
    old = [F.last(f"_old_{c}", True).over(hours.before).alias(f"_old_{c}") for c in ATTRIBUTES]
    latest = latest.select(*PART, (F.row_number().over(hours.all) > 1).alias("_goes_on"), *old)
    rows = rows.join(latest, PART).withColumns({c: F.coalesce(F.last(c, True).over(upto), F.col(f"_old_{c}")) for c in ATTRIBUTES})
    last_hour = F.when(F.col("_goes_on"), F.struct(*(F.col(f"_old_{c}").alias(c) for c in ATTRIBUTES)))
    rows = rows.withColumn("_now", F.struct(*ATTRIBUTES))
    rows = rows.withColumn("_last", F.coalesce(F.lag("_now").over(in_hour), last_hour))
    starts = F.col("_last").isNull() | ~F.col("_now").eqNullSafe(F.col("_last"))
    rows = stored(rows.select("row_seq", *PART, "at", *ATTRIBUTES, F.when(starts, F.col("at")).alias("_start")), "courier-attributes")

    near = rows.groupBy(*PART).agg(F.min("_start").alias("_first"), F.max("_start").alias("_final"))
    near = near.select(*PART, F.last("_final", True).over(hours.before).alias("_from"), F.last("_first", True).over(hours.after).alias("_to"))
    back = Window.partitionBy(*PART).orderBy(F.desc("at"), F.desc("row_seq")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(near, PART)
    rows = rows.withColumn("_since", F.coalesce(F.last("_start", True).over(upto), "_from"))
    rows = rows.withColumn("_until", F.coalesce(F.last("_start", True).over(back), "_to"))
    periods = {"valid_from": moment("_since"), "valid_to": moment("_until"), "starts_period": F.col("_start").isNotNull()}
    rows = rows.select("row_seq", "courier_id", *ATTRIBUTES, *(c.alias(name) for name, c in periods.items()))
    return rows.unionByName(orders.where(~placed).select("row_seq", "courier_id"), allowMissingColumns=True)


def courier_periods(history: DataFrame) -> DataFrame:
    """The courier dimension with its history: one row for each courier and period."""
    return history.where("starts_period").select("courier_id", *ATTRIBUTES, "valid_from", "valid_to")


def _timed_deliveries(fact: DataFrame, dates: DataFrame) -> DataFrame:
    start = seconds_at("order_date", "time_ordered")
    lasting = F.round(F.col("delivery_minutes") * 60).cast("long")
    rows = fact.distinct().join(dates.select("date_id", "order_date"), "date_id")
    return rows.select("courier_id", start.alias("start"), (start + lasting).alias("end")).where(F.col("end") > F.col("start"))


def open_deliveries(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """How many deliveries each courier had open at once, and for how long.

    A delivery is open from its order until its minutes have passed. Fact rows
    equal in every column count once; rows without a date, a valid time or
    minutes are left out.
    """
    event = lambda at, step: F.struct(F.col(at).alias("at"), F.lit(step).alias("step"))
    events = _timed_deliveries(fact, dates).select("courier_id", F.inline(F.array(event("start", 1), event("end", -1))))
    events = events.groupBy("courier_id", "at").agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("started"))
    events = stored(_in_hours(events), "delivery-events")

    hours = _hours()
    changes = events.groupBy(*PART).agg(F.sum("step").alias("_step"), F.min("at").alias("_first"))
    changes = changes.select(*PART, F.coalesce(F.sum("_step").over(hours.before), F.lit(0)).alias("_open"), F.lead("_first").over(hours.all).alias("_next"))
    in_hour = Window.partitionBy(*PART).orderBy("at")
    held = F.col("_open") + F.sum("step").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lasting = F.coalesce(F.lead("at").over(in_hour), "_next") - F.col("at")
    levels = events.join(changes, PART).select("courier_id", "at", "started", held.alias("held"), lasting.alias("seconds"))

    seconds = lambda least: F.coalesce(F.sum(F.when(F.col("held") >= least, F.col("seconds"))), F.lit(0))
    most: Column = F.max(F.struct("held", (-F.col("at")).alias("_less")))
    found = levels.groupBy(F.col("courier_id")).agg(
        F.sum("started").alias("deliveries"), most.alias("_most"), seconds(1).alias("open_seconds"), seconds(2).alias("stacked_seconds")
    )
    times = [F.col("_most.held").alias("max_open"), moment(-F.col("_most._less")).alias("max_open_from")]
    return found.select("courier_id", "deliveries", *times, "open_seconds", "stacked_seconds")
