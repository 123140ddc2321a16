"""Couriers' timelines, split kitchens, published versions and damaged CSV files; all rows are made up for the tests."""

from __future__ import annotations

import datetime
import math
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.operators import kitchens, kpi, timelines
from ordersight.plans import jobs
from ordersight.schemas import STAGED_FACT_DDL, STAR_SCHEMAS, STAR_TABLES
from ordersight.session import fresh_name
from ordersight.sources import published, warehouse
from ordersight.sources.csv import csv_scan_checked
from tests.conftest import rows_of

DAY = datetime.date(2023, 1, 9)


def at(hour: int, minute: int = 0, day: int = 0) -> datetime.datetime:
    return datetime.datetime(2023, 1, 9 + day, hour, minute)


def test_courier_who_changes_twice(spark):
    rows = [
        (1, "C1", DAY, "10:00:00", 30.0, 4.5, 1.0),
        (2, "C1", DAY, "12:00:00", None, 4.5, 1.0),  # nothing new
        (3, "C1", DAY, "15:00:00", 31.0, None, 1.0),  # first change
        (4, "C1", DAY + datetime.timedelta(1), "09:00:00", None, None, 2.0),  # second change
        (5, "C1", DAY, "13:00:00", None, 4.5, None),  # arrives late, belongs before the first change
        (6, "C2", DAY, "10:00:00", None, None, None),
        (7, None, DAY, "10:00:00", 50.0, 1.0, 0.0),
        (8, "C1", DAY, "24:00:00", 50.0, 1.0, 0.0),  # no valid time
    ]
    schema = "row_seq long, courier_id string, order_date date, time_ordered string, courier_age double, courier_rating double, vehicle_condition double"
    found = timelines.courier_history(spark.createDataFrame(rows, schema).repartition(3))
    first, second, third = (30.0, 4.5, 1.0, at(10), at(15)), (31.0, 4.5, 1.0, at(15), at(9, day=1)), (31.0, 4.5, 2.0, at(9, day=1), None)
    held = {r[0]: tuple(r[2:7]) for r in found.drop("starts_period").collect()}
    assert held == {1: first, 2: first, 3: second, 4: third, 5: first, 6: (None, None, None, at(10), None), 7: (None,) * 5, 8: (None,) * 5}
    periods = timelines.courier_periods(found).where("courier_id = 'C1'")
    assert rows_of(periods) == [("C1", *p) for p in (first, second, third)]


def test_open_deliveries_match_brute_force(spark):
    made = random.Random(2)
    fact = [(f"o{i}", f"c{i % 3}", made.choice([1, 2]), f"{made.choice([0, 11, 12, 23])}:{made.randrange(60)}:00", made.choice([0.0, 10.0, 30.5, 90.0])) for i in range(120)]
    fact += [fact[0], ("x", "c0", None, "10:00:00", 10.0), ("y", "c0", 1, "25:00:00", 10.0), ("z", "c9", 1, "10:00:00", None)]
    dates = spark.createDataFrame([(1, DAY), (2, DAY + datetime.timedelta(1)), (3, None)], "date_id long, order_date date")
    rows = spark.createDataFrame(fact, "order_id string, courier_id string, date_id long, time_ordered string, delivery_minutes double")
    found = {r.courier_id: tuple(r)[1:] for r in timelines.open_deliveries(rows, dates).collect()}
    expected = {}
    for courier in ("c0", "c1", "c2"):
        spans = []
        for _, who, day, time, minutes in set(fact):
            if who == courier and day and minutes and time != "25:00:00":
                hour, minute, _ = map(int, time.split(":"))
                start = (day - 1) * 86400 + hour * 3600 + minute * 60
                spans.append((start, start + round(minutes * 60)))
        seconds = [sum(a <= t < b for a, b in spans) for t in range(3 * 86400)]
        first = seconds.index(max(seconds))
        expected[courier] = (len(spans), max(seconds), at(0) + datetime.timedelta(seconds=first), sum(n > 0 for n in seconds), sum(n > 1 for n in seconds))
    assert found == expected


def metres(a: tuple, b: tuple) -> float:
    lat1, lng1, lat2, lng2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def test_close_restaurants_match_brute_force(spark):
    made = random.Random(8)
    centres = [(12.97, 80.25), (0.0, 0.0), (69.99995, 179.99999), (-33.5, -70.1)]
    places = [(lat + made.uniform(-4e-4, 4e-4), (lng + made.uniform(-6e-4, 6e-4) + 180) % 360 - 180) for lat, lng in centres for _ in range(40)]
    rows = spark.createDataFrame([*((i, *p) for i, p in enumerate(places)), (900, None, None)], "restaurant_id long, restaurant_lat double, restaurant_lng double")
    near = {(i, j) for i, a in enumerate(places) for j, b in enumerate(places) if i < j and metres(a, b) <= 20}
    assert len(near) > 20
    assert {tuple(r) for r in kitchens.close_restaurants(rows).collect()} == near


def test_a_chain_of_restaurants_is_one_kitchen(spark):
    step = 15 / 111_195
    schema = "restaurant_id long, restaurant_key string, restaurant_lat double, restaurant_lng double"
    places = [(i, 12.97 + i * step, 80.25) for i in range(1, 6)] + [(9, 13.5, 80.25)]
    orders = spark.createDataFrame([(i, lat, lng) for i, lat, lng in places for _ in range(i)] + [(0, None, None)], "row_seq long, restaurant_lat double, restaurant_lng double")
    keys = {r.restaurant_lat: r.restaurant_key for r in kitchens.with_restaurant_key(orders).collect()}
    rows = spark.createDataFrame([(i, keys[lat], lat, lng) for i, lat, lng in places] + [(10, None, None, None)], schema)
    assert rows_of(kitchens.kitchens(rows, orders)) == [*((i, 1, i, 15) for i in range(1, 6)), (9, 9, 9, 9), (10, 10, 1, 1)]


def star(spark, **changed) -> dict:
    """One row in each staged star table, or those given."""
    order = ("o1", "C1", 1, 1, 1, 1, "Meal", "bike", 0, "No", 30.5, 5.0, 0, 12, True, "12:00:00", "12:10:00", 12.9, 80.2)
    rows = {
        "dim_courier": [("C1", 30, 4.5, 1)],
        "dim_restaurant": [(1, "12.9_80.2", 12.9, 80.2)],
        "dim_date": [(1, DAY, "Monday", False, "January", 2023)],
        "dim_location": [(1, "Urban")],
        "dim_conditions": [(1, "Sunny", "Low")],
        "fact_orders": [order],
    }
    rows |= changed
    return {t: spark.createDataFrame(rows[t], STAGED_FACT_DDL if t == "fact_orders" else STAR_SCHEMAS[t]) for t in STAR_TABLES}


def order(number: str, courier: str | None = "C1", km: float = 5.0, minutes: float = 30.5) -> tuple:
    return (number, courier, 1, 1, 1, None, "Meal", "bike", 0, "No", minutes, km, 0, 12, True, "12:00:00", "12:10:00", 12.9, 80.2)


def test_bad_rows_are_set_aside_with_their_reason(spark, scratch_dir):
    home = f"{scratch_dir}/{uuid.uuid4().hex}"
    fact = [order("a"), order("a"), order("b", km=12_000.0), order("c", "C2"), order("d", "C3"), order("e"), order("e", km=6.0), order(None), order("f", None)]
    tables = star(spark, dim_courier=[("C1", 30, 4.5, 1), ("C2", 30, 4.5, 1), ("C2", 31, 4.5, 1)], fact_orders=fact)
    report = {r.table_name: tuple(r)[1:] for r in published.publish(spark, tables, home).collect()}
    assert report["fact_orders"] == (9, 2, 6) and report["dim_courier"] == (3, 1, 2) and report["dim_date"] == (1, 1, 0)
    fact = published.published_table(spark, home, "fact_orders")
    assert sorted((r.order_id, r.delivery_minutes) for r in fact.collect()) == [("a", 30), ("f", 30)]
    aside = {(r.order_id, r.reason) for r in published.published_table(spark, home, "set_aside_fact_orders").collect()}
    unknown = "not in its dimension: courier_id"
    assert aside == {("b", "value doesn't fit: distance_km"), ("c", unknown), ("d", unknown), ("e", "other rows have this order_id"), (None, "order_id is missing")}


def test_a_run_that_stops_halfway_leaves_the_old_version(spark, scratch_dir):
    home = f"{scratch_dir}/{uuid.uuid4().hex}"
    with pytest.raises(ValueError):
        published.published_table(spark, home, "fact_orders")
    published.publish(spark, star(spark), home)
    broken = star(spark, fact_orders=[order("new")])
    broken["fact_orders"] = broken["fact_orders"].withColumn("order_id", F.raise_error(F.lit("disk lost")).cast("string"))
    with pytest.raises(Exception, match="disk lost"):
        published.publish(spark, broken, home)
    assert [r.order_id for r in published.published_table(spark, home, "fact_orders").collect()] == ["o1"]
    published.publish(spark, star(spark, fact_orders=[order("new")]), home)
    assert [r.order_id for r in published.published_table(spark, home, "fact_orders").collect()] == ["new"]
    assert published.latest_version(spark, home)[0] == 2


def test_values_that_do_not_fit_are_loaded_as_null(spark, scratch_dir):
    db = fresh_name("misfits")
    loaded = jobs.load_warehouse(spark, star(spark, fact_orders=[order("a"), order("far", km=12_000.0)]), db, f"{scratch_dir}/{db}")
    assert {r.table_name: r.loaded_rows for r in loaded.collect()}["fact_orders"] == 2
    assert {r.order_id: r.distance_km is None for r in warehouse.warehouse_table(spark, db, "fact_orders").collect()} == {"a": False, "far": True}


def test_broken_csv_lines_are_set_aside(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    os.makedirs(f"{folder}/in")
    good = 'a,b,c\n1,"x, ""q""\nmore",z\n3,,""\n'
    for name, text in (("one", good + "5,a,b,x\n6,p,q\n"), ("two", 'a,b,c\n8,"open ""z"" ","e\nf",x\n9,a\n')):
        with open(f"{folder}/in/{name}.csv", "w") as file:
            file.write(text)
    rows, broken = csv_scan_checked(spark, f"{folder}/in", T.StructType.fromDDL("a string, b string, c string"), f"{folder}/out")
    assert rows_of(rows.drop("source_file")) == [("1", 'x, "q"\nmore', "z"), ("3", None, ""), ("6", "p", "q")]
    assert {(os.path.basename(r.source_file), r.broken_line) for r in broken.collect()} == {("one.csv", "5,a,b,x"), ("two.csv", '8,"open ""z"" ","e\nf",x'), ("two.csv", "9,a")}


def test_scorecard_reads_two_months_only(spark, scratch_dir, capsys):
    days = [datetime.date(2022, 11, 30), datetime.date(2022, 12, 5), datetime.date(2023, 1, 9), None]
    dates = spark.createDataFrame(list(enumerate(days)), "date_id long, order_date date")
    fact = spark.createDataFrame([("A", i % 4, float(i), i % 2) for i in range(40)] + [("B", 2, 10.0, 1)], "courier_id string, date_id long, delivery_minutes double, is_on_time int")
    by_month = kpi.store_by_month(fact, dates, f"{scratch_dir}/{uuid.uuid4().hex}")
    card = kpi.monthly_courier_scorecard(by_month)
    assert rows_of(card) == [(datetime.date(2023, 1, 1), "A", 10, 20.0, 0.0, 10, 100.0, -100.0), (datetime.date(2023, 1, 1), "B", 1, 10.0, 100.0, 0, None, None)]
    card.explain()
    filters = next(line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line).split("PartitionFilters: ")[1]
    assert "2023-01-01" in filters and "2022-12-01" in filters
