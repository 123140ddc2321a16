"""Reports over small made-up star tables; the expected rows were worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ordersight.functions.clock import clock_hour, is_clock_time
from ordersight.functions.geo import geo_key
from ordersight.functions.metrics import rounded_mean
from ordersight.functions.numbers import parse_decimal, truncate_to_int
from ordersight.functions.text import recode
from ordersight.operators import checks, kpi, profile
from ordersight.schemas import RAW_SCHEMA
from ordersight.sources.csv import csv_scan, csv_write
from ordersight.streaming import deliveries

FACT = (
    "order_id string, courier_id string, restaurant_id bigint, date_id bigint, location_id bigint, condition_id bigint, "
    "vehicle_type string, is_festival string, delivery_minutes double, distance_km double, is_on_time int, "
    "order_hour int, is_peak_hour boolean, time_ordered string, time_picked string"
)


@pytest.fixture(scope="module")
def star(spark):
    fact = [
        ("a", "C1", 1, 1, 1, 1, "scooter", "No", 20.0, 3.0, 1, 12, True, "12:00:00", "12:10:00"),
        ("b", "C1", 1, 1, 1, 1, "scooter", "No", 25.0, 7.0, 1, 12, True, "12:30:00", "12:40:00"),
        ("c", "C2", 1, 2, 2, 2, "bicycle", "Yes", 40.0, 12.0, 0, 9, False, "09:00:00", "09:05:00"),
        ("d", "C9", None, 2, 2, 2, "bicycle", "Yes", 35.0, 25.0, 0, None, False, "9:00", "09:05:00"),
    ]
    return {
        "fact_orders": spark.createDataFrame(fact, FACT),
        "dim_courier": spark.createDataFrame(
            [("C1", 30, 4.5, 1), ("C1", 31, 4.5, 1), ("C2", 40, 4.0, 2), (None, 20, 4.0, 2)],
            "courier_id string, courier_age int, courier_rating double, vehicle_condition int",
        ),
        "dim_restaurant": spark.createDataFrame([(1, 12.9, 80.2)], "restaurant_id bigint, restaurant_lat double, restaurant_lng double"),
        "dim_date": spark.createDataFrame(
            [(1, datetime.date(2023, 1, 10)), (2, datetime.date(2023, 1, 16))], "date_id bigint, order_date date"
        ),
        "dim_location": spark.createDataFrame([(1, "Urban"), (2, "Metropolitan")], "location_id bigint, city_type string"),
        "dim_conditions": spark.createDataFrame([(1, "Sunny", "Low"), (2, "Fog", "Jam")], "condition_id bigint, weather string, traffic string"),
    }


def found(df):
    return [tuple(r) for r in df.collect()]


def test_weekly_sla(star):
    assert found(kpi.kpi_weekly_sla(star["fact_orders"], star["dim_date"])) == [
        (datetime.date(2023, 1, 9), 2, 2, 22.5, 100.0),
        (datetime.date(2023, 1, 16), 2, 0, 37.5, 0.0),
    ]


def test_bottlenecks(star):
    assert sorted(found(kpi.kpi_bottlenecks(star["fact_orders"], star["dim_conditions"]))) == [
        ("Peak Hour: No", 2, 37.5, 0.0),
        ("Peak Hour: Yes", 2, 22.5, 100.0),
        ("Traffic: Jam", 2, 37.5, 0.0),
        ("Traffic: Low", 2, 22.5, 100.0),
        ("Vehicle: bicycle", 2, 37.5, 0.0),
        ("Vehicle: scooter", 2, 22.5, 100.0),
        ("Weather: Fog", 2, 37.5, 0.0),
        ("Weather: Sunny", 2, 22.5, 100.0),
    ]


def test_courier_with_two_dimension_rows_joins_each(star):
    rows = found(kpi.courier_rank_all(star["fact_orders"], star["dim_courier"], min_orders=1))
    assert sorted(rows) == [
        ("C1", 30, 4.5, 1, 2, 22.5, 100.0, 1, 2),
        ("C1", 31, 4.5, 1, 2, 22.5, 100.0, 1, 2),
        ("C2", 40, 4.0, 2, 1, 40.0, 0.0, 3, 1),
    ]


def test_distance_hotspots(star):
    assert sorted(found(kpi.kpi_distance_hotspots(star["fact_orders"], star["dim_location"]))) == [
        ("Metropolitan", "10-20 km (long)", 1, 40.0, 0.0),
        ("Metropolitan", "20+ km (very long)", 1, 35.0, 0.0),
        ("Urban", "0-5 km (short)", 1, 20.0, 100.0),
        ("Urban", "5-10 km (medium)", 1, 25.0, 100.0),
    ]


def test_restaurant_preparation(star):
    assert found(kpi.kpi_restaurant_prep(star["fact_orders"], star["dim_restaurant"], min_orders=3)) == [
        (1, 12.9, 80.2, 3, 8.3, 28.3, 66.7)
    ]


def test_festival_worst_conditions_and_hours(star):
    fact = star["fact_orders"]
    assert found(kpi.kpi_festival_impact(fact)) == [("No", 2, 22.5, 5.0, 100.0, None), ("Yes", 2, 37.5, 18.5, 0.0, 15.0)]
    assert found(kpi.kpi_worst_conditions(fact, star["dim_conditions"], k=1)) == [("Fog", "Jam", 2, 37.5, 0.0)]
    assert sorted(found(kpi.kpi_hourly_sla(fact)), key=str) == [
        (12, True, 2, 22.5, 100.0),
        (9, False, 1, 40.0, 0.0),
        (None, False, 1, 35.0, 0.0),
    ]


def test_all_reports_hold_every_measure(star):
    rows = found(kpi.all_reports(star))
    assert ("kpi_weekly_sla", "2023-01-09", None, "avg_delivery_min", 22.5) in rows
    assert ("kpi_festival_impact", "No", None, "delivery_min_diff_vs_no_festival", None) in rows
    assert ("kpi_worst_conditions", "Fog", "Jam", "order_count", 2.0) in rows


def test_key_checks(star):
    assert found(checks.unmatched_foreign_keys(star["fact_orders"], "courier_id", star["dim_courier"].selectExpr("courier_id as _dim_key"))) == [
        ("courier_id", "C9", 1)
    ]
    assert sorted(found(checks.primary_key_violations("dim_courier", star["dim_courier"])), key=str) == [
        ("dim_courier", "C1", 2),
        ("dim_courier", None, 1),
    ]


def test_means_do_not_depend_on_row_order(spark):
    minutes = [57.42, 10.1, 20.35, 31.07, 12.31]  # sums to 131.25, a mean of 26.25
    for turn in range(5):
        rows = spark.createDataFrame([(m,) for m in minutes[turn:] + minutes[:turn]], "m double").coalesce(1)
        assert rows.agg(rounded_mean("m")).first()[0] == 26.3


def test_values_that_do_not_fit(spark):
    big = "9" * 309
    rows = spark.createDataFrame([("99999999999", "12:00:00\n"), (big, "12:00:00"), ("1" + "0" * 308, None)], "n string, t string")
    got = found(rows.select(truncate_to_int(parse_decimal("n")), parse_decimal("n"), is_clock_time("t"), clock_hour("t")))
    assert got == [(None, 99999999999.0, False, None), (None, None, True, 12), (None, 1e308, False, None)]


def test_restaurant_keys_of_odd_coordinates(spark):
    rows = spark.createDataFrame([(-0.0, 1e16), (12.97284, -1.5e15), (-0.00001, 1234567890123456.5)], "a double, b double")
    assert [r[0] for r in rows.select(geo_key("a", "b")).collect()] == [
        "-0.0_10000000000000000.0",
        "12.9728_-1500000000000000.0",
        "-0.0_1234567890123456.5",
    ]


def test_recoding_maps_each_value_once(spark):
    rows = spark.createDataFrame([("A",), ("B",), ("AB",), (None,)], "v string")
    assert [r[0] for r in rows.select(recode("v", {"A": "B", "B": "C"})).collect()] == ["B", "C", "AB", None]


def test_csv_keeps_null_empty_and_private_characters_apart(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "", 'a "quoted", line\nbreak')], "n int, a string, b string")
    csv_write(rows, f"{scratch_dir}/odd_text_csv")
    assert sorted(found(csv_scan(spark, f"{scratch_dir}/odd_text_csv", rows.schema))) == sorted(found(rows))


def test_odd_white_space_is_counted(spark):
    rows = spark.createDataFrame([(" a ", "\t a"), ("a ", "　"), ("a\tb", "  "), (None, "x\n")], "p string, q string")
    assert found(profile.odd_white_space(rows, ["p", "q"])) == [("p", 1), ("q", 3)]


def test_streams_read_a_table_of_several_files(spark, scratch_dir):
    # Made-up export lines: ten orders, each sent twice.
    text = [F.lit("x").alias(f.name) for f in RAW_SCHEMA.fields if f.name not in ("row_seq", "ID")]
    lines = spark.range(20).select(F.col("id").alias("row_seq"), F.concat(F.lit("0x"), F.col("id") % 10).alias("ID"), *text)
    lines.select(*[f.name for f in RAW_SCHEMA.fields]).repartition(4).write.parquet(f"{scratch_dir}/parts/deliveries_raw.parquet")
    kept = deliveries.stream_dedupe_orders(spark, f"{scratch_dir}/parts")
    assert sorted(r.row_seq for r in kept.collect()) == list(range(10))
    assert deliveries.stream_drop_funnel(spark, f"{scratch_dir}/parts").first().rows_before == 20
