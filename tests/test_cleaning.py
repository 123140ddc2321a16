"""Cleaning rules on small raw exports made up for the tests."""

from __future__ import annotations

import pytest

from ordersight.operators import cleaning
from ordersight.schemas import RAW_COLUMNS, RAW_SCHEMA

# A plausible raw line, made up for the tests; each test changes some fields.
BASE = {
    "ID": "0x1", "Delivery_person_ID": "C1 ", "Delivery_person_Age": "30", "Delivery_person_Ratings": "4.5",
    "Restaurant_latitude": "12.97", "Restaurant_longitude": "80.25", "Delivery_location_latitude": "13.0",
    "Delivery_location_longitude": "80.3", "Order_Date": "19-03-2022", "Time_Orderd": "12:00:00",
    "Time_Order_picked": "12:10:00", "Weatherconditions": "conditions Sunny", "Road_traffic_density": "Low ",
    "Vehicle_condition": "1", "Type_of_order": "Meal ", "Type_of_vehicle": "scooter ", "multiple_deliveries": "0",
    "Festival": "No ", "City": "Urban ", "Time_taken_min": "(min) 24",
}


def raw_rows(spark, changes):
    rows = [(i + 1, *[{**BASE, **c}.get(col) for col in RAW_COLUMNS[1:]]) for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, RAW_SCHEMA).repartition(3)


def by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("row_seq").select(*cols).collect()]


def test_only_plausible_latitudes_survive(spark):
    raw = raw_rows(spark, [{"Restaurant_latitude": v} for v in ["0", "-12.9", "5.99", "6", None, "NaN", "6.0 "]])
    assert by_seq(cleaning.surviving_rows(raw), "row_seq") == [(4,), (7,)]


def test_lines_are_dropped_by_standardised_values(spark):
    wide = "\u3000"
    changes = [{"City": f"{wide}NaN "}, {"City": "\tUrban"}, {"Time_Orderd": "NaN\t"}, {"City": None}, {"City": ""}, {"Restaurant_latitude": f"{wide}7{wide}"}]
    assert by_seq(cleaning.surviving_rows(raw_rows(spark, changes)), "row_seq") == [(2,), (5,), (6,)]


def test_deciding_on_drops_repeats_few_text_steps(spark):
    plan = cleaning.surviving_rows(raw_rows(spark, [{}]))._jdf.queryExecution().optimizedPlan().toString()
    condition = plan.split("Filter ", 1)[1].split("Logical", 1)[0].split("\n+-", 1)[0]
    assert 0 < condition.count("trim(") <= 8


def test_a_row_failing_two_rules_is_charged_to_the_first(spark):
    raw = raw_rows(spark, [{"Time_Orderd": "NaN", "Restaurant_latitude": "0"}, {"City": "NaN"}, {}])
    funnel = sorted(cleaning.drop_funnel(cleaning.standardize_text(raw)).collect(), key=lambda r: r.step)
    assert [(r.rule, r.rows_before, r.rows_dropped, r.rows_after) for r in funnel] == [
        ("time_ordered_null", 3, 1, 2),
        ("city_type_null", 2, 1, 1),
        ("restaurant_lat_zero", 1, 0, 1),
        ("restaurant_lat_below_6", 1, 0, 1),
    ]


def test_missing_age_takes_the_median_then_drops_the_fraction(spark):
    raw = raw_rows(spark, [{"Delivery_person_Age": "29"}, {"Delivery_person_Age": "30"}, {"Delivery_person_Age": "NaN"}])
    cleaned = cleaning.clean_deliveries(raw)
    assert by_seq(cleaned, "courier_age") == [(29,), (30,), (29,)]


def test_mode_ties_go_to_the_smallest_value_and_prefixed_nan_is_missing(spark):
    traffic = ["b", "a", "b", "a", "NaN"]
    weather = ["conditions Fog", "conditions Fog", "conditions NaN", "conditions Sunny", "conditions Sunny"]
    raw = raw_rows(spark, [{"Road_traffic_density": t, "Weatherconditions": w} for t, w in zip(traffic, weather)])
    cleaned = cleaning.clean_deliveries(raw)
    assert [r[0] for r in by_seq(cleaned, "traffic")] == ["b", "a", "b", "a", "a"]
    assert [r[0] for r in by_seq(cleaned, "weather")] == ["Fog", "Fog", "Fog", "Sunny", "Sunny"]


def test_minutes_are_capped_at_the_exact_p99_and_nulls_stay(spark):
    minutes = ["(min) 1", "(min) 2", "(min) 3", "(min) 10", "(min) NaN"]
    cleaned = cleaning.clean_deliveries(raw_rows(spark, [{"Time_taken_min": m} for m in minutes]))
    got = [r[0] for r in by_seq(cleaned, "delivery_minutes")]
    assert got[:3] == [1.0, 2.0, 3.0]
    assert got[3] == pytest.approx(9.79)
    assert got[4] is None
    assert [r[0] for r in by_seq(cleaned, "is_on_time")] == [1, 1, 1, 1, 0]
