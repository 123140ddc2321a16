"""Dashboard, attribution, treatment, forecast and append jobs on made-up orders; expected rows worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ordersight.operators import cleaning, star, summaries
from ordersight.plans import jobs
from ordersight.schemas import RAW_COLUMNS, RAW_SCHEMA, STAR_TABLES
from ordersight.session import fresh_name, run_folder
from ordersight.sources import warehouse

FACT = (
    "courier_id string, restaurant_id bigint, date_id bigint, location_id bigint, condition_id bigint, vehicle_type string, "
    "is_festival string, is_peak_hour boolean, delivery_minutes double, distance_km double, is_on_time int"
)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def order(row_seq, **values):
    """A raw line that survives cleaning, made up for the tests."""
    line = {
        "row_seq": row_seq, "ID": f"0x{row_seq} ", "Delivery_person_ID": "C1 ", "Delivery_person_Age": "30", "Delivery_person_Ratings": "4.5",
        "Restaurant_latitude": "12.9", "Restaurant_longitude": "77.6", "Delivery_location_latitude": "12.95", "Delivery_location_longitude": "77.65",
        "Order_Date": "09-01-2023", "Time_Orderd": "12:00:00", "Time_Order_picked": "12:10:00", "Weatherconditions": "conditions Sunny",
        "Road_traffic_density": "Low ", "Vehicle_condition": "1", "Type_of_order": "Meal ", "Type_of_vehicle": "scooter ",
        "multiple_deliveries": "0", "Festival": "No ", "City": "Urban ", "Time_taken_min": "(min) 20",
    }
    return tuple((line | values)[c] for c in RAW_COLUMNS)


def test_dashboard_keeps_orders_without_a_dimension_row(spark):
    rows = [
        ("C1", 1, 1, 1, 1, "scooter", "No", True, 20.5, 3.0, 1),
        ("C1", 1, 1, 1, 1, "scooter", "No", True, 40.25, 4.5, 0),
        ("C2", 1, None, 9, 1, "scooter", "No", True, 10.0, 3.0, 1),
    ]
    day = datetime.date(2023, 1, 9)
    got = summaries.dashboard_summary(
        spark.createDataFrame(rows, FACT),
        spark.createDataFrame([(1, day), (1, day)], "date_id bigint, order_date date"),
        spark.createDataFrame([(1, "Urban")], "location_id bigint, city_type string"),
        spark.createDataFrame([(1, "Sunny", "Low")], "condition_id bigint, weather string, traffic string"),
    )
    band = got.first()["distance_bucket"]
    assert found(got) == sorted(
        [
            (day, "Urban", "Sunny", "Low", band, "scooter", "No", True, 2, 1, 60.75, 7.5),
            (None, None, "Sunny", "Low", band, "scooter", "No", True, 1, 1, 10.0, 3.0),
        ],
        key=str,
    )


def test_attribution_compares_with_orders_under_equal_conditions(spark):
    same = ("scooter", "No", True)
    rows = [
        ("C1", 1, 1, 1, None, *same, 30.0, 3.0, 1),
        ("C2", None, 1, 1, None, *same, 10.0, 3.0, 1),
        ("C1", 1, 1, 1, 2, *same, 50.0, 3.0, 0),
    ]
    got = summaries.delay_attribution(spark.createDataFrame(rows, FACT), courier_orders=1, restaurant_orders=2)
    assert found(got) == [
        ("courier", "C1", 2, 40.0, 35.0, 40 / 35),
        ("courier", "C2", 1, 10.0, 20.0, 0.5),
        ("restaurant", "1", 2, 40.0, 35.0, 40 / 35),
    ]


def test_treatment_report_counts_each_line_once(spark):
    lines = [
        order(1),
        order(2, Time_Orderd="NaN ", City="NaN "),
        order(3, Restaurant_latitude="0.0"),
        order(4, Delivery_person_Age="2O", Festival="NaN "),
        order(5, Time_taken_min="(min) 90"),
    ]
    got = {(r.treatment, r.column_name): (r.affected_rows, r.pct) for r in summaries.cleaning_treatment_report(spark.createDataFrame(lines, RAW_SCHEMA)).collect()}
    assert len(got) == 13
    hit = {k for k, (n, _) in got.items() if n}
    assert hit == {
        ("dropped", "time_ordered"), ("dropped", "restaurant_lat"), ("dropped", "any"), ("imputed", "courier_age"),
        ("imputed", "is_festival"), ("imputed", "any"), ("capped", "delivery_minutes"), ("capped", "any"),
    }
    assert got["dropped", "any"] == (2, 40.0)
    assert got["imputed", "any"] == (1, 20.0)
    empty = summaries.cleaning_treatment_report(spark.createDataFrame([], RAW_SCHEMA)).collect()
    assert [(r.affected_rows, r.pct) for r in empty] == [(0, None)] * 13


def test_later_batches_extend_the_warehouse(spark):
    db, out = fresh_name("warehouse"), run_folder(spark, "append-test")
    raw = lambda *lines: spark.createDataFrame(lines, RAW_SCHEMA)
    stored = lambda: {t: found(warehouse.warehouse_table(spark, db, t)) for t in STAR_TABLES}
    first = jobs.run_deliveries_to_warehouse(spark, raw(order(1), order(2, City="Metropolitian ")), f"{out}/1", db)
    before = stored()
    later = raw(
        order(3, ID="0x1", Time_taken_min="(min) 55"),
        order(4, City="Semi-Urban ", Delivery_person_ID="C2 ", Delivery_person_Age="NaN "),
        order(5, Delivery_person_Age="44"),
    )
    assert jobs.append_deliveries(spark, later, first.cleaning.statistics, f"{out}/2", db)
    after = stored()
    assert all(set(before[t]) <= set(after[t]) for t in STAR_TABLES)
    assert [r[0] for r in after["fact_orders"]] == ["0x1", "0x2", "0x4", "0x5"]
    assert after["dim_location"] == [(1, "Urban"), (2, "Metropolitan"), (3, "Semi-Urban")]
    assert [r[:2] for r in after["dim_courier"]] == [("C1", 30), ("C2", 30)]
    assert jobs.append_deliveries(spark, later, first.cleaning.statistics, f"{out}/3", db)
    assert stored() == after
    broken = raw(order(6), order(7, Delivery_person_ID="NaN "))
    assert not jobs.append_deliveries(spark, broken, first.cleaning.statistics, f"{out}/4", db)
    assert stored() == after


def test_jobs_store_their_step_reports(spark):
    out = run_folder(spark, "reports-test")
    lines = [order(1), order(2, City="NaN "), order(3, Delivery_person_Age="40")]
    run = jobs.run_cleaning(spark, spark.createDataFrame(lines, RAW_SCHEMA), f"{out}/orders_cleaned")
    jobs.run_star_schema(spark, run.cleaned, f"{out}/star")
    assert [r.rows_dropped for r in spark.read.parquet(f"{out}/orders_cleaned_funnel").orderBy("step").collect()] == [0, 1, 0, 0]
    assert found(spark.read.parquet(f"{out}/orders_cleaned_statistics")) == [(35.0, 4.5, "Low", "Sunny", 20.0)]
    report = {(r.kind, r.name): r.n for r in spark.read.parquet(f"{out}/star/report").collect()}
    assert report["rows", "fact_orders"] == 2
    assert report["null_keys", "restaurant_id"] == 0


def test_row_at_a_position(spark):
    rows = spark.createDataFrame([(i,) for i in (70, 10, 40)], "row_seq bigint").repartition(3)
    assert [star.row_seq_at(rows, i) for i in (1, 2, 3, 4)] == [10, 40, 70, None]
    assert star.row_seq_at(rows.where(F.lit(False)), 1) is None
