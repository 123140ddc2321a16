"""Key checks guard the typed warehouse load: all tables or none."""

from __future__ import annotations

import datetime
import uuid

from ordersight.operators import checks
from ordersight.plans import jobs
from ordersight.schemas import STAR_SCHEMAS, WAREHOUSE_TABLES
from ordersight.sources import warehouse
from tests.conftest import tables_dir


def small_star(spark, fact_rows):
    """A tiny, valid star schema made up for the test; the fact rows vary per test."""
    tables = {
        "dim_courier": spark.createDataFrame([("C1", 30, 4.5, 1), ("C2", 25, 4.9, 2)], STAR_SCHEMAS["dim_courier"]),
        "dim_restaurant": spark.createDataFrame([(1, "12.9728_80.25", 12.972793, 80.249982)], STAR_SCHEMAS["dim_restaurant"]),
        "dim_date": spark.createDataFrame(
            [(1, datetime.date(2023, 1, 9), "Monday", False, "January", 2023)], STAR_SCHEMAS["dim_date"]
        ),
        "dim_location": spark.createDataFrame([(1, "Urban")], STAR_SCHEMAS["dim_location"]),
        "dim_conditions": spark.createDataFrame([(1, "Sunny", "Low")], STAR_SCHEMAS["dim_conditions"]),
    }
    fact_ddl = STAR_SCHEMAS["fact_orders"].replace("delivery_minutes int", "delivery_minutes double")
    tables["fact_orders"] = spark.createDataFrame(fact_rows, fact_ddl)
    return tables


def fact_row(order_id, courier="C1", date_id=1, minutes=42.5):
    return (order_id, courier, 1, date_id, 1, 1, "Meal", "scooter", 0, "No", minutes, 3.21, 0, 12, True,
            "12:00:00", "12:10:00", 12.98, 80.26)


def db_name():
    return f"wh_{uuid.uuid4().hex[:8]}"


def test_clean_load_writes_typed_tables(spark):
    tables = small_star(spark, [fact_row("A"), fact_row("B", courier="C2", minutes=43.5)])
    db = db_name()
    result = {r.table_name: r for r in jobs.load_warehouse(spark, tables, db).collect()}
    assert all(r.key_violations == 0 and r.loaded_rows == r.staged_rows for r in result.values())
    for table, declared in WAREHOUSE_TABLES.items():
        stored = warehouse.warehouse_table(spark, db, table)
        assert [(f.name, f.dataType.simpleString()) for f in stored.schema.fields] == declared
    minutes = sorted(r.delivery_minutes for r in warehouse.warehouse_table(spark, db, "fact_orders").collect())
    assert minutes == [42, 44]
    again = {r.table_name: r for r in jobs.load_warehouse(spark, tables, db).collect()}
    assert again == result


def test_duplicate_order_refuses_whole_load(spark):
    tables = small_star(spark, [fact_row("A"), fact_row("A"), fact_row("B")])
    db = db_name()
    result = {r.table_name: r for r in jobs.load_warehouse(spark, tables, db).collect()}
    assert result["fact_orders"].key_violations == 2
    assert all(r.loaded_rows == 0 for r in result.values())
    assert sorted(r.table_name for r in warehouse.warehouse_list(spark, db).collect()) == sorted(WAREHOUSE_TABLES)


def test_unknown_courier_refuses_and_null_key_is_reported(spark):
    tables = small_star(spark, [fact_row("A", courier="C9"), fact_row("B", date_id=None)])
    result = {r.table_name: r for r in jobs.load_warehouse(spark, tables, db_name()).collect()}
    assert result["fact_orders"].key_violations == 1
    unmatched = [tuple(r) for r in checks.check_foreign_keys(tables).collect()]
    assert unmatched == [("courier_id", "C9", 1)]
    nulls = {r.fk_column: r.null_count for r in checks.check_null_keys(tables["fact_orders"]).collect()}
    assert nulls == {"courier_id": 0, "restaurant_id": 0, "date_id": 1, "location_id": 0, "condition_id": 0}


def test_null_date_loads_when_keys_are_fine(spark):
    tables = small_star(spark, [fact_row("A"), fact_row("B", date_id=None)])
    result = {r.table_name: r for r in jobs.load_warehouse(spark, tables, db_name()).collect()}
    assert result["fact_orders"].loaded_rows == 2


def test_staged_tables_are_refused(spark):
    from ordersight.plans import pipeline_queries

    result = {r.table_name: r for r in pipeline_queries.load_warehouse(spark, tables_dir("sf0.001")).collect()}
    assert sum(r.key_violations for r in result.values()) > 0
    assert all(r.loaded_rows == 0 for r in result.values())
