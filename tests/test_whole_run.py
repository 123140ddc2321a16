"""The whole run from the raw export to the warehouse, and the warehouse's catalog."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import functions as F

from ordersight.operators import star
from ordersight.plans import jobs, pipeline_queries
from ordersight.schemas import STAR_TABLES, WAREHOUSE_TABLES
from ordersight.sources import warehouse
from ordersight.sources.tables import read_raw
from tests.conftest import rows_of, tables_dir


def _db():
    return f"wh_{uuid.uuid4().hex[:8]}"


def test_repeated_orders_refuse_the_whole_run(spark):
    folder = tables_dir("odd")
    result = {r.table_name: r for r in pipeline_queries.deliveries_to_warehouse(spark, folder).collect()}
    assert sorted(result) == sorted(STAR_TABLES)
    work = tempfile.mkdtemp(prefix="whole-run-")
    built = jobs.run_deliveries_to_warehouse(spark, read_raw(spark, folder), work, _db())
    fact = built.star.fact
    repeated = fact.groupBy("order_id").count().where(F.col("count") > 1).agg(F.sum("count")).first()[0] or 0
    for table in STAR_TABLES:
        assert result[table].staged_rows == built.star.tables[table].count()
    assert result["fact_orders"].key_violations == repeated
    assert all(result[t].key_violations == 0 for t in STAR_TABLES if t != "fact_orders")
    if repeated:
        assert all(r.loaded_rows == 0 for r in result.values())
    else:
        assert all(r.loaded_rows == r.staged_rows for r in result.values())


def test_unique_orders_load_and_a_rerun_gives_identical_tables(spark):
    raw = star.dedupe_orders(read_raw(spark, tables_dir("odd")))
    work = tempfile.mkdtemp(prefix="whole-run-")
    db = _db()
    first = jobs.run_deliveries_to_warehouse(spark, raw, work, db)
    loads = {r.table_name: r for r in first.load.collect()}
    assert all(r.key_violations == 0 and r.loaded_rows == r.staged_rows > 0 for r in loads.values())
    stored = {t: rows_of(warehouse.warehouse_table(spark, db, t)) for t in STAR_TABLES}
    for t in STAR_TABLES:
        assert stored[t] == rows_of(warehouse.to_warehouse_types(t, first.star.tables[t]))
    again = jobs.run_deliveries_to_warehouse(spark, raw, work, db)
    assert {r.table_name: r for r in again.load.collect()} == loads
    assert {t: rows_of(warehouse.warehouse_table(spark, db, t)) for t in STAR_TABLES} == stored


def test_create_drops_earlier_tables_and_declares_types(spark):
    db = _db()
    warehouse.warehouse_create(spark, db)
    spark.sql(f"INSERT INTO {db}.dim_location VALUES (1, 'Urban')")
    assert warehouse.warehouse_table(spark, db, "dim_location").count() == 1
    warehouse.warehouse_create(spark, db)
    assert all(warehouse.warehouse_table(spark, db, t).count() == 0 for t in STAR_TABLES)
    declared = [tuple(r) for r in warehouse.declared_columns(spark, db).collect()]
    expected = [(t, i, name, dtype) for t in STAR_TABLES for i, (name, dtype) in enumerate(WAREHOUSE_TABLES[t], 1)]
    assert sorted(declared) == sorted(expected)


def test_list_names_only_the_six_tables(spark):
    names = sorted(r.table_name for r in pipeline_queries.warehouse_list(spark, tables_dir("sf0.001")).collect())
    assert names == sorted(WAREHOUSE_TABLES)
