"""First-seen rows and dense ids, independent of partitioning and order.

Apart from the odd tables, the rows here are made up for the tests.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from ordersight.operators import cleaning, star
from ordersight.session import METHOD_BYTES
from ordersight.sources.tables import read_raw
from tests.conftest import rows_of, tables_dir


def test_dates_numbered_by_first_appearance(spark):
    df = spark.createDataFrame(
        [(5, datetime.date(2022, 3, 19)), (9, datetime.date(2022, 3, 25)), (11, datetime.date(2022, 2, 12)),
         (12, datetime.date(2022, 3, 19)), (13, None), (20, datetime.date(2022, 2, 12))],
        "row_seq bigint, order_date date",
    ).repartition(5)
    ids = star.build_dimensions(df, ["dim_date"])["dim_date"]
    got = sorted((r.date_id, r.order_date) for r in ids.collect())
    assert got == [
        (1, datetime.date(2022, 3, 19)),
        (2, datetime.date(2022, 3, 25)),
        (3, datetime.date(2022, 2, 12)),
        (4, None),
    ]


def test_sequence_ids_are_dense_and_follow_the_order_column(spark):
    keys = spark.range(0, 200).select((F.col("id") * 13 % 997).alias("first_seen"), F.col("id").alias("k"))
    ids = star.sequence_ids(keys.repartition(9), "first_seen", "n")
    got = sorted((r.first_seen, r.n) for r in ids.collect())
    assert [n for _, n in got] == list(range(1, 201))


def test_dedupe_first_keeps_smallest_row_seq(spark):
    df = spark.createDataFrame(
        [(3, "0x1 ", "late"), (1, "0x1", "first"), (2, " 0x2", "only"), (4, "0X1", "other case")],
        "row_seq bigint, ID string, v string",
    ).repartition(3)
    got = sorted((r.row_seq, r.v) for r in star.dedupe_first(df, [F.trim("ID")]).collect())
    assert got == [(1, "first"), (2, "only"), (4, "other case")]


def test_dedupe_moves_keys_and_positions_only(spark, capsys):
    star.dedupe_orders(read_raw(spark, tables_dir("odd"))).explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Sort" not in plan and "hashpartitioning" not in plan


def test_stored_orders_are_left_out_by_position(spark, capsys):
    lines = spark.createDataFrame([(5, " 0x1"), (6, "0x2 "), (7, "0X1"), (8, None)], "row_seq bigint, ID string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many stored ids to send
    try:
        new = star.leave_out_orders(lines, spark.createDataFrame([("0x1",), ("0x9",)], "order_id string"))
        new.explain()
        plan = capsys.readouterr().out
        assert "LeftAnti" in plan and "Sort" not in plan and "hashpartitioning" not in plan
        assert sorted(r.row_seq for r in new.collect()) == [6, 7, 8]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_new_members_continue_the_stored_ids(spark):
    day = datetime.date
    orders = spark.createDataFrame(
        [(11, day(2023, 1, 9), "Urban"), (12, day(2023, 1, 8), None), (13, day(2023, 1, 7), "Urban"), (14, day(2023, 1, 8), "Urban")],
        "row_seq bigint, order_date date, city_type string",
    )
    held = {
        "dim_date": spark.createDataFrame([(4, day(2023, 1, 9))], "date_id bigint, order_date date"),
        "dim_location": spark.createDataFrame([(1, "Urban"), (2, None)], "location_id bigint, city_type string"),
    }
    new = star.new_members(orders, held)
    assert sorted((r.date_id, r.order_date) for r in new["dim_date"].collect()) == [(5, day(2023, 1, 8)), (6, day(2023, 1, 7))]
    assert new["dim_location"].count() == 0


def test_the_fact_is_compiled(spark, capsys):
    """The JVM only interprets longer methods, and Spark then copies each row at each step instead."""
    cleaned = cleaning.clean_deliveries(read_raw(spark, tables_dir("odd"))).localCheckpoint()
    dims = {name: df.localCheckpoint() for name, df in star.build_dimensions(cleaned).items()}
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        capsys.readouterr()
        star.fact_orders(cleaned, dims).explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sizes and max(sizes) <= METHOD_BYTES


def test_courier_dimension_takes_first_order(spark):
    df = spark.createDataFrame(
        [(2, "C1", 22, 4.5, 1), (1, "C1", 37, 4.9, 2), (3, "C2", 30, 4.0, 0)],
        "row_seq bigint, courier_id string, courier_age int, courier_rating double, vehicle_condition int",
    )
    got = sorted(tuple(r) for r in star.build_dimensions(df, ["dim_courier"])["dim_courier"].collect())
    assert got == [("C1", 37, 4.9, 2), ("C2", 30, 4.0, 0)]


def test_null_keys_match_in_lookups(spark):
    cleaned = spark.createDataFrame([(1, None), (2, datetime.date(2023, 1, 9))], "row_seq bigint, order_date date")
    dim = spark.createDataFrame([(7, None), (8, datetime.date(2023, 1, 9))], "date_id bigint, order_date date")
    got = sorted(tuple(r) for r in star.lookup_keys(cleaned, dim, ["order_date"], "date_id").select("row_seq", "date_id").collect())
    assert got == [(1, 7), (2, 8)]


def test_star_schema_does_not_depend_on_input_order(spark):
    raw = read_raw(spark, tables_dir("odd"))
    stats = cleaning.fit_statistics(cleaning.surviving_rows(raw))
    a = cleaning.clean_deliveries(raw, stats)
    b = cleaning.clean_deliveries(raw.repartition(7, "ID").sortWithinPartitions(F.rand(3)), stats)
    dims_a, dims_b = star.build_dimensions(a), star.build_dimensions(b)
    for name in dims_a:
        assert rows_of(dims_a[name]) == rows_of(dims_b[name])
    fact = star.fact_orders(a, dims_a)
    assert fact.count() == a.count()
    assert fact.where(F.col("restaurant_id").isNull() | F.col("date_id").isNull()
                      | F.col("location_id").isNull() | F.col("condition_id").isNull()).count() == 0
