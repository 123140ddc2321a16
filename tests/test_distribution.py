"""Exact quantiles and modes over columns with very many distinct values; all rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.functions.numbers import order_key
from ordersight.operators import star
from ordersight.operators.distribution import modes, quantiles, value_counts


def test_quantiles_of_very_many_distinct_values(spark):
    # A third of the rows hold one value, nearly all others are distinct.
    minutes = F.when(F.col("id") % 3 == 0, 30.5).otherwise(F.pmod(F.xxhash64("id"), F.lit(10**9)) / 1e6)
    rows = spark.range(200_000).select(minutes.alias("minutes"), (F.col("id") % 7).cast("int").alias("age"), F.lit(None).cast("double").alias("none"))
    rows = rows.cache()
    given = np.array([r.minutes for r in rows.select("minutes").collect()])
    counts = value_counts(rows, ["minutes", "age", "none"])
    for q in (0.0, 0.5, 0.99):
        found = quantiles(counts, {"minutes": q, "age": q, "none": q})
        assert found["minutes"] == pytest.approx(np.quantile(given, q), abs=1e-9)
        assert found["age"] == rows.agg(F.percentile("age", F.lit(q))).first()[0]
        assert found["none"] is None
    rows.unpersist()


def test_modes_and_empty_tables(spark):
    rows = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), (None, None), (None, None), (None, None)], "x string, y string")
    assert modes(value_counts(rows, ["x", "y"])) == {"x": "a"}
    none = value_counts(rows.where(F.lit(False)).withColumn("z", F.lit(1.0)), ["x", "z"])
    assert modes(none) == {} and quantiles(none, {"z": 0.5}) == {"z": None}


def test_first_attributes_need_no_sort(spark, capsys):
    schema = "row_seq long, courier_id string, courier_age int, courier_rating double, vehicle_condition int"
    star.build_dimensions(spark.createDataFrame([], schema), ["dim_courier"])["dim_courier"].explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_keys_order_numbers_as_they_are(spark):
    made = np.random.default_rng(1)
    values = made.integers(-(2**63), 2**63 - 1, 4000).view(np.float64)
    edges = [0.0, -0.0, 5e-324, 2.2250738585072014e-308, 2.225073858507201e-308, 1.7976931348623157e308, 1.0, 2.0, 0.1]
    values = [float(v) for v in values if np.isfinite(v)] + [s * np.nextafter(v, t) for v in edges[1:] for s in (1, -1) for t in (v, 0, 9) if v] + edges
    values += [float(2.0**k) for k in range(-1074, 1024)] + [float(np.nextafter(2.0**k, 0)) for k in range(-1022, 1024)]
    rows = spark.createDataFrame([(float(v),) for v in values], "v double").select("v", order_key("v").alias("k")).collect()
    for v, k in rows:
        assert k == (1 if v > 0 else -1) * int(np.float64(abs(v)).view(np.int64))


def test_close_values_are_told_apart_in_few_jobs(spark):
    # Values that differ in their last bits only.
    rows = spark.range(5000).select((1.0 + F.col("id") * F.lit(2.0**-52)).alias("v"))
    assert quantiles(value_counts(rows, ["v"]), {"v": 0.25})["v"] == np.quantile([1.0 + i * 2.0**-52 for i in range(5000)], 0.25)
