"""Invariants across queries, and plan properties that keep them fast at scale."""

from __future__ import annotations

import contextlib
import io
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ordersight.operators import cleaning, star
from ordersight.plans import jobs
from ordersight.plans import raw_queries as raw
from ordersight.plans import staged_queries as staged
from ordersight.sources.tables import read_raw, read_staged
from tests.conftest import tables_dir

FOLDERS = ["sf0.001", "odd"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("folder", FOLDERS)
def test_funnel_steps_chain_and_end_at_the_survivors(spark, folder):
    path = tables_dir(folder)
    steps = sorted(raw.drop_funnel(spark, path).collect(), key=lambda r: r.step)
    assert steps[0].rows_before == read_raw(spark, path).count()
    for a, b in zip(steps, steps[1:]):
        assert a.rows_after == b.rows_before
    assert all(s.rows_before - s.rows_dropped == s.rows_after for s in steps)
    assert steps[-1].rows_after == cleaning.surviving_rows(read_raw(spark, path)).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_keeps_every_cleaned_row_and_ids_are_dense(spark, folder):
    cleaned = cleaning.clean_deliveries(read_raw(spark, tables_dir(folder)))
    dims = star.build_dimensions(cleaned)
    assert star.fact_orders(cleaned, dims).count() == cleaned.count()
    for name, id_col in [("dim_restaurant", "restaurant_id"), ("dim_date", "date_id"),
                         ("dim_location", "location_id"), ("dim_conditions", "condition_id")]:
        ids = sorted(r[0] for r in dims[name].select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_totals_equal_the_fact(spark, folder):
    path = tables_dir(folder)
    fact = read_staged(spark, path, "fact_orders")
    n = fact.count()
    dates = read_staged(spark, path, "dim_date").select("date_id")
    dated = fact.join(dates, "date_id").count()
    assert staged.kpi_weekly_sla(spark, path).agg(F.sum("total_orders")).first()[0] == dated
    assert staged.kpi_festival_impact(spark, path).agg(F.sum("order_count")).first()[0] == n
    assert staged.kpi_hourly_sla(spark, path).agg(F.sum("order_count")).first()[0] == n
    locations = read_staged(spark, path, "dim_location").select("location_id")
    located = fact.join(locations, "location_id").count()
    assert staged.kpi_distance_hotspots(spark, path).agg(F.sum("order_count")).first()[0] == located
    conditions = read_staged(spark, path, "dim_conditions").select("condition_id").distinct()
    matched = fact.join(conditions, "condition_id").count()
    by_factor = {
        r.kind: r.total
        for r in staged.kpi_bottlenecks(spark, path)
        .groupBy(F.split("factor", ":")[0].alias("kind"))
        .agg(F.sum("order_count").alias("total"))
        .collect()
    }
    assert by_factor == {"Traffic": matched, "Weather": matched, "Peak Hour": n, "Vehicle": n}


def test_no_python_evaluation_in_plans(spark):
    path = tables_dir("odd")
    frames = [
        cleaning.clean_deliveries(read_raw(spark, path)),
        staged.kpi_bottlenecks(spark, path),
        staged.courier_rank_all(spark, path),
        staged.kpi_restaurant_prep(spark, path),
        raw.profile_hidden_nulls(spark, path),
    ]
    for df in frames:
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_bottlenecks_scan_the_fact_once(spark):
    text = plan_text(staged.kpi_bottlenecks(spark, tables_dir("odd")))
    assert text.count("staged_fact_orders.parquet") == 1


def test_cleaning_and_fact_plans_have_no_window(spark, scratch_dir):
    cleaned = cleaning.clean_deliveries(read_raw(spark, tables_dir("odd")))
    folder = os.path.join(scratch_dir, f"dims-{uuid.uuid4().hex[:8]}")
    dims = {name: jobs.write_table(df, f"{folder}/{name}") for name, df in star.build_dimensions(cleaned).items()}
    for df in (cleaned, star.fact_orders(cleaned, dims)):
        assert "Window" not in plan_text(df)
