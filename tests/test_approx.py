"""Approximate statistics stay within their rank-error bound."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from ordersight.operators import cleaning
from ordersight.plans import jobs
from ordersight.plans import raw_queries as raw
from ordersight.sources.tables import read_raw
from tests.conftest import tables_dir

RANK_ERROR = 0.001


def within_rank_error(values: list[float], m: float, q: float) -> bool:
    n = len(values)
    below = sum(v < m for v in values)
    at_or_below = sum(v <= m for v in values)
    return m in values and below <= q * n + RANK_ERROR * n and at_or_below >= q * n - RANK_ERROR * n


def survivor_values(spark, folder, column):
    coerced = cleaning.coerce_numeric(cleaning.surviving_rows(read_raw(spark, folder)))
    return [r[0] for r in coerced.select(column).where(F.col(column).isNotNull()).collect()]


def test_approx_cap_and_outliers(spark):
    folder = tables_dir("sf0.01")
    minutes = survivor_values(spark, folder, "delivery_minutes")
    capped = raw.approx_cap_quantile(spark, folder)
    caps = {r.cap_used for r in capped.select("cap_used").distinct().collect()}
    assert len(caps) == 1
    cap = caps.pop()
    assert within_rank_error(minutes, cap, 0.99)
    assert capped.agg(F.max("delivery_minutes")).first()[0] == cap
    out = raw.approx_profile_outliers(spark, folder).first()
    assert within_rank_error(minutes, out.p99_minutes, 0.99)
    assert out.rows_above == sum(v > out.p99_minutes for v in minutes)


def test_approx_medians(spark):
    folder = tables_dir("sf0.01")
    filled = raw.approx_impute_median(spark, folder)
    for column in ("courier_age", "courier_rating"):
        values = survivor_values(spark, folder, column)
        fills = {r[0] for r in filled.join(
            cleaning.coerce_numeric(cleaning.surviving_rows(read_raw(spark, folder))).where(F.col(column).isNull()).select("row_seq"),
            "row_seq",
        ).select(column).distinct().collect()}
        assert len(fills) == 1
        assert within_rank_error(values, fills.pop(), 0.5)


def test_approximate_cleaning_job_stays_within_bounds(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    out = os.path.join(scratch_dir, f"approx-clean-{uuid.uuid4().hex[:8]}")
    exact = cleaning.fit_statistics(cleaning.surviving_rows(read_raw(spark, folder)))
    run = jobs.run_cleaning(spark, read_raw(spark, folder), out, approximate=True)
    stats = run.statistics
    assert (stats.traffic_mode, stats.weather_mode) == (exact.traffic_mode, exact.weather_mode)
    assert within_rank_error(survivor_values(spark, folder, "courier_age"), stats.age_median, 0.5)
    assert within_rank_error(survivor_values(spark, folder, "courier_rating"), stats.rating_median, 0.5)
    minutes = survivor_values(spark, folder, "delivery_minutes")
    assert within_rank_error(minutes, stats.p99_minutes, 0.99)
    assert run.cleaned.count() == cleaning.surviving_rows(read_raw(spark, folder)).count()
    assert run.cleaned.agg(F.max("delivery_minutes")).first()[0] <= stats.p99_minutes
