"""Streaming jobs give the batch answer whatever the batching, arrival order and restarts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ordersight.operators import cleaning, kpi, star
from ordersight.sources.tables import read_raw, read_staged
from ordersight.streaming import deliveries, weekly_sla
from tests.conftest import rows_of, tables_dir


def split_into_files(df, folder: str, parts: int, order_col: str) -> list[str]:
    """Write the rows as `parts` Parquet files, later row numbers in earlier files."""
    staging = os.path.join(folder, "staging")
    (
        df.withColumn("_part", F.pmod(F.hash(order_col), F.lit(parts)))
        .repartition(1)
        .write.partitionBy("_part")
        .parquet(staging)
    )
    files = []
    for p in range(parts):
        part_dir = os.path.join(staging, f"_part={p}")
        if not os.path.isdir(part_dir):
            continue
        for name in sorted(os.listdir(part_dir)):
            if name.endswith(".parquet"):
                files.append(os.path.join(part_dir, name))
    return files


def land(files: list[str], source: str) -> None:
    """Move files into the watched folder, as an upstream writer would."""
    os.makedirs(source, exist_ok=True)
    for path in files:
        os.link(path, os.path.join(source, f"{uuid.uuid4().hex}.parquet"))


@pytest.fixture()
def run_dir(scratch_dir):
    path = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_standardize_stream_with_restart(spark, run_dir):
    raw = read_raw(spark, tables_dir("odd"))
    files = split_into_files(raw, run_dir, 4, "row_seq")
    source, sink, ck = (os.path.join(run_dir, x) for x in ("in", "out", "ck"))
    land(files[:2], source)
    deliveries.run_standardize_stream(spark, source, sink, ck, max_files_per_trigger=1)
    land(files[2:], source)
    result = deliveries.run_standardize_stream(spark, source, sink, ck, max_files_per_trigger=1)
    assert rows_of(result) == rows_of(deliveries.standardize_deliveries(raw))


def test_dedupe_stream_keeps_smallest_row_seq(spark, run_dir):
    raw = read_raw(spark, tables_dir("odd"))
    # Reverse arrival: the file holding the largest row numbers lands first.
    files = split_into_files(raw.withColumn("_bucket", F.col("row_seq")), run_dir, 3, "row_seq")
    source, sink, ck = (os.path.join(run_dir, x) for x in ("in", "out", "ck"))
    land(files[::-1][:1], source)
    deliveries.run_dedupe_stream(spark, source, sink, ck)
    land(files[::-1][1:], source)
    result = deliveries.run_dedupe_stream(spark, source, sink, ck, max_files_per_trigger=1)
    expected = star.dedupe_orders(raw)
    assert rows_of(result.select(*raw.columns)) == rows_of(expected.select(*raw.columns))


def test_dedupe_stream_keeps_positions_not_lines_in_its_state(spark, run_dir):
    raw = read_raw(spark, tables_dir("odd"))
    source, sink, ck = (os.path.join(run_dir, x) for x in ("in", "out", "ck"))
    land(split_into_files(raw, run_dir, 2, "row_seq"), source)
    result = deliveries.run_dedupe_stream(spark, source, sink, ck)
    assert spark.read.parquet(f"{sink}/firsts").drop("batch_id").columns == ["order_key", "first_seq"]
    assert rows_of(deliveries.run_dedupe_stream(spark, source, sink, ck)) == rows_of(result)


def test_funnel_stream_replayed_batch_counts_once(spark, run_dir):
    raw = read_raw(spark, tables_dir("sf0.001"))
    files = split_into_files(raw, run_dir, 3, "row_seq")
    source, sink, ck = (os.path.join(run_dir, x) for x in ("in", "out", "ck"))
    land(files, source)
    deliveries.run_funnel_stream(spark, source, sink, ck, max_files_per_trigger=1)
    # Forget that the last batch was committed: the next run replays it.
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    result = deliveries.run_funnel_stream(spark, source, sink, ck, max_files_per_trigger=1)
    assert rows_of(result) == rows_of(cleaning.drop_funnel(cleaning.standardize_text(raw)))


def test_weekly_sla_stream_late_rows(spark, run_dir):
    folder = tables_dir("odd")
    fact = read_staged(spark, folder, "fact_orders")
    dates = read_staged(spark, folder, "dim_date")
    files = split_into_files(fact, run_dir, 4, "order_id")
    source, sink, ck = (os.path.join(run_dir, x) for x in ("in", "out", "ck"))
    land(files[:1], source)
    weekly_sla.run_weekly_sla_stream(spark, source, dates, sink, ck)
    land(files[1:], source)
    result = weekly_sla.run_weekly_sla_stream(spark, source, dates, sink, ck, max_files_per_trigger=1)
    assert rows_of(result) == rows_of(kpi.kpi_weekly_sla(fact, dates))
