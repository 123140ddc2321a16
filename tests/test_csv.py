"""Headed CSV folders round-trip text exactly."""

from __future__ import annotations

import os
import uuid

from ordersight.schemas import RAW_COLUMNS, RAW_SCHEMA
from ordersight.sources import csv
from ordersight.sources.csv import csv_scan, csv_write
from ordersight.sources.tables import read_raw
from tests.conftest import rows_of, tables_dir


def test_odd_text_round_trip(spark, scratch_dir):
    # Made-up values for the test: padding, separators, quotes, line breaks, empties.
    odd = [
        "  Metropolitian ",
        "\tUrban",
        " Semi-Urban",
        "a,b",
        'say "hi"',
        "line1\nline2",
        "",
        None,
        "NaN ",
        "x" * 5000,
        "(min) 24",
        "\r\n",
    ]
    rows = [(i, *([v] * 20)) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    path = os.path.join(scratch_dir, f"csv-{uuid.uuid4().hex[:8]}")
    csv_write(df, path)
    csv_write(df, path)
    back = csv_scan(spark, path, RAW_SCHEMA)
    assert back.columns == RAW_COLUMNS
    assert rows_of(back) == rows_of(df)


def test_raw_table_round_trip(spark, scratch_dir):
    raw = read_raw(spark, tables_dir("odd"))
    path = os.path.join(scratch_dir, f"csv-{uuid.uuid4().hex[:8]}")
    csv_write(raw, path)
    assert rows_of(csv_scan(spark, path, RAW_SCHEMA)) == rows_of(raw)


def test_large_partitions_become_several_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv, "LINES_PER_FILE", 3)
    df = spark.range(10).selectExpr("id", "concat('line', char(10), id) as text").coalesce(1)
    path = os.path.join(scratch_dir, f"csv-{uuid.uuid4().hex[:8]}")
    csv_write(df, path)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 4
    assert rows_of(csv_scan(spark, path, df.schema)) == rows_of(df)
