"""Reading the raw export: every row kept once, spread over tasks only if its scan has too few."""

from __future__ import annotations

from ordersight.sources.tables import read_raw, read_table, spread
from tests.conftest import rows_of, tables_dir


def test_raw_read_keeps_every_row(spark):
    folder = tables_dir("odd")
    raw = read_raw(spark, folder)
    stored = read_table(spark, folder, "deliveries_raw").select(*raw.columns)
    assert rows_of(raw) == rows_of(stored)


def test_lines_of_a_small_scan_are_dealt_to_all_cores(spark):
    raw = read_raw(spark, tables_dir("odd"))
    dealt = spread(raw)
    assert dealt.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert rows_of(dealt) == rows_of(raw) and spread(dealt) is dealt
