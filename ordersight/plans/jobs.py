"""End-to-end jobs: clean, model, validate and load.

Each job writes its outputs as tables and returns them read back from
storage, so later steps start from stored data rather than recomputing the
whole lineage, and a rerun replaces the outputs with identical ones.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import checks, cleaning, star
from ordersight.schemas import CLEANED_SCHEMA, DIMENSION_TABLES, FOREIGN_KEYS, RAW_SCHEMA, STAR_TABLES
from ordersight.session import short_methods
from ordersight.sources import warehouse
from ordersight.sources.tables import spread

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, replacing earlier content, and return it read back."""
    with short_methods(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_counted(df: DataFrame, path: str, *counts: Column) -> tuple[DataFrame, dict[str, int]]:
    """As `write_table`, with the number of `rows` and other counts taken while writing."""
    counted = Observation()
    written = write_table(df.observe(counted, F.count(F.lit(1)).alias("rows"), *counts), path)
    return written, counted.get


# ---------------------------------------------------------------- cleaning


@dataclass
class CleaningRun:
    cleaned: DataFrame
    funnel: DataFrame
    statistics: cleaning.CleaningStatistics


def run_cleaning(spark: SparkSession, raw: DataFrame, output_path: str, approximate: bool = False) -> CleaningRun:
    """Raw export -> cleaned orders table at `output_path`.

    One pass over the standardised export yields both the drop funnel (over
    all rows) and the statistics (over surviving rows); the transform then
    applies them as constants and writes the table. Funnel and statistics are
    stored beside it, as `<output_path>_funnel` and `<output_path>_statistics`.
    With `approximate`, medians and the cap come from quantile sketches (rank
    error 0.001), which saves the jobs that look up exact ones.
    """
    raw = spread(raw.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields]))
    ruled = cleaning.with_drop_rule(cleaning.standardize_text(raw))
    coerced = cleaning.coerce_numeric(ruled, ["courier_age", "courier_rating", "delivery_minutes"])
    stats, funnel = cleaning.fit_ruled(coerced, approximate)
    funnel = write_table(funnel, f"{output_path}_funnel")
    write_table(stats.as_table(spark).coalesce(1), f"{output_path}_statistics")
    log.info("cleaning statistics: %s", stats.as_dict())
    survivors = cleaning.surviving_rows(raw)
    cleaned = write_table(cleaning.clean_surviving(survivors, stats), output_path)
    return CleaningRun(cleaned=cleaned.select(*[F.col(f.name) for f in CLEANED_SCHEMA.fields]), funnel=funnel, statistics=stats)


# ---------------------------------------------------------------- star schema


@dataclass
class StarRun:
    tables: dict[str, DataFrame]
    null_keys: dict[str, int]
    row_counts: dict[str, int]

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_orders"]


def run_star_schema(spark: SparkSession, cleaned: DataFrame, output_folder: str) -> StarRun:
    """Cleaned orders -> five dimensions and the fact, each written under `output_folder`.

    Dimensions are written first and read back, so the fact's lookups see
    stored tables whose sizes Catalyst knows when it picks a join strategy.
    The null foreign-key counts of the fact (expected none) and the row
    count of each table are taken while writing, and stored as `report`.
    """
    folder, tables, rows = output_folder.rstrip("/"), {}, {}
    for name, df in star.build_dimensions(cleaned).items():
        tables[name], counts = write_counted(df, f"{folder}/{name}")
        rows[name] = counts["rows"]
    nulls = [F.count_if(F.col(key).isNull()).alias(key) for key in FOREIGN_KEYS]
    tables["fact_orders"], counts = write_counted(star.fact_orders(cleaned, tables), f"{folder}/fact_orders", *nulls)
    null_keys = {key: counts[key] for key in FOREIGN_KEYS}
    rows["fact_orders"] = counts["rows"]
    report = [*(("null_keys", key, n) for key, n in null_keys.items()), *(("rows", name, n) for name, n in rows.items())]
    write_table(spark.createDataFrame(report, "kind string, name string, n long").coalesce(1), f"{folder}/report")
    log.info("null foreign keys: %s; row counts: %s", null_keys, rows)
    return StarRun(tables=tables, null_keys=null_keys, row_counts=rows)


# ---------------------------------------------------------------- warehouse load

LOAD_RESULT_SCHEMA = "table_name string, staged_rows bigint, key_violations bigint, loaded_rows bigint"


def _insert(spark: SparkSession, database: str, tables: dict[str, DataFrame], append: bool = False) -> None:
    lost = {t: n for t, n in warehouse.warehouse_insert(spark, database, tables, append).items() if n}
    if lost:
        log.warning("values that don't fit their declared types were loaded as null: %s", lost)


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str | None = None) -> DataFrame:
    """Load six star tables into the typed warehouse, all or nothing.

    The tables are dropped and recreated empty, and every key is checked
    before any table is written. Rows are inserted only when no check fails,
    dimensions before the fact. A value that its declared type can't hold is
    loaded as null; how many there were is logged.
    Returns (table_name, staged_rows, key_violations, loaded_rows).
    """
    warehouse.warehouse_create(spark, database, location)
    counts = {r.table_name: (r.staged_rows, r.key_violations) for r in checks.key_violation_counts(tables).collect()}
    total_violations = sum(v for _, v in counts.values())
    if total_violations == 0:
        _insert(spark, database, tables)
    else:
        log.warning("%d key violations; nothing loaded", total_violations)
    stored = {t: warehouse.warehouse_table(spark, database, t) for t in STAR_TABLES}
    loaded = {r.table_name: r.row_count for r in checks.table_row_counts(stored).collect()}
    if total_violations == 0:
        for t in STAR_TABLES:
            if loaded[t] != counts[t][0]:
                raise RuntimeError(f"{t}: {counts[t][0]} rows staged but {loaded[t]} loaded")
    rows = [(t, int(counts[t][0]), int(counts[t][1]), int(loaded[t])) for t in STAR_TABLES]
    return spark.createDataFrame(rows, LOAD_RESULT_SCHEMA)


@dataclass
class WarehouseRun:
    cleaning: CleaningRun
    star: StarRun
    load: DataFrame


def run_deliveries_to_warehouse(spark: SparkSession, raw: DataFrame, work_folder: str, database: str) -> WarehouseRun:
    """Raw export -> cleaned table -> star tables -> validated warehouse load."""
    folder = work_folder.rstrip("/")
    cleaned_run = run_cleaning(spark, raw, f"{folder}/orders_cleaned")
    star_run = run_star_schema(spark, cleaned_run.cleaned, f"{folder}/star")
    load = load_warehouse(spark, star_run.tables, database, f"{folder}/warehouse")
    return WarehouseRun(cleaning=cleaned_run, star=star_run, load=load)


def append_deliveries(spark: SparkSession, raw: DataFrame, stats: cleaning.CleaningStatistics, work_folder: str, database: str) -> bool:
    """Add a later batch of the export to a loaded warehouse; stored rows stay as they are.

    Of each order id the batch's first line counts, and only if the id isn't
    stored yet, so adding a batch again changes nothing. Lines are cleaned
    with the statistics of the first load. New dimension rows go in before
    the fact rows that need them; after a failure in between, a rerun finds
    them stored. A batch that breaks a key is refused whole: the result is
    then False.
    """
    folder = work_folder.rstrip("/")
    stored = {t: warehouse.warehouse_table(spark, database, t) for t in STAR_TABLES}
    lines = star.leave_out_orders(star.dedupe_orders(raw), stored["fact_orders"].select("order_id"))
    cleaned = write_table(cleaning.clean_deliveries(lines, stats), f"{folder}/orders_cleaned")
    members = star.new_members(cleaned, {t: stored[t] for t in DIMENSION_TABLES})
    new = {t: write_table(df, f"{folder}/{t}") for t, df in members.items()}
    whole = {t: star.conform(stored[t], t).unionByName(new[t]) for t in DIMENSION_TABLES}
    new["fact_orders"] = write_table(star.fact_orders(cleaned, whole), f"{folder}/fact_orders")
    broken = sum(r.key_violations for r in checks.key_violation_counts(whole | {"fact_orders": new["fact_orders"]}).collect())
    if broken:
        log.warning("%d key violations; batch not added", broken)
        return False
    _insert(spark, database, new, append=True)
    return True
