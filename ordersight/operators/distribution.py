"""Exact quantiles and modes of columns with any number of distinct values.

Equal values are counted first. A quantile is then found by its leading bits:
one job counts the values of each prefix, the next looks only into the prefix
that holds the quantile, so a few jobs suffice for any table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.numbers import order_key
from ordersight.session import shared_folder, short_methods

#: Two to this power bounds the prefixes of one column that a job counts, but for one more.
PREFIX_BITS = 12


def earlier(total: str, order: str, within: Sequence[str] = ()) -> Column:
    """The sum of a column over the rows before this one; for small tables."""
    rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(rows), F.lit(0))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each column holds each value: (name, number, text, n), nulls left out.

    Numbers are given as doubles in `number`, other values in `text`. All
    columns are counted in one pass, and the counts are stored.
    """
    shared_folder(df.sparkSession)
    numeric = [c for c in columns if isinstance(df.schema[c].dataType, T.NumericType)]
    counts = df.groupingSets([[c] for c in columns], *columns).agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("n"))
    every = (1 << len(columns)) - 1
    name = F.coalesce(*(F.when(F.col("_set") == every - (1 << i), F.lit(c)) for i, c in enumerate(reversed(columns))))
    number = F.coalesce(F.lit(None).cast("double"), *(F.col(c).cast("double") for c in numeric))
    text = F.coalesce(F.lit(None).cast("string"), *(F.col(c) for c in columns if c not in numeric))
    found = counts.select(name.alias("name"), number.alias("number"), text.alias("text"), "n")
    with short_methods(df.sparkSession):
        return found.where("number is not null or text is not null").checkpoint(eager=True)


def modes(counts: DataFrame) -> dict[str, str]:
    """The commonest text of each column that has any; the smallest of several."""
    best = F.min(F.struct(-F.col("n"), F.col("text"))).alias("best")
    return {r["name"]: r["best"]["text"] for r in counts.where("text is not null").groupBy("name").agg(best).collect()}


class Range(NamedTuple):
    """Keys of one column among which some of its values, by their places in order, are sought."""

    name: str
    low: int
    high: int
    before: int


def _values_at(counts: DataFrame, ranges: dict[Range, set[int]]) -> dict[tuple[str, int], float]:
    """The values at the places sought in each range, places counted from 0 over the whole column."""
    found: dict[tuple[str, int], float] = {}
    while ranges:
        buckets = None
        for number, held in enumerate(ranges):
            shift = max(0, (held.high - held.low).bit_length() - PREFIX_BITS)
            here = (F.col("name") == held.name) & F.col("key").between(held.low, held.high)
            bucket = F.struct(F.lit(number).alias("range"), F.shiftright("key", shift).alias("prefix"))
            buckets = F.when(here, bucket) if buckets is None else buckets.when(here, bucket)
        rows = counts.select(buckets.alias("bucket"), "key", "number", "n").where("bucket is not null")
        ends = [F.min("key").alias("low"), F.max("key").alias("high"), F.min("number").alias("number"), F.sum("n").alias("n")]
        narrower: dict[Range, set[int]] = {}
        known = list(ranges.items())
        before = [held.before for held in ranges]
        for row in sorted(rows.groupBy("bucket").agg(*ends).collect(), key=lambda r: tuple(r["bucket"])):
            number = row["bucket"]["range"]
            held, places = known[number]
            start, before[number] = before[number], before[number] + row["n"]
            inside = {place for place in places if start <= place < before[number]}
            if row["low"] == row["high"]:
                found |= {(held.name, place): row["number"] for place in inside}
            elif inside:
                narrower[Range(held.name, row["low"], row["high"], start)] = inside
        ranges = narrower
    return found


def quantiles(counts: DataFrame, wanted: Mapping[str, float]) -> dict[str, float | None]:
    """A quantile of each wanted column, between the two nearest values; None for a column without values.

    Takes at most seven jobs, and two if few values lie close together.
    """
    counts = counts.where(F.col("name").isin(list(wanted))).select("name", "number", order_key("number").alias("key"), "n")
    sizes = counts.groupBy("name").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("n").alias("size")).collect()
    places = {r["name"]: (r["size"] - 1) * wanted[r["name"]] for r in sizes}
    sought = {Range(r["name"], r["low"], r["high"], 0): {end(places[r["name"]]) for end in (floor, ceil)} for r in sizes}
    values = _values_at(counts, sought)

    def between(name: str, at: float) -> float:
        low, high = values[name, floor(at)], values[name, ceil(at)]
        return low if low == high else (ceil(at) - at) * low + (at - floor(at)) * high

    return {name: between(name, places[name]) if name in places else None for name in wanted}
