"""Data-quality profiling of the raw export, each profile in one aggregate pass.

A profile that covers many columns computes all of them in a single `agg`
and then unpivots the one-row result, so the table is scanned once however
many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.numbers import parse_decimal
from ordersight.functions.text import HIDDEN_NULL, strip_white_space
from ordersight.operators.distribution import quantiles, value_counts

# Categorical columns whose value frequencies are profiled.
CATEGORICAL_COLUMNS = (
    "Weatherconditions",
    "Road_traffic_density",
    "Type_of_order",
    "Type_of_vehicle",
    "Festival",
    "City",
)

# Text columns that hold numbers, shown by the preview.
PREVIEW_COLUMNS = ("Delivery_person_Age", "Delivery_person_Ratings", "multiple_deliveries", "Time_taken_min")


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, type and the table's row count."""
    meta = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*meta)), "row_count").select(
        F.col("position").cast("int"), "column_name", "data_type", "row_count"
    )


def profile_preview(df: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS, n: int = 10, order_by: str = "row_seq") -> DataFrame:
    """The first n rows by `order_by` for the chosen columns, values as stored."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n).select(order_by, *columns)


def _unpivot_one_row(summary: DataFrame, names: Sequence[str], value_name: str) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_{i}").alias(value_name)) for i, n in enumerate(names)])
    return summary.select(F.inline(rows))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Real null count of every column; the text NaN is a value, not a null."""
    names = df.columns
    summary = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(names)])
    return _unpivot_one_row(summary, names, "null_count")


def profile_hidden_nulls(df: DataFrame, token: str = HIDDEN_NULL) -> DataFrame:
    """Text columns holding the token after stripping, with count and percent of all rows."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    summary = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(strip_white_space(c) == F.lit(token)).alias(f"_{i}") for i, c in enumerate(names)],
    )
    rows = F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.col(f"_{i}").alias("hidden_count")) for i, n in enumerate(names)]
    )
    return (
        summary.select(F.inline(rows), "_rows")
        .where(F.col("hidden_count") > 0)
        .select(
            "column_name",
            "hidden_count",
            F.round(F.lit(100.0) * F.col("hidden_count") / F.col("_rows"), 2).alias("hidden_pct"),
        )
    )


def profile_value_counts(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Frequency of every stored value (null included) of each chosen column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )


def profile_coordinates(df: DataFrame) -> DataFrame:
    """Lines with zero restaurant latitude, zero delivery latitude and negative restaurant latitude."""
    rest = parse_decimal("Restaurant_latitude")
    dest = parse_decimal("Delivery_location_latitude")
    return df.agg(
        F.count_if(rest == F.lit(0.0)).alias("zero_restaurant_lat"),
        F.count_if(dest == F.lit(0.0)).alias("zero_delivery_lat"),
        F.count_if(rest < F.lit(0.0)).alias("negative_restaurant_lat"),
    )


def profile_ranges(df: DataFrame, lat: str = "Restaurant_latitude", lng: str = "Restaurant_longitude") -> DataFrame:
    """Smallest and largest latitude and longitude read as numbers; junk is skipped."""
    la, lo = parse_decimal(lat), parse_decimal(lng)
    return df.agg(
        F.min(la).alias("lat_min"), F.max(la).alias("lat_max"), F.min(lo).alias("lng_min"), F.max(lo).alias("lng_max")
    )


def quantile_value(df: DataFrame, column: str, q: float, approximate: bool = False, accuracy: int = 10_000) -> float | None:
    """One quantile of a numeric column, computed eagerly; None if it has no value."""
    if approximate:
        return df.agg(F.percentile_approx(column, q, accuracy).cast("double").alias("q")).first()["q"]
    return quantiles(value_counts(df, [column]), {column: q})[column]


def profile_outliers(df: DataFrame, column: str = "delivery_minutes", q: float = 0.99, approximate: bool = False) -> DataFrame:
    """The q-quantile of a column and the number of rows strictly above it.

    The exact quantile and the number are both read from stored counts of
    equal values; an approximate one takes a second pass for the number.
    """
    if approximate:
        cap, rows = quantile_value(df, column, q, approximate), df.select(F.col(column).alias("number"), F.lit(1).alias("n"))
    else:
        rows = value_counts(df, [column])
        cap = quantiles(rows, {column: q})[column]
    cap_used = F.lit(cap).cast("double")
    above = F.coalesce(F.sum(F.when(F.col("number") > cap_used, F.col("n"))), F.lit(0)).cast("long")
    return rows.agg(cap_used.alias("p99_minutes"), above.alias("rows_above"))


def odd_white_space(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column, the values that begin or end with white space other than plain spaces.

    Such a value still differs from its stripped text once plain spaces are
    gone. Returns (column_name, odd_values), in one pass over the table.
    """
    odd = [F.count_if(F.btrim(F.col(c), F.lit(" ")) != strip_white_space(c)).alias(c) for c in columns]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("odd_values")) for c in columns])
    return raw.agg(*odd).select(F.inline(rows))
