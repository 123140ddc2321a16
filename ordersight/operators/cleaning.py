"""Cleaning operators: raw export text -> typed, imputed, enriched orders.

Every operator is `DataFrame -> DataFrame` and keeps `row_seq`, so the steps
compose with `DataFrame.transform`. Statistics (medians, modes, the p99 cap)
are fitted on the rows that survive the four drops, in one aggregate pass, and
then applied as constants, so the cleaning plan is one scan for the fit and one
narrow map for the transform.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.calendar import day_name, is_weekend, parse_day_first_date
from ordersight.functions.clock import clock_hour
from ordersight.functions.geo import distance_km
from ordersight.functions.labels import SLA_MINUTES, on_time_flag, peak_flag
from ordersight.functions.numbers import parse_decimal, truncate_to_int
from ordersight.functions.text import HIDDEN_NULL, null_if_token, recode, remove_literal, strip_white_space
from ordersight.operators.distribution import modes, quantiles, value_counts
from ordersight.schemas import CLEANED_COLUMNS, NUMERIC_COLUMNS, RENAMES

# Literal prefixes the export puts in front of two columns.
EXPORT_PREFIXES = {"Weatherconditions": "conditions ", "Time_taken_min": "(min) "}

# Whole-value spelling fixes for the city type.
CITY_RECODES = {"Metropolitian": "Metropolitan"}

# Latitude below which a restaurant position is implausible.
MIN_RESTAURANT_LAT = 6.0

# Quantile at which delivery minutes are capped.
CAP_QUANTILE = 0.99

# Relative rank error of the approximate statistics, and the sketch accuracy
# that guarantees it (percentile_approx errs by at most 1 / accuracy).
APPROX_RANK_ERROR = 0.001
APPROX_ACCURACY = 10_000

# Drop rules in the order cleaning applies them.
DROP_RULES = ("time_ordered_null", "city_type_null", "restaurant_lat_zero", "restaurant_lat_below_6")

INTEGER_COLUMNS = ("courier_age", "multi_deliveries", "vehicle_condition")


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


# ---------------------------------------------------------------- text steps


def strip_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode white space from text columns."""
    cols = list(columns) if columns is not None else _string_columns(df)
    return df.withColumns({c: strip_white_space(c) for c in cols})


def remove_literals(df: DataFrame, literals: Mapping[str, str] = EXPORT_PREFIXES) -> DataFrame:
    """Remove each column's literal text wherever it occurs (no pattern matching)."""
    return df.withColumns({c: remove_literal(c, text) for c, text in literals.items()})


def nullify_tokens(
    df: DataFrame, tokens: Sequence[str] = (HIDDEN_NULL,), columns: Iterable[str] | None = None
) -> DataFrame:
    """Turn whole values equal to a token (case-sensitive) into nulls in text columns."""
    cols = list(columns) if columns is not None else _string_columns(df)
    exprs = {}
    for c in cols:
        e = F.col(c)
        for token in tokens:
            e = null_if_token(e, token)
        exprs[c] = e
    return df.withColumns(exprs)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = RENAMES) -> DataFrame:
    """Rename raw columns to snake_case; other columns keep their names."""
    return df.withColumnsRenamed(dict(mapping))


def recode_values(df: DataFrame, column: str = "city_type", mapping: Mapping[str, str] = CITY_RECODES) -> DataFrame:
    """Replace whole values of one column, such as Metropolitian -> Metropolitan."""
    return df.withColumn(column, recode(column, mapping))


def standardize_text(raw: DataFrame) -> DataFrame:
    """Raw export -> standard text: strip, remove prefixes, nullify NaN, rename, recode.

    Prefixes go before the NaN check, so `conditions NaN` becomes a real null.
    """
    return (
        raw.transform(strip_text)
        .transform(remove_literals)
        .transform(nullify_tokens)
        .transform(rename_columns)
        .transform(recode_values)
    )


# ---------------------------------------------------------------- row drops


def with_drop_rule(df: DataFrame, min_lat: float = MIN_RESTAURANT_LAT, rule_col: str = "_rule") -> DataFrame:
    """Add the number (1-4) of the first drop rule a row fails, or 0 if it fails none.

    The latitude is parsed once in its own projection, and the rule number
    is computed once per row, so filters and aggregates read a small integer.
    """
    lat = F.col("_lat")
    rule = (
        F.when(F.col("time_ordered").isNull(), F.lit(1))
        .when(F.col("city_type").isNull(), F.lit(2))
        .when(lat == F.lit(0.0), F.lit(3))
        .when(lat.isNull() | (lat < F.lit(min_lat)), F.lit(4))
        .otherwise(F.lit(0))
    )
    return df.withColumn("_lat", parse_decimal("restaurant_lat")).withColumn(rule_col, rule).drop("_lat")


def drop_missing(df: DataFrame, columns: Sequence[str] = ("time_ordered", "city_type")) -> DataFrame:
    """Drop rows where any of the columns is null."""
    return df.dropna(subset=list(columns))


def filter_coordinates(df: DataFrame, column: str = "restaurant_lat", min_lat: float = MIN_RESTAURANT_LAT) -> DataFrame:
    """Keep rows whose latitude reads as a number that is not 0 and at least `min_lat`."""
    return df.withColumn("_lat", parse_decimal(column)).where(_plausible(F.col("_lat"), min_lat)).drop("_lat")


def _plausible(lat: Column, min_lat: float) -> Column:
    return lat >= F.lit(min_lat) if min_lat > 0 else (lat != F.lit(0.0)) & (lat >= F.lit(min_lat))


def surviving_rows(raw: DataFrame, min_lat: float = MIN_RESTAURANT_LAT) -> DataFrame:
    """Standardised rows that survive the four drops, still text.

    The drops look at the export's own columns. Spark moves a filter on
    standardised ones to the scan too, but then repeats the text steps
    wherever the condition names a column, a dozen times for each line.
    """
    known = [strip_white_space(c) != F.lit(HIDDEN_NULL) for c in ("Time_Orderd", "City")]
    text = F.col("Restaurant_latitude")
    lat = F.coalesce(parse_decimal(text), parse_decimal(strip_white_space(text)))
    return standardize_text(raw.where(known[0] & known[1] & _plausible(lat, min_lat)))


def funnel_aggregates(rule_col: str = "_rule") -> list[Column]:
    """Aggregates giving the table's row count and the rows charged to each rule.

    Expects the rule number of `with_drop_rule`; a row is charged to the first
    rule it fails only.
    """
    rule = F.col(rule_col)
    return [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(rule == F.lit(i + 1)).alias(f"_drop{i + 1}") for i in range(len(DROP_RULES))
    ]


def funnel_rows(summary: DataFrame) -> DataFrame:
    """Explode a one-row funnel summary into one row per rule."""
    steps = []
    before = F.col("_rows")
    for i, rule in enumerate(DROP_RULES):
        dropped = F.col(f"_drop{i + 1}")
        steps.append(
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(rule).alias("rule"),
                before.alias("rows_before"),
                dropped.alias("rows_dropped"),
                (before - dropped).alias("rows_after"),
            )
        )
        before = before - dropped
    return summary.select(F.inline(F.array(*steps))).select(
        F.col("step").cast("int"), "rule", "rows_before", "rows_dropped", "rows_after"
    )


def drop_funnel(standardized: DataFrame, min_lat: float = MIN_RESTAURANT_LAT) -> DataFrame:
    """Rows before, dropped and after for each drop rule, in one aggregate pass."""
    return funnel_rows(with_drop_rule(standardized, min_lat).agg(*funnel_aggregates()))


# ---------------------------------------------------------------- numbers


def coerce_numeric(df: DataFrame, columns: Iterable[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Read numeric text columns as doubles; unreadable text becomes null."""
    return df.withColumns({c: parse_decimal(c) for c in columns})


# ---------------------------------------------------------------- statistics


STATISTICS_SCHEMA = "age_median double, rating_median double, traffic_mode string, weather_mode string, p99_minutes double"


@dataclass(frozen=True)
class CleaningStatistics:
    """Values fitted on the surviving rows and used to fill and cap."""

    age_median: float | None
    rating_median: float | None
    traffic_mode: str | None
    weather_mode: str | None
    p99_minutes: float | None

    def as_dict(self) -> dict:
        return asdict(self)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """The statistics as a table of one row."""
        return spark.createDataFrame([self.as_dict()], STATISTICS_SCHEMA)


#: The columns whose values the statistics describe: numbers with the quantile taken, and texts.
FITTED_QUANTILES = {"courier_age": 0.5, "courier_rating": 0.5, "delivery_minutes": CAP_QUANTILE}
FITTED_TEXTS = ("traffic", "weather")
FITTED_COLUMNS = (*FITTED_QUANTILES, *FITTED_TEXTS)


def fit_ruled(
    lines: DataFrame, approximate: bool = False, columns: Sequence[str] = FITTED_COLUMNS
) -> tuple[CleaningStatistics, DataFrame]:
    """Statistics of the lines that no rule drops, and the drop funnel of all.

    Expects coerced lines with the rule number of `with_drop_rule`. Only the
    named columns are fitted; the others' statistics are None. Medians and the
    cap lie between the two nearest values. With `approximate` they come from
    quantile sketches with a rank error of 0.001, in a pass of their own.
    """
    keep = F.col("_rule") == F.lit(0)
    rows = lines.select("_rule", *(F.when(keep, F.col(c)).alias(c) for c in columns))
    wanted = {c: q for c, q in FITTED_QUANTILES.items() if c in columns}
    counts = value_counts(rows, ["_rule", *(c for c in columns if c in FITTED_TEXTS or not approximate)])
    found = {}
    if wanted and approximate:
        found = rows.agg(*(F.percentile_approx(c, q, APPROX_ACCURACY).cast("double").alias(c) for c, q in wanted.items())).first().asDict()
    elif wanted:
        found = quantiles(counts, wanted)
    if set(columns) & set(FITTED_TEXTS):
        found |= modes(counts)
    stats = CleaningStatistics(
        age_median=found.get("courier_age"),
        rating_median=found.get("courier_rating"),
        traffic_mode=found.get("traffic"),
        weather_mode=found.get("weather"),
        p99_minutes=found.get("delivery_minutes"),
    )
    charged = lambda rule: F.coalesce(F.sum(F.when(rule, F.col("n"))), F.lit(0))
    drops = [charged(F.col("number") == i + 1).alias(f"_drop{i + 1}") for i in range(len(DROP_RULES))]
    return stats, funnel_rows(counts.where("name = '_rule'").agg(charged(F.lit(True)).alias("_rows"), *drops))


def fit_statistics(survivors: DataFrame, approximate: bool = False, columns: Sequence[str] = FITTED_COLUMNS) -> CleaningStatistics:
    """The statistics of surviving rows, computed eagerly; those of columns not named are None."""
    return fit_ruled(coerce_numeric(survivors).withColumn("_rule", F.lit(0)), approximate, columns)[0]


def cleaning_statistics(survivors: DataFrame, approximate: bool = False) -> DataFrame:
    """One row of fitted statistics over surviving rows."""
    return fit_statistics(survivors, approximate).as_table(survivors.sparkSession)


# ---------------------------------------------------------------- imputation


def impute_values(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Fill nulls of each column with a constant; a None fill leaves nulls."""
    exprs = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items() if v is not None}
    return df.withColumns(exprs) if exprs else df


def impute_median(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls with fitted medians, such as {'courier_age': 29.0}."""
    return impute_values(df, medians)


def impute_constant(df: DataFrame, fills: Mapping[str, object] | None = None) -> DataFrame:
    """Fill nulls with fixed values: no extra deliveries and no festival by default."""
    return impute_values(df, fills if fills is not None else {"multi_deliveries": 0.0, "is_festival": "No"})


def impute_mode(df: DataFrame, modes: Mapping[str, str | None]) -> DataFrame:
    """Fill nulls with fitted modes, such as {'traffic': 'Low'}."""
    return impute_values(df, modes)


def cast_integer(df: DataFrame, columns: Iterable[str] = INTEGER_COLUMNS) -> DataFrame:
    """Integer types for whole-number columns, dropping fractions toward zero."""
    return df.withColumns({c: truncate_to_int(c) for c in columns})


def parse_dates(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Read day-first date text as a date; malformed or impossible dates give null."""
    return df.withColumn(column, parse_day_first_date(column))


def cap_quantile(df: DataFrame, column: str, cap: float | None) -> DataFrame:
    """Cap values above `cap` at `cap`; values at or below it and nulls are kept."""
    if cap is None:
        return df
    c = F.col(column)
    return df.withColumn(column, F.when(c > F.lit(cap), F.lit(cap)).otherwise(c).cast("double"))


# ---------------------------------------------------------------- features


def add_order_features(df: DataFrame, sla: float = SLA_MINUTES) -> DataFrame:
    """Distance, order hour, day name, weekend, peak-hour and on-time flags.

    Expects coerced coordinates and minutes and a parsed order date; the
    on-time flag is taken from the minutes as given (before any cap).
    """
    hour = clock_hour("time_ordered")
    return df.withColumns(
        {
            "distance_km": distance_km("restaurant_lat", "restaurant_lng", "delivery_lat", "delivery_lng"),
            "order_hour": hour,
            "day_of_week": day_name("order_date"),
            "is_weekend": is_weekend("order_date"),
            "is_peak_hour": peak_flag(hour),
            "is_on_time": on_time_flag("delivery_minutes", sla),
        }
    )


# ---------------------------------------------------------------- whole job


def clean_surviving(survivors: DataFrame, stats: CleaningStatistics) -> DataFrame:
    """Surviving text rows -> cleaned orders, with fitted statistics applied."""
    return (
        survivors.transform(coerce_numeric)
        .transform(impute_median, {"courier_age": stats.age_median, "courier_rating": stats.rating_median})
        .transform(impute_constant)
        .transform(impute_mode, {"traffic": stats.traffic_mode, "weather": stats.weather_mode})
        .transform(cast_integer)
        .transform(parse_dates)
        .transform(add_order_features)
        .transform(cap_quantile, "delivery_minutes", stats.p99_minutes)
        .select(*CLEANED_COLUMNS)
    )


def clean_deliveries(raw: DataFrame, stats: CleaningStatistics | None = None) -> DataFrame:
    """The whole raw -> cleaned transformation; fits the statistics when not given."""
    survivors = surviving_rows(raw)
    if stats is None:
        stats = fit_statistics(survivors)
    return clean_surviving(survivors, stats)
