"""Queries over the raw delivery export: each cleaning step, feature and profile.

Every function takes a session and the folder holding `deliveries_raw.parquet`
and returns a DataFrame over the whole table. Steps that need fitted
statistics compute them first in one aggregate job over the surviving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.calendar import day_name, is_weekend, month_name
from ordersight.functions.clock import clock_hour
from ordersight.functions.geo import distance_km, geo_key
from ordersight.functions.labels import on_time_flag, peak_flag
from ordersight.functions.numbers import parse_decimal
from ordersight.functions.text import WHITE_SPACE
from ordersight.operators import cleaning, profile, star, summaries
from ordersight.operators.checks import courier_attribute_drift
from ordersight.schemas import NUMERIC_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, RENAMED_COLUMNS, RENAMES
from ordersight.session import run_folder
from ordersight.sources.csv import csv_scan_checked
from ordersight.sources.tables import read_raw, spread


def _standardized(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.standardize_text(read_raw(spark, folder))


def _survivors(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.surviving_rows(spread(read_raw(spark, folder)))


def _coerced_survivors(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coerce_numeric(_survivors(spark, folder))


# ---------------------------------------------------------------- text steps


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every text value without leading or trailing Unicode white space."""
    return cleaning.strip_text(read_raw(spark, folder)).select(*RAW_COLUMNS)


def remove_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped text without the `conditions ` and `(min) ` prefixes."""
    return cleaning.strip_text(read_raw(spark, folder)).transform(cleaning.remove_literals).select(*RAW_COLUMNS)


def nullify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped, prefix-free text with whole `NaN` values turned into nulls."""
    return (
        cleaning.strip_text(read_raw(spark, folder))
        .transform(cleaning.remove_literals)
        .transform(cleaning.nullify_tokens)
        .select(*RAW_COLUMNS)
    )


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The nullified text under snake_case column names."""
    return nullify_tokens(spark, folder).transform(cleaning.rename_columns).select(*RENAMED_COLUMNS)


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """City type with the Metropolitian misspelling fixed."""
    return _standardized(spark, folder).select("row_seq", "city_type")


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rows that have an order time and a city type."""
    return _standardized(spark, folder).transform(cleaning.drop_missing).select(*RENAMED_COLUMNS)


def filter_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left by all four drops, still text."""
    return _survivors(spark, folder).select(*RENAMED_COLUMNS)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns of the surviving rows read as doubles."""
    return _coerced_survivors(spark, folder).select("row_seq", *NUMERIC_COLUMNS)


def drop_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left and lost after each drop rule, each row charged to its first failed rule."""
    return cleaning.drop_funnel(_standardized(spark, folder))


def cleaning_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Medians, modes and p99 that cleaning fits on the surviving rows."""
    return cleaning.cleaning_statistics(_survivors(spark, folder))


# ---------------------------------------------------------------- imputation


def impute_median(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    """Courier age and rating with nulls filled by the surviving rows' medians."""
    survivors = _survivors(spark, folder)
    stats = cleaning.fit_statistics(survivors, approximate, ["courier_age", "courier_rating"])
    fills = {"courier_age": stats.age_median, "courier_rating": stats.rating_median}
    return cleaning.coerce_numeric(survivors).transform(cleaning.impute_median, fills).select(
        "row_seq", "courier_age", "courier_rating"
    )


def approx_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """As impute_median with sketch medians of rank error 0.001, for very large inputs."""
    return impute_median(spark, folder, approximate=True)


def impute_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Extra deliveries filled with 0 and the festival flag with No."""
    return _coerced_survivors(spark, folder).transform(cleaning.impute_constant).select(
        "row_seq", "multi_deliveries", "is_festival"
    )


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and weather with nulls filled by the surviving rows' commonest values."""
    survivors = _survivors(spark, folder)
    stats = cleaning.fit_statistics(survivors, columns=cleaning.FITTED_TEXTS)
    return survivors.transform(
        cleaning.impute_mode, {"traffic": stats.traffic_mode, "weather": stats.weather_mode}
    ).select("row_seq", "traffic", "weather")


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Age, extra deliveries and vehicle condition as integers after imputation."""
    survivors = _survivors(spark, folder)
    stats = cleaning.fit_statistics(survivors, columns=["courier_age"])
    return (
        cleaning.coerce_numeric(survivors)
        .transform(cleaning.impute_median, {"courier_age": stats.age_median})
        .transform(cleaning.impute_constant)
        .transform(cleaning.cast_integer)
        .select("row_seq", "courier_age", "multi_deliveries", "vehicle_condition")
    )


def cap_quantile(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    """Delivery minutes of the surviving rows capped at their 99th percentile."""
    coerced = _coerced_survivors(spark, folder)
    cap = profile.quantile_value(coerced, "delivery_minutes", cleaning.CAP_QUANTILE, approximate)
    capped = coerced.transform(cleaning.cap_quantile, "delivery_minutes", cap)
    if approximate:
        return capped.select("row_seq", "delivery_minutes", F.lit(cap).cast("double").alias("cap_used"))
    return capped.select("row_seq", "delivery_minutes")


def approx_cap_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """As cap_quantile with a sketch quantile of rank error 0.001, reported as cap_used."""
    return cap_quantile(spark, folder, approximate=True)


def profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact p99 of delivery minutes over the surviving rows and the rows above it."""
    return profile.profile_outliers(_coerced_survivors(spark, folder))


def approx_profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch p99 of delivery minutes over the surviving rows and the exact rows above it."""
    return profile.profile_outliers(_coerced_survivors(spark, folder), approximate=True)


# ---------------------------------------------------------------- row features


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order date of every raw line read as a day-first date."""
    return _standardized(spark, folder).transform(cleaning.parse_dates).select("row_seq", "order_date")


def order_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Haversine km between restaurant and delivery point of every raw line."""
    df = _standardized(spark, folder)
    return df.select(
        "row_seq",
        distance_km(
            parse_decimal("restaurant_lat"),
            parse_decimal("restaurant_lng"),
            parse_decimal("delivery_lat"),
            parse_decimal("delivery_lng"),
        ).alias("distance_km"),
    )


def order_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour at which every raw order was placed; null when not a clock time."""
    return _standardized(spark, folder).select("row_seq", clock_hour("time_ordered").alias("order_hour"))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Day name, weekend flag, month name and year of every raw order date."""
    dated = _standardized(spark, folder).transform(cleaning.parse_dates)
    return dated.select(
        "row_seq",
        day_name("order_date").alias("day_of_week"),
        is_weekend("order_date").alias("is_weekend"),
        month_name("order_date").alias("month"),
        F.year("order_date").alias("year"),
    )


def peak_flag_query(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every raw order was placed in a lunch or dinner peak hour."""
    return _standardized(spark, folder).select("row_seq", peak_flag(clock_hour("time_ordered")).alias("is_peak_hour"))


def on_time_flag_query(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every raw order was delivered within 30 minutes (uncapped)."""
    return _standardized(spark, folder).select(
        "row_seq", on_time_flag(parse_decimal("delivery_minutes")).alias("is_on_time")
    )


def geo_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant key of every raw line: coordinates at 4 decimals joined by '_'."""
    return _standardized(spark, folder).select(
        "row_seq", geo_key(parse_decimal("restaurant_lat"), parse_decimal("restaurant_lng")).alias("restaurant_key")
    )


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    """First raw line of every order id (ids compared after stripping)."""
    return star.dedupe_orders(read_raw(spark, folder)).select(*RAW_COLUMNS)


def raw_with_broken_lines(spark: SparkSession, csv_folder: str) -> DataFrame:
    """All lines of an export's CSV files: good ones as rows, broken ones whole, each with its file."""
    good, broken = csv_scan_checked(spark, csv_folder, RAW_SCHEMA, run_folder(spark, "checked_csv"))
    rows = good.unionByName(broken, allowMissingColumns=True)
    return rows.select(*RAW_COLUMNS, "source_file", "broken_line")


# ---------------------------------------------------------------- profiles


def clean_odd_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many values of each raw column need more than plain spaces stripped."""
    return profile.odd_white_space(read_raw(spark, folder), [c for c in RAW_COLUMNS if c != "row_seq"])


def cleaning_treatment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the cleaning dropped, imputed or capped, by column and in all."""
    return summaries.cleaning_treatment_report(read_raw(spark, folder))


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the raw export in order, with types and the row count."""
    return profile.profile_shape(read_raw(spark, folder))


def profile_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten lines of the four numeric-looking text columns, as stored."""
    return profile.profile_preview(read_raw(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Real null count of every raw column."""
    return profile.profile_nulls(read_raw(spark, folder))


def profile_hidden_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text columns where missing values hide as NaN."""
    return profile.profile_hidden_nulls(read_raw(spark, folder))


def profile_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every raw value of six categorical columns."""
    return profile.profile_value_counts(read_raw(spark, folder))


def profile_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with zero or negative restaurant latitude and zero delivery latitude."""
    return profile.profile_coordinates(read_raw(spark, folder))


def profile_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Range of restaurant latitude and longitude over the raw lines."""
    return profile.profile_ranges(read_raw(spark, folder))


def courier_attribute_drift_query(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers whose cleaned orders disagree on age, rating or vehicle condition."""
    return courier_attribute_drift(cleaning.clean_deliveries(read_raw(spark, folder)))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL stating what each query returns, over the table registered as a
# view named `deliveries_raw`. The tests compare every query with its SQL.


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_SQL_WHITE_SPACE = " || ".join(f"chr({ord(ch)})" for ch in WHITE_SPACE)
_SQL_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_SQL_CLOCK = "([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])"


def sql_number(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_SQL_DECIMAL}') AND NOT isinf(TRY_CAST({c} AS DOUBLE)) "
        f"THEN TRY_CAST({c} AS DOUBLE) END)"
    )


def sql_hour(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_SQL_CLOCK}') THEN CAST(split_part({c}, ':', 1) AS INTEGER) END)"


def sql_date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END)"
    )


def sql_distance(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    a = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    return f"(round_even(2 * 6371 * asin(sqrt({a})) * 100, 0) / 100)"


def sql_key_part(c: str) -> str:
    text = f"regexp_replace(printf('%.4f', round_even({c} * 10000, 0) / 10000), '0+$', '')"
    return f"(CASE WHEN {text} LIKE '%.' THEN {text} || '0' ELSE {text} END)"


_RAW_TEXT = [c for c in RAW_COLUMNS if c != "row_seq"]

SQL_STRIPPED = "stripped AS (SELECT row_seq, " + ", ".join(
    f'trim("{c}", {_SQL_WHITE_SPACE}) AS "{c}"' for c in _RAW_TEXT
) + " FROM deliveries_raw)"

SQL_PREFIXES_REMOVED = "unprefixed AS (SELECT * REPLACE (" + (
    "replace(\"Weatherconditions\", 'conditions ', '') AS \"Weatherconditions\", "
    "replace(\"Time_taken_min\", '(min) ', '') AS \"Time_taken_min\""
) + ") FROM stripped)"

SQL_NULLIFIED = "nullified AS (SELECT row_seq, " + ", ".join(
    f"NULLIF(\"{c}\", 'NaN') AS \"{c}\"" for c in _RAW_TEXT
) + " FROM unprefixed)"

SQL_RENAMED = "renamed AS (SELECT row_seq, " + ", ".join(
    f'"{old}" AS {new}' for old, new in RENAMES.items()
) + " FROM nullified)"

SQL_RECODED = (
    "recoded AS (SELECT * REPLACE (CASE WHEN city_type = 'Metropolitian' THEN 'Metropolitan' "
    "ELSE city_type END AS city_type) FROM renamed)"
)

SQL_SURVIVORS = (
    "survivors AS (SELECT * FROM recoded WHERE time_ordered IS NOT NULL AND city_type IS NOT NULL "
    f"AND {sql_number('restaurant_lat')} <> 0 AND {sql_number('restaurant_lat')} >= 6)"
)

SQL_COERCED = "coerced AS (SELECT * REPLACE (" + ", ".join(
    f"{sql_number(c)} AS {c}" for c in NUMERIC_COLUMNS
) + ") FROM survivors)"

SQL_STATISTICS = (
    "statistics AS (SELECT "
    "CAST(median(courier_age) AS DOUBLE) AS age_median, "
    "CAST(median(courier_rating) AS DOUBLE) AS rating_median, "
    "(SELECT traffic FROM coerced WHERE traffic IS NOT NULL GROUP BY traffic "
    "ORDER BY count(*) DESC, traffic LIMIT 1) AS traffic_mode, "
    "(SELECT weather FROM coerced WHERE weather IS NOT NULL GROUP BY weather "
    "ORDER BY count(*) DESC, weather LIMIT 1) AS weather_mode, "
    "CAST(quantile_cont(delivery_minutes, 0.99) AS DOUBLE) AS p99_minutes FROM coerced)"
)

SQL_CLEANED = (
    "cleaned AS (SELECT row_seq, order_id, courier_id, "
    "CAST(trunc(coalesce(courier_age, s.age_median)) AS INTEGER) AS courier_age, "
    "coalesce(courier_rating, s.rating_median) AS courier_rating, "
    "restaurant_lat, restaurant_lng, delivery_lat, delivery_lng, "
    f"{sql_date('order_date')} AS order_date, time_ordered, time_picked, "
    "coalesce(weather, s.weather_mode) AS weather, coalesce(traffic, s.traffic_mode) AS traffic, "
    "CAST(trunc(vehicle_condition) AS INTEGER) AS vehicle_condition, order_type, vehicle_type, "
    "CAST(trunc(coalesce(multi_deliveries, 0)) AS INTEGER) AS multi_deliveries, "
    "coalesce(is_festival, 'No') AS is_festival, city_type, "
    "CASE WHEN delivery_minutes > s.p99_minutes THEN s.p99_minutes ELSE delivery_minutes END AS delivery_minutes, "
    f"{sql_distance('restaurant_lat', 'restaurant_lng', 'delivery_lat', 'delivery_lng')} AS distance_km, "
    f"{sql_hour('time_ordered')} AS order_hour, "
    f"dayname({sql_date('order_date')}) AS day_of_week, "
    f"coalesce(dayofweek({sql_date('order_date')}) IN (0, 6), false) AS is_weekend, "
    f"coalesce({sql_hour('time_ordered')} IN (12, 13, 19, 20, 21), false) AS is_peak_hour, "
    "CASE WHEN delivery_minutes <= 30 THEN 1 ELSE 0 END AS is_on_time "
    "FROM coerced, statistics AS s)"
)


def sql_with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


UP_TO_RECODED = (SQL_STRIPPED, SQL_PREFIXES_REMOVED, SQL_NULLIFIED, SQL_RENAMED, SQL_RECODED)
UP_TO_COERCED = (*UP_TO_RECODED, SQL_SURVIVORS, SQL_COERCED)
UP_TO_CLEANED = (*UP_TO_COERCED, SQL_STATISTICS, SQL_CLEANED)
_RAW_LIST = ", ".join(f'"{c}"' if c != "row_seq" else c for c in RAW_COLUMNS)

STRIP_TEXT_SQL = sql_with(SQL_STRIPPED) + f"SELECT {_RAW_LIST} FROM stripped"
REMOVE_LITERALS_SQL = sql_with(SQL_STRIPPED, SQL_PREFIXES_REMOVED) + f"SELECT {_RAW_LIST} FROM unprefixed"
NULLIFY_TOKENS_SQL = sql_with(SQL_STRIPPED, SQL_PREFIXES_REMOVED, SQL_NULLIFIED) + f"SELECT {_RAW_LIST} FROM nullified"
RENAME_COLUMNS_SQL = sql_with(*UP_TO_RECODED[:4]) + "SELECT * FROM renamed"
RECODE_VALUES_SQL = sql_with(*UP_TO_RECODED) + "SELECT row_seq, city_type FROM recoded"
DROP_MISSING_SQL = sql_with(*UP_TO_RECODED) + "SELECT * FROM recoded WHERE time_ordered IS NOT NULL AND city_type IS NOT NULL"
FILTER_COORDINATES_SQL = sql_with(*UP_TO_RECODED, SQL_SURVIVORS) + "SELECT * FROM survivors"
COERCE_NUMERIC_SQL = sql_with(*UP_TO_COERCED) + "SELECT row_seq, " + ", ".join(NUMERIC_COLUMNS) + " FROM coerced"
CLEANING_STATISTICS_SQL = sql_with(*UP_TO_COERCED, SQL_STATISTICS) + "SELECT * FROM statistics"
IMPUTE_MEDIAN_SQL = sql_with(*UP_TO_COERCED, SQL_STATISTICS) + (
    "SELECT row_seq, coalesce(courier_age, s.age_median) AS courier_age, "
    "coalesce(courier_rating, s.rating_median) AS courier_rating FROM coerced, statistics AS s"
)
IMPUTE_CONSTANT_SQL = sql_with(*UP_TO_COERCED) + (
    "SELECT row_seq, coalesce(multi_deliveries, 0) AS multi_deliveries, "
    "coalesce(is_festival, 'No') AS is_festival FROM coerced"
)
IMPUTE_MODE_SQL = sql_with(*UP_TO_COERCED, SQL_STATISTICS) + (
    "SELECT row_seq, coalesce(traffic, s.traffic_mode) AS traffic, coalesce(weather, s.weather_mode) AS weather "
    "FROM coerced, statistics AS s"
)
CAST_INTEGER_SQL = sql_with(*UP_TO_CLEANED) + "SELECT row_seq, courier_age, multi_deliveries, vehicle_condition FROM cleaned"
PARSE_DATES_SQL = sql_with(*UP_TO_RECODED) + f"SELECT row_seq, {sql_date('order_date')} AS order_date FROM recoded"
CAP_QUANTILE_SQL = sql_with(*UP_TO_COERCED, SQL_STATISTICS) + (
    "SELECT row_seq, CASE WHEN delivery_minutes > s.p99_minutes THEN s.p99_minutes ELSE delivery_minutes END "
    "AS delivery_minutes FROM coerced, statistics AS s"
)
ORDER_DISTANCE_SQL = sql_with(*UP_TO_RECODED) + (
    "SELECT row_seq, "
    + sql_distance(
        sql_number("restaurant_lat"), sql_number("restaurant_lng"), sql_number("delivery_lat"), sql_number("delivery_lng")
    )
    + " AS distance_km FROM recoded"
)
ORDER_HOUR_SQL = sql_with(*UP_TO_RECODED) + f"SELECT row_seq, {sql_hour('time_ordered')} AS order_hour FROM recoded"
CALENDAR_FEATURES_SQL = sql_with(*UP_TO_RECODED) + (
    f"SELECT row_seq, dayname(d) AS day_of_week, coalesce(dayofweek(d) IN (0, 6), false) AS is_weekend, "
    f"monthname(d) AS month, CAST(year(d) AS INTEGER) AS year "
    f"FROM (SELECT row_seq, {sql_date('order_date')} AS d FROM recoded)"
)
PEAK_FLAG_SQL = sql_with(*UP_TO_RECODED) + (
    f"SELECT row_seq, coalesce({sql_hour('time_ordered')} IN (12, 13, 19, 20, 21), false) AS is_peak_hour FROM recoded"
)
ON_TIME_FLAG_SQL = sql_with(*UP_TO_RECODED) + (
    f"SELECT row_seq, CASE WHEN {sql_number('delivery_minutes')} <= 30 THEN 1 ELSE 0 END AS is_on_time FROM recoded"
)
GEO_KEY_SQL = sql_with(*UP_TO_RECODED) + (
    f"SELECT row_seq, {sql_key_part(sql_number('restaurant_lat'))} || '_' || "
    f"{sql_key_part(sql_number('restaurant_lng'))} AS restaurant_key FROM recoded"
)
DROP_FUNNEL_SQL = sql_with(
    *UP_TO_RECODED,
    "charged AS (SELECT CASE WHEN time_ordered IS NULL THEN 1 WHEN city_type IS NULL THEN 2 "
    f"WHEN {sql_number('restaurant_lat')} = 0 THEN 3 "
    f"WHEN {sql_number('restaurant_lat')} IS NULL OR {sql_number('restaurant_lat')} < 6 THEN 4 ELSE 5 END AS rule "
    "FROM recoded)",
    "steps AS (SELECT * FROM (VALUES (1, 'time_ordered_null'), (2, 'city_type_null'), (3, 'restaurant_lat_zero'), "
    "(4, 'restaurant_lat_below_6')) AS t(step, rule))",
) + (
    "SELECT CAST(s.step AS INTEGER) AS step, s.rule, "
    "CAST((SELECT count(*) FROM charged WHERE charged.rule >= s.step) AS BIGINT) AS rows_before, "
    "CAST((SELECT count(*) FROM charged WHERE charged.rule = s.step) AS BIGINT) AS rows_dropped, "
    "CAST((SELECT count(*) FROM charged WHERE charged.rule > s.step) AS BIGINT) AS rows_after "
    "FROM steps AS s"
)
PROFILE_OUTLIERS_SQL = sql_with(*UP_TO_COERCED) + (
    "SELECT CAST(quantile_cont(delivery_minutes, 0.99) AS DOUBLE) AS p99_minutes, "
    "CAST(count(*) FILTER (WHERE delivery_minutes > (SELECT quantile_cont(delivery_minutes, 0.99) FROM coerced)) "
    "AS BIGINT) AS rows_above FROM coerced"
)
DEDUPE_FIRST_SQL = (
    f"SELECT {_RAW_LIST} FROM (SELECT *, row_number() OVER (PARTITION BY trim(\"ID\", {_SQL_WHITE_SPACE}) "
    "ORDER BY row_seq) AS rn FROM deliveries_raw) WHERE rn = 1"
)
PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count "
    "FROM deliveries_raw"
    for c in RAW_COLUMNS
)
PROFILE_HIDDEN_NULLS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE trim(\"{c}\", {_SQL_WHITE_SPACE}) = 'NaN') AS BIGINT) "
    "AS hidden_count, round(100.0 * count(*) FILTER (WHERE trim(\"" + c + f"\", {_SQL_WHITE_SPACE}) = 'NaN') "
    "/ count(*), 2) AS hidden_pct FROM deliveries_raw"
    for c in _RAW_TEXT
) + ") WHERE hidden_count > 0"
PROFILE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, CAST(count(*) AS BIGINT) AS value_count "
    f"FROM deliveries_raw GROUP BY \"{c}\""
    for c in profile.CATEGORICAL_COLUMNS
)
PROFILE_COORDINATES_SQL = (
    f"SELECT CAST(count(*) FILTER (WHERE {sql_number('Restaurant_latitude')} = 0) AS BIGINT) AS zero_restaurant_lat, "
    f"CAST(count(*) FILTER (WHERE {sql_number('Delivery_location_latitude')} = 0) AS BIGINT) AS zero_delivery_lat, "
    f"CAST(count(*) FILTER (WHERE {sql_number('Restaurant_latitude')} < 0) AS BIGINT) AS negative_restaurant_lat "
    "FROM deliveries_raw"
)
PROFILE_RANGES_SQL = (
    f"SELECT min({sql_number('Restaurant_latitude')}) AS lat_min, max({sql_number('Restaurant_latitude')}) AS lat_max, "
    f"min({sql_number('Restaurant_longitude')}) AS lng_min, max({sql_number('Restaurant_longitude')}) AS lng_max "
    "FROM deliveries_raw"
)
PROFILE_PREVIEW_SQL = (
    'SELECT row_seq, "Delivery_person_Age", "Delivery_person_Ratings", "multiple_deliveries", "Time_taken_min" '
    "FROM deliveries_raw ORDER BY row_seq LIMIT 10"
)
PROFILE_SHAPE_SQL = (
    "SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, "
    "CASE WHEN data_type = 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type, "
    "(SELECT CAST(count(*) AS BIGINT) FROM deliveries_raw) AS row_count "
    "FROM information_schema.columns WHERE table_name = 'deliveries_raw'"
)
COURIER_ATTRIBUTE_DRIFT_SQL = sql_with(*UP_TO_CLEANED) + (
    "SELECT courier_id, CAST(count(*) AS BIGINT) AS orders, "
    "CAST(count(DISTINCT (courier_age, courier_rating, vehicle_condition)) AS BIGINT) AS variants "
    "FROM cleaned GROUP BY courier_id HAVING count(DISTINCT (courier_age, courier_rating, vehicle_condition)) > 1"
)

# Reading a CSV copy of the export must give back the table exactly.
CSV_SCAN_RAW_SQL = f"SELECT {_RAW_LIST} FROM deliveries_raw"
