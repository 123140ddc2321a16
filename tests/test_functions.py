"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ordersight.functions.calendar import day_name, is_weekend, month_name, parse_day_first_date, week_start
from ordersight.functions.clock import clock_hour, clock_seconds, elapsed_seconds, is_clock_time
from ordersight.functions.geo import distance_km, geo_key
from ordersight.functions.labels import distance_bucket, on_time_flag, peak_flag
from ordersight.functions.numbers import parse_decimal, round_half_even, shortest_text
from ordersight.functions.text import null_if_token, recode, remove_literal, strip_white_space


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def collect(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_strip_white_space_unicode(spark):
    df = one_column(spark, ["NaN ", "\tUrban", "  Metropolitian ", "a  b", "   ", None, "　x "])
    assert collect(df, strip_white_space("v")) == ["NaN", "Urban", "Metropolitian", "a  b", "", None, "x"]


def test_strip_white_space_of_one_and_more_bytes(spark):
    ends = ["\t", "\x0b\f", "\r\n ", "\x85", "\u00a0", "\u2003 ", "\u3000\t"]
    for inner in ("x", "a\u00a0b", "\u00e9", "a\tb"):
        df = one_column(spark, [f"{end}{inner}{end}" for end in ends])
        assert collect(df, strip_white_space("v")) == [inner] * len(ends)


def test_strip_is_idempotent(spark):
    df = one_column(spark, [" \t x y  "])
    once = df.select(strip_white_space("v").alias("v"))
    assert collect(once, strip_white_space("v")) == collect(once, F.col("v"))


def test_remove_literal_is_not_a_pattern(spark):
    df = one_column(spark, ["(min) 24", "conditions Sunny", "(min)24", "x(min) y(min) ", None])
    assert collect(df, remove_literal("v", "(min) ")) == ["24", "conditions Sunny", "(min)24", "xy", None]
    assert collect(df, remove_literal("v", "conditions ")) == ["(min) 24", "Sunny", "(min)24", "x(min) y(min) ", None]


def test_null_if_token_whole_value_only(spark):
    df = one_column(spark, ["NaN", "nan", "NaN!", "xNaN", None])
    assert collect(df, null_if_token("v")) == [None, "nan", "NaN!", "xNaN", None]


def test_recode_whole_values(spark):
    df = one_column(spark, ["Metropolitian", "metropolitian", "Metropolitian x", None])
    got = collect(df, recode("v", {"Metropolitian": "Metropolitan"}))
    assert got == ["Metropolitan", "metropolitian", "Metropolitian x", None]


def test_parse_decimal(spark):
    df = one_column(spark, ["24", "1.0", "-12.9", "+3", ".5", "7.", "2O", "4,7", "", "NaN", "Infinity", "1e5", None, "9" * 400])
    assert collect(df, parse_decimal("v")) == [24.0, 1.0, -12.9, 3.0, 0.5, 7.0, None, None, None, None, None, None, None, None]


def test_parse_decimal_of_long_and_odd_text(spark):
    long = ["0" * 400 + "7", "1" + "0" * 308, "1" + "0" * 309, "-" + "9" * 309, "0." + "0" * 298 + "1"]
    df = one_column(spark, [*long, " 5", "5 ", "5\n", "5d", "0x1p3", "1-2", "--1", ".", "\u0665"])
    assert collect(df, parse_decimal("v")) == [7.0, 1e308, None, None, 1e-299] + [None] * 9


def test_parse_decimal_leaves_no_character_search_in_the_plan(spark):
    """Spark's trim with characters looks up each one apart, which took a third of the cleaning's time."""
    plan = one_column(spark, ["1"]).select(parse_decimal("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "trim(" not in plan


def test_round_half_even_on_scaled_double(spark):
    df = one_column(spark, [76.60665, 15.51315, 2.5, 3.5, 0.125], "double")
    assert collect(df, round_half_even("v", 4)) == [76.6066, 15.5132, 2.5, 3.5, 0.125]
    assert collect(df, round_half_even("v", 0)) == [77.0, 16.0, 2.0, 4.0, 0.0]


def test_shortest_text(spark):
    df = one_column(spark, [80.25, 0.0, -12.9, 0.0001, 12.9728, 100.0], "double")
    assert collect(df, shortest_text("v", 4)) == ["80.25", "0.0", "-12.9", "0.0001", "12.9728", "100.0"]


def test_shortest_text_of_signs_and_sizes(spark):
    df = one_column(spark, [-0.0, -0.00001, 7.01, -7.001, 1.5e9, 1.25e17, None], "double")
    assert collect(df, shortest_text("v", 4)) == ["-0.0", "-0.0", "7.01", "-7.001", "1500000000.0", "125000000000000000.0", None]


def test_geo_key_examples(spark):
    df = spark.createDataFrame(
        [(12.972793, 80.249982), (12.352058, 76.60665), (15.51315, 73.78346), (None, 1.0), (0.00005, 0.0)],
        "lat double, lng double",
    )
    got = collect(df, geo_key("lat", "lng"))
    assert got == ["12.9728_80.25", "12.3521_76.6066", "15.5132_73.7835", None, "0.0_0.0"]


def test_distance_km(spark):
    df = spark.createDataFrame([(10.0, 70.0, 10.0, 70.0), (10.0, 70.0, 11.0, 70.0), (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert collect(df, distance_km("a", "b", "c", "d")) == [0.0, 111.19, None]


def test_clock_parsing(spark):
    df = one_column(spark, ["23:55:00", "0:5:7", "24:00:00", "12:30", "0.5625", " 12:00:00", "12:60:00", None])
    assert collect(df, clock_hour("v")) == [23, 0, None, None, None, None, None, None]
    assert collect(df, clock_seconds("v")) == [86100, 307, None, None, None, None, None, None]
    assert collect(df, is_clock_time("v")) == [True, True, False, False, False, False, False, False]


def test_elapsed_seconds_across_midnight(spark):
    df = spark.createDataFrame([("23:55:00", "00:05:00"), ("10:00:00", "10:15:00"), ("10:00", "10:15:00")], "a string, b string")
    assert collect(df, elapsed_seconds("a", "b")) == [-85800, 900, None]
    assert collect(df, elapsed_seconds("a", "b", wrap_midnight=True)) == [600, 900, None]


def test_day_first_dates(spark):
    df = one_column(spark, ["19-03-2022", "1-3-2022", "31-02-2022", "2023-02-05", "19/03/2022", "19-03-2022x", None])
    assert collect(df, parse_day_first_date("v")) == [
        datetime.date(2022, 3, 19),
        datetime.date(2022, 3, 1),
        None,
        None,
        None,
        None,
        None,
    ]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(datetime.date(2022, 3, 19),), (datetime.date(2023, 3, 13),), (None,)], "d date")
    assert collect(df, day_name("d")) == ["Saturday", "Monday", None]
    assert collect(df, is_weekend("d")) == [True, False, False]
    assert collect(df, month_name("d")) == ["March", "March", None]
    assert collect(df, week_start("d")) == [datetime.date(2022, 3, 14), datetime.date(2023, 3, 13), None]


def test_peak_and_on_time_flags(spark):
    hours = one_column(spark, [11, 12, 13, 14, 21, 22, None], "int")
    assert collect(hours, peak_flag("v")) == [False, True, True, False, True, False, False]
    minutes = one_column(spark, [30.0, 31.0, None, 29.5], "double")
    assert collect(minutes, on_time_flag("v")) == [1, 0, 0, 1]


def test_distance_bucket(spark):
    df = one_column(spark, [4.99, 5.0, 10.0, 20.0, None], "double")
    assert collect(df, distance_bucket("v")) == [
        "0-5 km (short)",
        "5-10 km (medium)",
        "10-20 km (long)",
        "20+ km (very long)",
        "20+ km (very long)",
    ]


def test_text_of_large_numbers_keeps_every_digit(spark):
    df = spark.createDataFrame([(1.0265e21,), (-2.0049e19,), (930000000000000.5,), (1e22,)], "v double")
    assert collect(df, shortest_text("v", 4)) == ["1026500000000000000000.0", "-20049000000000000000.0", "930000000000000.5", "10000000000000000000000.0"]
