"""Column helpers against plain-Python versions of the same rules, on odd inputs."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from platescope.functions import (
    is_plain_decimal,
    matches_ignoring_case_and_space,
    parse_plain_decimal,
    round_half_even,
    strip_space,
    utc_day,
    utc_hour,
    utc_month,
    well_ratio,
)

# Cell texts as they come out of exports, dirty on purpose (made up for the test).
TEXTS = [
    "12.3", "0", "  7.5 ", " 12 ", "\t3.\n", ".5", "-1.25", "+2", "1e5", "NaN", "nan", "inf",
    "No Call", "", "   ", "#DIV/0!", "1,5", "1.2.3", "١٢", "12 3", None,
]
SAMPLES = [
    "Negative", "negative", "NEGATIVE", "Negative ", "Negative ", " negative\t", "Negatıve", "Neg", "NTC",
    "Négative", "NEGATİVE", "Negatives", None,
]


def py_plain(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def test_plain_decimal_parsing(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(parse_plain_decimal(F.col("t"))).collect()]
    assert got == [py_plain(t) for t in TEXTS]


def test_plain_decimals_are_told_without_parsing(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    # Made up for the test: every white-space character around and inside a number, and a very long number.
    texts = TEXTS + [t for s in spaces for t in (f"{s}1.5{s}{s}", f"1.5{s}\n", f"1{s}5", s)] + ["9" * 400]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", is_plain_decimal(F.col("t")).alias("told"), parse_plain_decimal(F.col("t")).isNotNull().alias("parsed")).collect()
    assert [r["told"] for r in got] == [r["parsed"] for r in got] == [py_plain(t) is not None for t in texts]


def test_trimming_and_control_lookalikes(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    rows = df.select(strip_space(F.col("s")), matches_ignoring_case_and_space(F.col("s"), "Negative")).collect()
    assert [r[0] for r in rows] == [None if s is None else s.strip() for s in SAMPLES]
    want = [None if s is None else s.strip().casefold() == "negative" for s in SAMPLES]
    assert [r[1] for r in rows] == want


def test_half_even_rounding(spark):
    values = [0.00005, 0.00015, 0.00025, 1.23445, 2.5e-5, 17.14265, -0.00015, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 4)).collect()]
    assert got == [round(v * 10000.0) / 10000.0 for v in values]


def test_ratio_is_zero_without_a_reference(spark):
    df = spark.createDataFrame([(3.0, 0.0), (None, 2.0), (1.0, None), (0.0, 0.0), (1.0, 4.0)], "t double, r double")
    assert [r[0] for r in df.select(well_ratio(F.col("t"), F.col("r"))).collect()] == [0.0, 0.0, 0.0, 0.0, 0.25]


def test_utc_calendar_parts_ignore_the_session_zone(spark):
    instants = [datetime(2025, 3, 31, 23, 30, tzinfo=timezone.utc) + timedelta(minutes=47 * i) for i in range(40)]
    schema = T.StructType([T.StructField("ts", T.TimestampType())])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        df = spark.createDataFrame([(ts,) for ts in instants], schema)
        rows = df.select(utc_day(F.col("ts")), utc_month(F.col("ts")), F.unix_seconds(utc_hour(F.col("ts")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for ts, r in zip(instants, rows):
        assert r[0] == ts.date() and r[1] == ts.date().replace(day=1)
        assert r[2] == int(ts.replace(minute=0, second=0).timestamp())
