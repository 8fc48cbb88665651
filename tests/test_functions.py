"""Column rules on small hand-made rows, compared with Python's own string rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketlens import functions as fx
from basketlens.functions.dates import elapsed_days, parse_order_time


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strip_and_title_follow_python(spark):
    values = [
        " credit card ", "\tCASH\n", "net-banking", "UPI", "e-wallet", "　 héllo wörld\x1f",
        "1st place's", "  ", "", "mAlE ", "\x85\xa0x ", "o'neil-x2y",
    ]
    rows = _one_column(spark, values).select(
        "v", fx.strip_space("v").alias("s"), fx.title_case(fx.strip_space("v")).alias("t")
    ).collect()
    for r in rows:
        assert r.s == r.v.strip()
        assert r.t == r.v.strip().title()


def test_gender_labels(spark):
    values = [" male ", "FEMALE", "M", None, "other", "", "non-binary", "féminin", "MALE "]
    got = [r.g for r in _one_column(spark, values).select(fx.normalize_gender("v").alias("g")).collect()]
    assert got == ["Male", "Female", "Unknown", "Unknown", "Other", "Unknown", "Unknown", "Unknown", "Male"]


def test_delivered_flag(spark):
    values = ["true", "FALSE", " yes ", "y", None, "1", "pending", "Delivered", "N"]
    got = [r.d for r in _one_column(spark, values).select(fx.normalize_delivered("v").alias("d")).collect()]
    assert got == ["Yes", "No", "Yes", "Y", "No", "1", "Pending", "Delivered", "N"]


def test_delivered_boolean_cells(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "v boolean")
    assert [r.d for r in df.select(fx.normalize_delivered("v").alias("d")).collect()] == ["Yes", "No", "No"]


def test_payment_method(spark):
    values = [" credit card ", "UPI", "net-banking", "e-wallet", "\tCASH\n", "Net Banking", None]
    got = [r.p for r in _one_column(spark, values).select(fx.normalize_payment_method("v").alias("p")).collect()]
    assert got == ["Credit Card", "Upi", "Net-Banking", "E-Wallet", "Cash", "Net Banking", "Unknown"]


def test_round_half_even_on_doubles(spark):
    df = _one_column(spark, [0.125, 0.545, 1.015, -2.675, 2.5, 3.5], "v double")
    got = [r.r for r in df.select(fx.round_places("v", 2).alias("r")).collect()]
    assert got == [0.12, 0.55, 1.01, -2.68, 2.5, 3.5]
    got1 = [r.r for r in df.select(fx.round_places("v", 0).alias("r")).collect()]
    assert got1[4:] == [2.0, 4.0]


def test_order_time_parsing(spark):
    values = [
        "2025-02-03", "2025-02-30", "junk", None, "2025-02-03 09:30:00", "2025-02-03T09:30:00",
        "2025-02-03 24:00:00", "2025-2-3", "31/12/2024", "2024-13-05", " 2025-02-03", "", "2025-02-03T09:30:00Z",
    ]
    got = [r.t for r in _one_column(spark, values).select(fx.parse_order_time("v").alias("t")).collect()]
    assert got[0] == dt.datetime(2025, 2, 3)
    assert got[4] == got[5] == dt.datetime(2025, 2, 3, 9, 30)
    assert [g for i, g in enumerate(got) if i not in (0, 4, 5)] == [None] * 10


def test_elapsed_days_counts_whole_periods(spark):
    df = spark.createDataFrame(
        [("2025-01-01 23:00:00", "2025-01-02 01:00:00"), ("2025-01-01 01:00:00", "2025-04-02 00:00:00")],
        "a string, b string",
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert [r.d for r in df.select(fx.elapsed_days("a", "b").alias("d")).collect()] == [0, 90]


def test_age_bands(spark):
    df = _one_column(spark, [24, 25, 40, 60, 99, 100, 0, 120], "v long")
    got = [r.g for r in df.select(fx.age_group("v").alias("g")).collect()]
    assert got == ["Young", "Adult", "Middle-aged", "Senior", "Senior", None, "Young", None]


def test_truncate_toward_zero(spark):
    df = _one_column(spark, [0.9, -0.5, 120.9, -3.7, None], "v double")
    assert [r.t for r in df.select(fx.truncate_to_long("v").alias("t")).collect()] == [0, 0, 120, -3, None]


def test_days_and_dates_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks went forward on 2025-03-09
    try:
        rows = spark.createDataFrame([("2025-03-09 02:30:00", "2025-03-10 02:45:00\n")], "a string, b string")
        later = parse_order_time(F.rtrim(F.translate("b", "\n", "")))
        row = rows.select(elapsed_days(parse_order_time("a"), later), parse_order_time("b")).first()
        assert tuple(row) == (1, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
