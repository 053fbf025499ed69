import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lotflow.functions.money import price, round_cents
from lotflow.functions.text import parse_rate
from lotflow.functions.times import parse_clock_text, report_hours, short_text, ticket_text


def test_round_cents_uses_exact_binary_value(spark):
    vals = [0.015, 0.025, 0.125, 2.675, 0.375, -0.125, -0.001, 12.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_cents(F.col("x"))).collect()]
    exp = ["0.01", "0.03", "0.12", "2.67", "0.38", "-0.12", "0.00", "12.50"]
    assert got == [Decimal(e) for e in exp]


def test_price_one_hour_at_tie_rates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 9), r) for r in [0.015, 0.025, 2.675]],
        "a timestamp_ntz, b timestamp_ntz, r double",
    )
    got = [r[0] for r in df.select(price(F.col("a"), F.col("b"), F.col("r"))).collect()]
    assert got == [Decimal("0.01"), Decimal("0.03"), Decimal("2.67")]


def test_parse_clock_text(spark):
    texts = [
        "2024-11-05 08:12:44.123456",
        "2024-11-05 08:12:44",
        "2024-11-05 08:12:44.5",
        "2025-02-30 10:00:00",
        "2025-02-28 24:00:00",
        "31/01/2025 08:00",
        "",
        "None",
        "2024-09-07T07:30:00Z",
        " 2024-11-05 08:12:44",
        "2024-11-05 08:12:44.1234567",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_clock_text(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 11, 5, 8, 12, 44, 123456)
    assert got[1] == dt.datetime(2024, 11, 5, 8, 12, 44)
    assert got[2] == dt.datetime(2024, 11, 5, 8, 12, 44, 500000)
    assert got[3:] == [None] * 9


def test_parse_rate(spark):
    texts = ["5.0", "7.50", "0", "-2", " 5 ", "5,00", "", " ", "abc", "NaN", "inf", "1e12", "R$ 5", "1e8", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_rate(F.col("t"))).collect()]
    assert got == [5.0, 7.5, 0.0, -2.0, 5.0, None, None, None, None, None, None, None, None, 1e8, None]


def test_display_texts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5),)], "ts timestamp_ntz")
        row = df.select(short_text(F.col("ts")), ticket_text(F.col("ts"))).first()
        assert row[0] == "10/03 02:30"
        assert row[1] == "10/03/2024 02:30:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_report_hours_sign_and_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 8)), (dt.datetime(2024, 1, 1, 10), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(report_hours(F.col("a"), F.col("b"))).collect()]
    assert got == [-2.0, None]
