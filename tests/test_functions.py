import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starhouse.functions.columns import code_points, epoch_seconds, hour_key, parse_time, round_half_away, round_to_int


def test_parse_time_is_strict(spark):
    rows = [("2021-02-28 10:00:00",), ("2021-02-30 10:00:00",), ("2021-01-01T10:00:00",),
            ("2021-1-1 1:2:3",), (" 2021-01-01 10:00:00",), ("unknown",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_time("s")).collect()]
    assert got == [dt.datetime(2021, 2, 28, 10), None, None, None, None, None, None, None]


def test_rounding_is_half_away_from_zero_on_the_shortest_decimal(spark):
    df = spark.createDataFrame([(32.1234565,), (-32.1234565,), (2.675,), (4.5,), (-4.5,), (None,)], "x double")
    got = df.select(round_half_away("x", 10, 6).alias("a"), round_to_int("x").alias("b")).collect()
    assert [r.a for r in got] == [Decimal("32.123457"), Decimal("-32.123457"), Decimal("2.675000"),
                                  Decimal("4.500000"), Decimal("-4.500000"), None]
    assert [r.b for r in got] == [32, -32, 3, 5, -5, None]


def test_value_too_large_for_the_type_is_null(spark):
    df = spark.createDataFrame([(12345.0,)], "x double")
    assert df.select(round_half_away("x", 9, 6)).first()[0] is None


def test_hour_key_and_code_points(spark):
    df = spark.createDataFrame([("2022-01-19 14:30:00", "café 👍")], "t string, s string")
    row = df.select(hour_key(parse_time("t")).alias("k"), code_points("s").alias("n")).first()
    assert row.k == 2022011914
    assert row.n == 6


def test_epoch_seconds_ignore_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-14 01:30:00", "2021-03-14 03:30:00")], "a string, b string")
        d = df.select((epoch_seconds(parse_time("b")) - epoch_seconds(parse_time("a"))).alias("d")).first().d
        keys = spark.range(0, 25).select(
            hour_key(F.timestamp_add("HOUR", F.col("id"), F.lit("2021-03-14 00:00:00").cast("timestamp_ntz")))
        ).distinct().count()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert d == 7200
    assert keys == 25
