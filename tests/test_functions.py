"""Column helpers: parsing, calendar keys, clamping, strict means."""

from pyspark.sql import functions as F

from ratecraft.functions import calendar_keys, clamp, strict_mean


def test_calendar_keys_are_utc_and_bounded(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(1459995330,), (1451606399,), (1451606400,), (None,), (-1,), (253402300800,)],
            "ts long",
        )
        rows = df.select(*[c.alias(k) for k, c in calendar_keys(F.col("ts")).items()]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(rows[0]) == ("2016", "201604", "20160407")
    assert rows[1].timestamp_date == "20151231"
    assert rows[2].timestamp_date == "20160101"
    assert all(tuple(r) == (None, None, None) for r in rows[3:])


def test_clamp_keeps_null(spark):
    rows = spark.createDataFrame([(-0.3,), (0.2,), (5.0,), (6.1,), (None,)], "p double").select(
        clamp(F.col("p"), 0.0, 5.0).alias("c")
    ).collect()
    assert [r.c for r in rows] == [0.0, 0.2, 5.0, 5.0, None]


def test_strict_mean_is_null_with_any_null(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (None,)], "x double")
    assert df.agg(strict_mean(F.col("x")).alias("m")).first().m is None
    assert df.dropna().agg(strict_mean(F.col("x")).alias("m")).first().m == 1.0
