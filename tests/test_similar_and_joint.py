"""Similar movies, jointly fitted effects and the error by group, on small made-up ratings."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratecraft.operators.breakdown import error_groups
from ratecraft.operators.effects import TERMS, AdditiveModel


@pytest.fixture
def keep(spark, tmp_path):
    def write(name, df):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    return write


@pytest.fixture
def no_size_estimates(spark):
    """Tables go to all executors only where a hint says so."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_error_by_group(spark):
    scored = spark.createDataFrame(
        [(1, 1, 4.0, "2001", "Drama| comedy |drama|", 5.0), (1, 2, 3.0, "2001", None, 3.0), (2, 2, 1.0, "2002", "|", 2.0)],
        "userId long, movieId long, rating double, timestamp_year string, genres string, pred double")
    train = spark.range(112).select(F.when(F.col("id") < 10, 1).otherwise(2).cast("long").alias("userId"),
                                    F.when(F.col("id") < 9, 1).otherwise(2).cast("long").alias("movieId"))
    half, third = math.sqrt(0.5), math.sqrt(2 / 3)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in error_groups(scored, train).collect()} == {
        ("all", "all"): (3, pytest.approx(third), pytest.approx(2 / 3)),
        ("year", "2001"): (2, pytest.approx(half), 0.5), ("year", "2002"): (1, 1.0, 1.0),
        ("genre", "drama"): (1, 1.0, 1.0), ("genre", "comedy"): (1, 1.0, 1.0),
        ("genre", "(no genres listed)"): (2, pytest.approx(half), 0.5),
        ("member", "10"): (2, pytest.approx(half), 0.5), ("member", "100"): (1, 1.0, 1.0),
        ("movie", "1"): (1, 1.0, 1.0), ("movie", "100"): (2, pytest.approx(half), 0.5)}
