"""Sittings, histories and error intervals on small made-up inputs."""

import random

import numpy as np
from pyspark.sql import functions as F

from ratecraft.operators.bootstrap import resampled_errors

RATINGS = "userId long, movieId long, rating double, timestamp long"


def test_intervals_hold_the_spread_of_the_error(spark):
    """Squares of normal errors: the spread of their mean is known."""
    n = 40_000
    errors = np.random.default_rng(3).normal(0, 1, n) ** 2
    rows = spark.createDataFrame([(i, float(e)) for i, e in enumerate(errors)], "id long, e double")
    made = resampled_errors(rows, [F.col("e"), F.col("e") * 4], F.col("id").cast("string"))
    found = np.array([r.errors for r in made.orderBy("resample").collect()])
    again = np.array([r.errors for r in resampled_errors(
        rows.repartition(13), [F.col("e"), F.col("e") * 4], F.col("id").cast("string")).orderBy("resample").collect()])
    assert np.allclose(found, again, atol=1e-12) and np.allclose(found[:, 1], 2 * found[:, 0])
    assert abs(found[:, 0].std() / (np.sqrt(2 / n) / 2) - 1) < 0.1
    low, high = np.quantile(found[:, 0], [0.025, 0.975])
    assert low < np.sqrt(errors.mean()) < high
