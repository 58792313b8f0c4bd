"""Exact quantiles by narrowing bins, against numpy."""

import random

import numpy as np
import pytest

from ratecraft.operators import quantiles
from ratecraft.operators.explore import summary_stats

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def searched(df, column, values, probs=PROBS):
    return quantiles.exact_quantiles(df, {column: (len(values), min(values), max(values))}, probs)[column]


@pytest.mark.parametrize("bins", [2, 1024])
def test_search_matches_numpy(spark, monkeypatch, bins):
    monkeypatch.setattr(quantiles, "BINS", bins)
    rnd = random.Random(3)
    values = [float(rnd.randint(0, 5000)) for _ in range(3000)] + [42.0] * 400
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    assert searched(df, "x", values) == pytest.approx(list(np.quantile(values, PROBS)), abs=1e-9)


def test_heavy_ties_finish(spark):
    values = [7.0] * 900 + [1.0, 2.0, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert searched(df, "x", values, [0.25, 0.5]) == [7.0, 7.0]


def test_extreme_values_do_not_stop_the_search(spark):
    values = [float("-inf"), -1e308, 1.0, 2.0, 3.0, 1e308, float("inf"), float("nan"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = quantiles.exact_quantiles(df, {"x": (9, float("-inf"), float("nan"))}, [0.0, 0.25, 0.5, 0.75])["x"]
    assert got == [float("-inf"), 1.0, 3.0, float("inf")]


def test_summary_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x long")
    r = summary_stats(df).first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 3.25)
    assert (r.n, r.nulls, r.min, r.max, r.mean) == (5, 1, 1.0, 4.0, 2.5)


def test_summary_searches_all_columns_together(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 10**12), rnd.choice([1.0, 3.5, 4.0]), None) for _ in range(2000)]
    stats = {r.column_name: r for r in summary_stats(spark.createDataFrame(rows, "id long, x double, none int")).collect()}
    for i, name in enumerate(["id", "x"]):
        got = stats[name]
        assert (got.q1, got.median, got.q3) == pytest.approx(tuple(np.quantile([r[i] for r in rows], PROBS[1:4])))
    assert (stats["none"].q1, stats["none"].median, stats["none"].max) == (None, None, None)
