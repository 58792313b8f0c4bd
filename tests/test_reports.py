"""Jobs without a DuckDB statement, checked by brute force, bounds or held-out accuracy."""

import math
import os
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import differences, duckdb_over
from ratecraft.operators import explore
from ratecraft.plans import context, model_jobs, profile_jobs, split_jobs
from ratecraft.plans.folds import FoldSet
from ratecraft.plans.sql_checks import (
    DISTINCT_COUNTS_SQL,
    LINE_QUARANTINE_SQL,
    PREPARE_FOLDS_FROM_LINES_SQL,
)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def brute_histogram(values, bins=30):
    lo, hi = min(values), max(values)
    if hi == lo:
        return {0: len(values)}
    w = (hi - lo) / (bins - 1)
    first = math.ceil(lo / w - 0.5 - 1e-8)
    last = math.ceil(hi / w - 0.5 - 1e-8)
    out = {b: 0 for b in range(last - first + 1)}
    for v in values:
        out[math.ceil(v / w - 0.5 - 1e-8) - first] += 1
    return out


def test_effect_histogram_matches_brute_force(spark, small):
    hist = profile_jobs.effect_histogram(spark, small).collect()
    for term, table in (("movie", model_jobs.movie_effects), ("user", model_jobs.user_effects),
                        ("genre", model_jobs.genre_effects)):
        effects = [r[1] for r in table(spark, small).collect() if r[1] is not None]
        got = {r.bin: r["count"] for r in hist if r.term == term}
        assert got == brute_histogram(effects), term
        assert sum(got.values()) == len(effects)


def test_histogram_example_from_the_rules(spark):
    from ratecraft.operators.explore import histogram

    df = spark.createDataFrame([(0.0,), (0.5,), (0.6,), (1.5,), (29.0,), (None,)], "e double")
    got = {r.bin: r["count"] for r in histogram(df, "e").collect()}
    assert len(got) == 30 and got[0] == 2 and got[1] == 2 and got[29] == 1
    assert sum(got.values()) == 5


def test_approx_distinct_counts_of_empty_null_and_many_values(spark):
    rows = spark.range(50_000).selectExpr(
        "id % 1500 as few", "if(id % 2 = 0, '', 'z') as empty", "if(id % 3 = 0, null, id % 7) as gaps",
        "cast(null as string) as missing", "id as many")
    found = explore.approx_distinct_counts(rows, {c: c for c in rows.columns}).first()
    assert (found.few, found.empty, found.gaps, found.missing) == (1500, 2, 8, 1)
    assert abs(found.many - 50_000) < 2_500
    assert explore.approx_distinct_counts(rows.limit(0), {"few": "few"}).first().few == 0


def test_approx_distinct_counts_exact_when_small(spark, small):
    approx = profile_jobs.approx_distinct_counts(spark, small)
    con = duckdb_over(small)
    assert differences(approx, DISTINCT_COUNTS_SQL, con) == []


def test_approx_quartiles_within_rank_error(spark, small):
    edx = split_jobs.prepare_folds(spark, small).filter(F.col("fold") != "validation")
    rows = profile_jobs.approx_summary_stats(spark, small).collect()
    for r in rows:
        col = np.sort(np.array([x[0] for x in edx.select(r.column_name).collect()], dtype=float))
        n = len(col)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = np.searchsorted(col, q, "left")
            hi = np.searchsorted(col, q, "right")
            assert hi > lo  # a value present in the column
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi - 1 + 0.01 * n


def test_fold_laws_hold(spark, small):
    checks = {r.check: r.value for r in split_jobs.fold_integrity_check(spark, small).collect()}
    assert len(checks) == 8 and all(v == 0 for v in checks.values())


def test_fold_laws_count_lost_and_extra_copies(spark, small):
    from ratecraft.operators.validate import valid_ratings
    from ratecraft.plans.context import typed_folds
    from ratecraft.sources.tables import read_table

    fs = typed_folds(spark, small)
    rows = fs.folds.orderBy("userId", "movieId", "timestamp", "rating", "fold").limit(2).collect()
    first, second = rows[0], rows[1]
    same = lambda r: ((F.col("userId") == r.userId) & (F.col("movieId") == r.movieId)
                      & (F.col("timestamp") == r.timestamp) & (F.col("rating") == r.rating))
    # drop every copy of the first row, add one more copy of the second
    n_first = fs.folds.filter(same(first)).count()
    tampered = fs.folds.filter(~same(first)).unionByName(fs.folds.filter(same(second)).limit(1))
    bad = FoldSet(fs.workspace, tampered, fs.outer, fs.inner)
    valid = valid_ratings(read_table(spark, small, "ratings"))
    checks = {r.check: r.value for r in split_jobs.fold_checks(bad, valid).collect()}
    assert checks["rows_lost"] == n_first
    assert checks["rows_extra"] == 1


def test_fold_warm_laws_match_brute_force(spark):
    # made-up folds: repeated rows, a NULL movie id, keys cold on purpose
    rows = [
        ("train", 1, 1, "d1"), ("train", 2, 2, "d2"), ("train", None, 3, "d1"),
        ("test", 1, 1, "d1"), ("test", 3, 2, "d3"), ("test", 3, 2, "d3"),
        ("validation", 2, 9, "d2"), ("validation", 3, 1, "d3"), ("validation", None, 1, "d1"),
        ("validation", 4, 4, "d4"),
    ]
    df = spark.createDataFrame(
        [(f, u, m, 4.0, i, d) for i, (f, m, u, d) in enumerate(rows)],
        "fold string, userId long, movieId long, rating double, timestamp long, "
        "timestamp_date string",
    )
    checks = {r.check: r.value for r in split_jobs.fold_checks(
        FoldSet(None, df, None, None), df.drop("fold", "timestamp_date")).collect()}

    def keys(folds, i):
        return {r[i] for r in rows if r[0] in folds}

    want = {}
    for i, name in ((1, "movie"), (2, "user"), (3, "day")):
        edx, train = keys(("train", "test"), i), keys(("train",), i)
        want[f"validation_cold_{name}"] = sum(
            1 for r in rows if r[0] == "validation" and r[i] not in edx)
        want[f"test_cold_{name}"] = sum(1 for r in rows if r[0] == "test" and r[i] not in train)
    want["rows_lost"] = want["rows_extra"] = 0
    assert checks == want
    assert want["test_cold_movie"] == 2 and want["validation_cold_user"] == 2
