"""The stratified sample and the warm split against brute-force versions."""

import hashlib
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratecraft.operators import sample as sample_module
from ratecraft.operators.sample import hash_start, stratified_sample
from ratecraft.operators.split import rating_row_key, warm_split
from ratecraft.plans.workspace import Workspace

SCHEMA = "userId long, movieId long, rating double, timestamp long, timestamp_date string"


def _key(u, m, r, t):
    return f"{u}:{m}:{r:.1f}:{t}"


def brute_force_flags(rows, fraction=0.1, seed=123, salt="outer"):
    """Multiset of (row, flag) by ranking every row of every band."""
    ratings = np.array([r[2] for r in rows])
    q = sorted(set(float(x) for x in np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1.0])))
    inner = q[1:-1]

    def band(x):
        return 1 + sum(1 for b in inner if x > b)

    bands = {}
    for r in rows:
        bands.setdefault(band(r[2]), []).append(r)
    out = Counter()
    for members in bands.values():
        need = math.ceil(Decimal(len(members)) * Decimal(repr(fraction)))
        ranked = sorted(
            members,
            key=lambda r: (hashlib.md5(f"{seed}:{salt}:{_key(*r[:4])}".encode()).hexdigest(),
                           _key(*r[:4])),
        )
        for i, r in enumerate(ranked):
            out[(r, i < need)] += 1
    return out


def spark_flags(spark, rows, fraction=0.1, salt="outer", partitions=3):
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    flagged = stratified_sample(df, "rating", rating_row_key(), fraction, 123, salt, "f")
    return Counter((tuple(r[:5]), r.f) for r in flagged.collect())


row = st.tuples(
    st.integers(1, 6), st.integers(1, 5), st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.0, 4.5, 5.0]),
    st.integers(1_000_000_000, 1_000_000_005),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60))
def test_sample_matches_brute_force(spark, raw):
    rows = [(u, m, r, t, "20010909") for u, m, r, t in raw]
    rows += rows[: len(rows) // 3]  # repeated rows
    assert spark_flags(spark, rows) == brute_force_flags(rows)


def test_sample_is_independent_of_partitioning(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 50), rnd.randint(1, 30), rnd.choice([1.0, 3.5, 4.0, 5.0]),
             1_000_000_000 + rnd.randint(0, 9), "20010909") for _ in range(400)]
    assert spark_flags(spark, rows, partitions=1) == spark_flags(spark, rows, partitions=7)


def test_constant_target_is_one_band(spark):
    rows = [(i, 1, 4.0, 1_000_000_000, "20010909") for i in range(25)]
    flags = spark_flags(spark, rows)
    assert sum(c for (r, f), c in flags.items() if f) == 3


def test_hot_group_of_copies_is_split_across_chunks(spark, monkeypatch):
    # one identical row holds most of the data; small chunks force the
    # chunked regeneration of the boundary group
    monkeypatch.setattr(sample_module, "COPY_CHUNK", 7)
    rows = [(1, 1, 4.0, 1_000_000_000, "20010909")] * 95 + [
        (2, i, 3.0, 1_000_000_001, "20010909") for i in range(5)
    ]
    assert spark_flags(spark, rows) == brute_force_flags(rows)


def test_kept_hash_starts_give_the_same_sample(spark):
    """Rows are flagged by the kept column, and only those next to the quota's end are hashed again."""
    rows = [(u, m, 0.5 + (u * m) % 10 / 2, 1_000_000_000 + u, "20010909") for u in range(30) for m in range(9)]
    rows += [(1, 1, 4.0, 1_000_000_000, "20010909")] * 60
    df = spark.createDataFrame(rows, SCHEMA).withColumn("start", hash_start(rating_row_key(), 123, "outer"))
    flagged = stratified_sample(df, "rating", rating_row_key(), flag="f", start="start")
    assert flagged.columns == [*df.columns[:5], "f"]
    assert Counter((tuple(r[:5]), r.f) for r in flagged.collect()) == brute_force_flags(rows)
    # starts in reverse order flag other rows: the column is what counts
    turned = df.withColumn("start", -1 - F.col("start"))
    other = stratified_sample(turned.where("userId <> 1"), "rating", rating_row_key(), flag="f", start="start")
    kept = {tuple(r[:5]) for r in other.where("f").collect()}
    assert kept and not kept & {tuple(r[:5]) for r in flagged.where("f AND userId <> 1").collect()}


def test_null_target_is_rejected(spark):
    df = spark.createDataFrame([(1, 1, None, 1, "x")], SCHEMA)
    with pytest.raises(ValueError):
        stratified_sample(df, "rating", rating_row_key())


def test_warm_split_keeps_every_row_and_warms_holdout(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 40), rnd.randint(1, 25), rnd.choice([1.0, 2.0, 3.5, 4.0, 5.0]),
             1_000_000_000 + rnd.randint(0, 5) * 86400, None) for _ in range(600)]
    rows = [(u, m, r, t, str(t // 86400)) for u, m, r, t, _ in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    out = warm_split(df, rating_row_key()).cache()
    assert Counter(tuple(r[:5]) for r in out.collect()) == Counter(rows)
    edx = out.filter(F.col("fold") == "edx")
    val = out.filter(F.col("fold") == "validation")
    for key in ("movieId", "userId", "timestamp_date"):
        assert val.join(edx.select(key).distinct(), key, "left_anti").count() == 0
    cold = out.filter((F.col("side") == "holdout") & (F.col("fold") == "edx"))
    assert cold.filter(~(F.col("cold_movie") | F.col("cold_user") | F.col("cold_day"))).count() == 0


def test_every_member_once_gives_empty_holdout(spark):
    rows = [(i, i % 3, 4.0, 1_000_000_000, "20010909") for i in range(30)]
    out = warm_split(spark.createDataFrame(rows, SCHEMA), rating_row_key())
    assert out.filter(F.col("fold") == "validation").count() == 0
    assert out.count() == 30


def test_warm_split_writes_the_rest_only_once(spark):
    rows = [(u, m, 0.5 + (u + m) % 10 / 2, 1_000_000_000 + 86400 * (m % 3), str(m % 3)) for u in range(20) for m in range(20)]
    facts = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long, timestamp_date string")
    written = {}

    def keep(name, build):
        df = build().cache()
        written[name] = df.count()
        return df

    out = warm_split(facts, rating_row_key(), materialise=keep)
    assert out.count() == written["flags"] == 400
    assert 0 < written["candidates"] == out.where("side = 'holdout'").count() < 60


def test_partitioned_stage_keeps_its_rows_and_the_setting(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(0, 3000, 1, 2).selectExpr("id", "cast(id % 3 as string) AS fold")
    kept = Workspace(spark, str(tmp_path)).stage("folds", lambda: rows, partition_by=["fold"])
    assert {r.fold: r["count"] for r in kept.groupBy("fold").count().collect()} == {0: 1000, 1: 1000, 2: 1000}
    assert spark.conf.get(setting) == before
