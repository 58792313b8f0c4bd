"""The additive model on a small catalogue with fixed folds, worked out by hand.

The rows are made up for the test.  Movie 5 is rated but not catalogued (its
genre is NULL), movie 6 is catalogued but never rated, and two movies carry
the same genres in two orders.  Both clamps are triggered.
"""

import math

import pytest
from pyspark.sql import functions as F

from ratecraft.operators import effects
from ratecraft.operators.effects import ENTITY_TERMS, fit_entity_terms, fit_time_terms, global_mean
from ratecraft.operators.enrich import enrich_ratings
from ratecraft.operators.evaluate import FINAL_SPEC, MODEL_SPECS, rank_results, score_models

MOVIES = [
    (1, "Alpha (1995)", "Comedy|Drama"),
    (2, "Beta: The Return (1999)", "Comedy|Drama"),
    (3, '"Gamma" Ray, The (2001)', "Action"),
    (4, "Délta (2003)", "Drama|Comedy"),
    (6, "Unrated (2005)", "Horror"),
]
TRAIN = [
    (1, 1, 5.0, 1451606399), (1, 3, 2.0, 1451606400), (1, 4, 5.0, 1459995330),
    (2, 1, 4.0, 1460081730), (2, 2, 5.0, 1451606399), (2, 3, 0.5, 1451606400),
    (2, 5, 3.0, 1459995330), (3, 1, 1.0, 1460081730), (3, 2, 4.0, 1451606399),
    (3, 4, 0.5, 1459995330),
]
TEST = [(1, 2, 5.0, 1460081730), (3, 3, 0.5, 1451606400), (1, 5, 4.0, 1459995330)]
VALIDATION = [(2, 4, 3.0, 1451606399), (3, 5, 1.5, 1460081730)]

EXPECTED = {
    "Model.1": (1.936492, 1.936492, 3.0, 3.0),
    "Model.2": (0.878410, 0.431525, -0.444444, 6.055556),
    "Model.3": (1.323864, 0.388910, -1.274306, 6.380556),
    "Model.4_1": (1.325047, 0.360147, -1.352708, 6.302153),
    "Model.4_2": (0.901286, 0.292906, -0.682870, 6.015079),
    "Model.4_3": (0.811132, 0.348621, -0.682870, 5.678241),
    "*final RMSE": (0.717399, 0.717399, 0.499074, 3.165741),
}


def _folds(spark):
    schema = "userId long, movieId long, rating double, timestamp long"
    movies = spark.createDataFrame(MOVIES, "movieId long, title string, genres string")

    def fold(rows):
        return enrich_ratings(spark.createDataFrame(rows, schema), movies)

    return fold(TRAIN), fold(TEST), fold(VALIDATION)


@pytest.fixture(scope="module")
def fitted(spark):
    train, test, validation = _folds(spark)
    mu = global_mean(train).first().mu
    model = fit_entity_terms(train, mu, ENTITY_TERMS)
    model = fit_time_terms(train.unionByName(test), model)
    return mu, model, test, validation


def _effects(model, name):
    t = model.tables[name]
    key, col = t.columns
    return {r[key]: r[col] for r in t.collect()}


def test_intercept_and_entity_effects(fitted):
    mu, model, _, _ = fitted
    assert mu == pytest.approx(3.0)
    m = _effects(model, "movie")
    assert m == pytest.approx({1: 1 / 3, 2: 1.5, 3: -1.75, 4: -0.25, 5: 0.0}, abs=1e-6)
    u = _effects(model, "user")
    assert u == pytest.approx({1: 1.555556, 2: 0.104167, 3: -1.694444}, abs=1e-6)
    g = _effects(model, "genre")
    assert g == pytest.approx(
        {"Action": -0.829861, "Comedy|Drama": 0.325, "Drama|Comedy": 0.069444, None: -0.104167},
        abs=1e-6,
    )


def test_time_effects_roll_up_exactly(fitted):
    _, model, _, _ = fitted
    assert _effects(model, "year") == pytest.approx({"2015": 0.24213, "2016": -0.078403}, abs=1e-6)
    assert _effects(model, "month") == pytest.approx(
        {"201512": 0.24213, "201601": 0.591435, "201604": -0.365476}, abs=1e-6
    )
    assert _effects(model, "date") == pytest.approx(
        {"20151231": 0.24213, "20160101": 0.591435, "20160407": -0.112847,
         "20160408": -0.702315},
        abs=1e-6,
    )


def test_scores_of_every_model(fitted):
    _, model, test, validation = fitted
    rows = score_models(test, model, MODEL_SPECS).unionByName(
        score_models(validation, model, [FINAL_SPEC])
    ).collect()
    got = {r.Model: (r.rmse_raw, r.rmse_clamped, r.pred_min, r.pred_max) for r in rows}
    assert set(got) == set(EXPECTED)
    for name, want in EXPECTED.items():
        assert got[name] == pytest.approx(want, abs=1e-6), name


def test_best_model_is_computed_not_fixed(fitted):
    _, model, test, validation = fitted
    ranked = rank_results(
        score_models(test, model, MODEL_SPECS), score_models(validation, model, [FINAL_SPEC])
    ).collect()
    best = [r.Model for r in ranked if r.best]
    assert best == ["Model.4_2"]


def test_mean_residual_is_zero_per_fitted_key(fitted):
    _, model, test, _ = fitted
    train_like = model.attach(test.limit(0), ["movie"])
    assert train_like.count() == 0
    # on its own training rows each movie's residual after mu averages to zero
    mu = 3.0
    spark = test.sparkSession
    train, _, _ = _folds(spark)
    r = model.attach(train, ["movie"]).groupBy("movieId").agg(
        F.avg(F.col("rating") - mu - F.col("m_effect")).alias("r")
    )
    assert all(math.isclose(x.r, 0.0, abs_tol=1e-12) for x in r.collect())


def test_unseen_member_gives_null_prediction_and_null_rmse(fitted, spark):
    _, model, _, _ = fitted
    movies = spark.createDataFrame(MOVIES, "movieId long, title string, genres string")
    unseen = enrich_ratings(
        spark.createDataFrame([(99, 1, 4.0, 1451606399)],
                              "userId long, movieId long, rating double, timestamp long"),
        movies,
    )
    pred = model.predict(unseen, ["movie", "user"]).first().pred
    assert pred is None
    row = score_models(unseen, model, [MODEL_SPECS[1]]).first()
    assert row.rmse_raw is None and row.rmse_clamped is None


def test_long_effect_tables_are_looked_up_without_sorting_ratings(spark, monkeypatch):
    monkeypatch.setattr(effects, "BROADCAST_KEYS", 2)
    train = spark.createDataFrame(TRAIN, "userId long, movieId long, rating double, timestamp long")
    members = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, -1.0)], "userId long, u_effect double")
    movies = spark.createDataFrame([(1, 1.0), (2, 2.0)], "movieId long, m_effect double")
    pairs = [(effects.TERMS[n], effects.for_lookup(t)) for n, t in (("movie", movies), ("user", members))]
    found = effects.attach_effects(train, pairs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {(r.userId, r.u_effect) for r in found.collect()} == {(1, 0.5), (2, 0.25), (3, -1.0)}


def test_fits_shuffle_only_the_fitted_key_and_one_number(spark, monkeypatch):
    monkeypatch.setattr(effects, "BROADCAST_KEYS", 2)
    train, test, _ = _folds(spark)
    members = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, -1.0)], "userId long, u_effect double")
    movies = spark.createDataFrame([(1, 1.0), (2, 2.0)], "movieId long, m_effect double")
    earlier = [(effects.TERMS["movie"], effects.for_lookup(movies)), (effects.TERMS["user"], effects.for_lookup(members))]
    daily = effects.daily_residuals(train.unionByName(test), 3.0, earlier)
    plan = daily._jdf.queryExecution().executedPlan()
    text = plan.toString()
    shuffled = text[text.index("ShuffledHashJoin"):].split("Exchange hashpartitioning")[1]
    row = shuffled[shuffled.index("Project ["):].split("\n")[0]
    assert "_left" in row and "movieId" not in row.split(" AS ")[0] and "timestamp_year" not in row
    # 2015-12-31: (5 - 3 - 1 - 0.5), (5 - 3 - 2 - 0.25) and (4 - 3 - 2 + 1)
    found = {r.timestamp_date: r for r in daily.collect()}["20151231"]
    assert (found["_s"], found["_c"], found["_n"]) == (pytest.approx(0.25), 3, 3)
    assert (found.timestamp_month, found.timestamp_year) == ("201512", "2015")


def test_effects_at_hand_are_not_looked_up_again(fitted):
    _, model, _, validation = fitted
    known = model.attach(validation, FINAL_SPEC.terms)
    row = score_models(known, effects.AdditiveModel(model.mu), [FINAL_SPEC]).first()
    assert (row.rmse_raw, row.rmse_clamped, row.pred_min, row.pred_max) == pytest.approx(EXPECTED["*final RMSE"], abs=1e-6)
