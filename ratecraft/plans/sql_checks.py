"""DuckDB statements of what the fold-based jobs return.

Each constant is one SELECT over the tables ``ratings`` and ``movies``
registered as views.  They state the results the plain way (one window
ranking per band, EXISTS tests for the warm keys) so the distributed plans in
this package can be compared with an independent formulation.
"""

from __future__ import annotations

VALID_CTE = """
valid AS (
  SELECT userId, movieId, CAST(rating AS DOUBLE) AS rating, timestamp
  FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
    AND timestamp > 0 AND timestamp < 100000000000
    AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)
),
facts AS (
  SELECT userId, movieId, rating, timestamp,
         strftime(make_timestamp(timestamp * 1000000), '%Y%m%d') AS timestamp_date,
         concat_ws(':', userId, movieId, printf('%.1f', rating), timestamp) AS row_key
  FROM valid
)"""


def _split_cte(prefix: str, source: str, salt: str) -> str:
    """CTEs ``<prefix>_flag`` (with is_holdout) and ``<prefix>_checked`` (cold flags)."""
    return f"""
{prefix}_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS br
  FROM {source}
),
{prefix}_banded AS (
  SELECT s.*, 1 + len(list_filter(b.br[2:len(b.br) - 1], lambda x: s.rating > x)) AS band,
         md5('123:{salt}:' || s.row_key) AS h
  FROM {source} s, {prefix}_breaks b
),
{prefix}_flag AS (
  SELECT *, row_number() OVER (PARTITION BY band ORDER BY h, row_key)
            <= ceil(count(*) OVER (PARTITION BY band) * 0.1) AS is_holdout
  FROM {prefix}_banded
),
{prefix}_rest AS (SELECT * FROM {prefix}_flag WHERE NOT is_holdout),
{prefix}_checked AS (
  SELECT c.*,
    NOT EXISTS (SELECT 1 FROM {prefix}_rest r WHERE r.movieId = c.movieId) AS cold_movie,
    NOT EXISTS (SELECT 1 FROM {prefix}_rest r WHERE r.userId = c.userId) AS cold_user,
    NOT EXISTS (SELECT 1 FROM {prefix}_rest r WHERE r.timestamp_date = c.timestamp_date) AS cold_day
  FROM {prefix}_flag c WHERE c.is_holdout
)"""


FOLDS_CTE = (
    "WITH "
    + VALID_CTE.strip()
    + ","
    + _split_cte("o", "facts", "outer")
    + """,
edx AS (
  SELECT userId, movieId, rating, timestamp, timestamp_date, row_key FROM o_rest
  UNION ALL
  SELECT userId, movieId, rating, timestamp, timestamp_date, row_key FROM o_checked
  WHERE cold_movie OR cold_user OR cold_day
),"""
    + _split_cte("i", "edx", "inner")
    + """,
fold_rows AS (
  SELECT userId, movieId, rating, timestamp, row_key, 'train' AS fold FROM i_rest
  UNION ALL
  SELECT userId, movieId, rating, timestamp, row_key,
         CASE WHEN cold_movie OR cold_user OR cold_day THEN 'train' ELSE 'test' END
  FROM i_checked
  UNION ALL
  SELECT userId, movieId, rating, timestamp, row_key, 'validation' FROM o_checked
  WHERE NOT (cold_movie OR cold_user OR cold_day)
),
folds AS (
  SELECT f.userId, f.movieId, f.rating, f.timestamp, m.title, m.genres,
         strftime(make_timestamp(f.timestamp * 1000000), '%Y') AS timestamp_year,
         strftime(make_timestamp(f.timestamp * 1000000), '%Y%m') AS timestamp_month,
         strftime(make_timestamp(f.timestamp * 1000000), '%Y%m%d') AS timestamp_date,
         f.fold, f.row_key
  FROM fold_rows f LEFT JOIN movies m ON f.movieId = m.movieId
)
"""
)

ENRICHED = (
    "userId, movieId, rating, timestamp, title, genres, "
    "timestamp_year, timestamp_month, timestamp_date"
)

PREPARE_FOLDS_SQL = FOLDS_CTE + f"SELECT {ENRICHED}, fold FROM folds"

FOLD_ROWS = f"SELECT {ENRICHED} FROM folds"

# -- split stages --------------------------------------------------------------
STRATIFIED_SAMPLE_SQL = FOLDS_CTE + f"""
SELECT f.userId, f.movieId, f.rating, f.timestamp, m.title, m.genres,
       strftime(make_timestamp(f.timestamp * 1000000), '%Y') AS timestamp_year,
       strftime(make_timestamp(f.timestamp * 1000000), '%Y%m') AS timestamp_month,
       f.timestamp_date, f.is_holdout
FROM o_flag f LEFT JOIN movies m ON f.movieId = m.movieId
"""

_ENRICH_O = """
SELECT x.userId, x.movieId, x.rating, x.timestamp, m.title, m.genres,
       strftime(make_timestamp(x.timestamp * 1000000), '%Y') AS timestamp_year,
       strftime(make_timestamp(x.timestamp * 1000000), '%Y%m') AS timestamp_month,
       x.timestamp_date"""

PARTITION_ROWS_SQL = FOLDS_CTE + _ENRICH_O + """,
       CASE WHEN x.is_holdout THEN 'holdout' ELSE 'rest' END AS side
FROM o_flag x LEFT JOIN movies m ON x.movieId = m.movieId
"""

WARM_HOLDOUT_SQL = FOLDS_CTE + _ENRICH_O + """
FROM o_checked x LEFT JOIN movies m ON x.movieId = m.movieId
WHERE NOT (x.cold_movie OR x.cold_user OR x.cold_day)
"""

COLD_ROWS_SQL = FOLDS_CTE + _ENRICH_O + """, x.cold_movie, x.cold_user, x.cold_day
FROM o_checked x LEFT JOIN movies m ON x.movieId = m.movieId
WHERE x.cold_movie OR x.cold_user OR x.cold_day
"""

RETURN_COLD_ROWS_SQL = FOLDS_CTE + _ENRICH_O + """, 'rest' AS origin
FROM o_rest x LEFT JOIN movies m ON x.movieId = m.movieId
UNION ALL""" + _ENRICH_O + """, 'returned'
FROM o_checked x LEFT JOIN movies m ON x.movieId = m.movieId
WHERE x.cold_movie OR x.cold_user OR x.cold_day
"""

WARM_SPLIT_SQL = FOLDS_CTE + _ENRICH_O + """,
       CASE WHEN x.is_holdout AND NOT (x.cold_movie OR x.cold_user OR x.cold_day)
            THEN 'validation' ELSE 'edx' END AS fold
FROM (SELECT r.*, NULL::BOOLEAN AS cold_movie, NULL::BOOLEAN AS cold_user,
             NULL::BOOLEAN AS cold_day FROM o_rest r
      UNION ALL BY NAME SELECT * FROM o_checked) x
LEFT JOIN movies m ON x.movieId = m.movieId
"""

THREE_WAY_SPLIT_SQL = FOLDS_CTE + f"SELECT {ENRICHED}, fold FROM folds WHERE fold <> 'validation'"


def _accounting(prefix: str, name: str, holdout: str) -> str:
    cold = "(c.cold_movie OR c.cold_user OR c.cold_day)"
    return f"""
SELECT '{name}' AS split, measure, value FROM (
  SELECT
    (SELECT count(*) FROM {prefix}_checked) AS candidates,
    (SELECT count(*) FROM {prefix}_checked c WHERE {cold}) AS returned,
    (SELECT count(*) FROM {prefix}_checked c WHERE {cold} AND c.cold_movie) AS cold_movie,
    (SELECT count(*) FROM {prefix}_checked c WHERE {cold} AND c.cold_user) AS cold_user,
    (SELECT count(*) FROM {prefix}_checked c WHERE {cold} AND c.cold_day) AS cold_day,
    (SELECT count(*) FROM {prefix}_checked c WHERE NOT {cold}) AS kept,
    (SELECT count(*) FROM {prefix}_rest) + (SELECT count(*) FROM {prefix}_checked c WHERE {cold})
      AS training
) UNPIVOT (value FOR measure IN (candidates, returned, cold_movie, cold_user, cold_day, kept,
                                 training))"""


FOLD_MANIFEST_SQL = FOLDS_CTE + """
SELECT fold, count(*) AS n_rows,
       count(DISTINCT movieId) + max(CASE WHEN movieId IS NULL THEN 1 ELSE 0 END) AS n_movies,
       count(DISTINCT userId) + max(CASE WHEN userId IS NULL THEN 1 ELSE 0 END) AS n_users,
       count(DISTINCT timestamp_date)
         + max(CASE WHEN timestamp_date IS NULL THEN 1 ELSE 0 END) AS n_days
FROM folds GROUP BY fold
"""

SPLIT_SUMMARY_SQL = (
    FOLDS_CTE + _accounting("o", "outer", "validation") + "\nUNION ALL"
    + _accounting("i", "inner", "test")
)

# -- effects and models ----------------------------------------------------------
MODEL_CTE = FOLDS_CTE + """,
train AS (SELECT * FROM folds WHERE fold = 'train'),
test AS (SELECT * FROM folds WHERE fold = 'test'),
validation AS (SELECT * FROM folds WHERE fold = 'validation'),
edx_rows AS (SELECT * FROM folds WHERE fold IN ('train', 'test')),
mu_t AS (SELECT CASE WHEN count(rating) = count(*) THEN avg(rating) END AS mu,
                count(*) AS n FROM train),
m_eff AS (
  SELECT t.movieId, CASE WHEN count(t.rating - mu) = count(*) THEN avg(t.rating - mu) END
         AS m_effect
  FROM train t, mu_t GROUP BY t.movieId
),
u_eff AS (
  SELECT t.userId, CASE WHEN count(r) = count(*) THEN avg(r) END AS u_effect FROM (
    SELECT t.userId, t.rating - mu - m.m_effect AS r
    FROM train t CROSS JOIN mu_t LEFT JOIN m_eff m ON t.movieId IS NOT DISTINCT FROM m.movieId
  ) t GROUP BY t.userId
),
g_eff AS (
  SELECT genres, CASE WHEN count(r) = count(*) THEN avg(r) END AS g_effect FROM (
    SELECT t.genres, t.rating - mu - m.m_effect - u.u_effect AS r
    FROM train t CROSS JOIN mu_t
    LEFT JOIN m_eff m ON t.movieId IS NOT DISTINCT FROM m.movieId
    LEFT JOIN u_eff u ON t.userId IS NOT DISTINCT FROM u.userId
  ) GROUP BY genres
),
time_resid AS (
  SELECT e.timestamp_year, e.timestamp_month, e.timestamp_date,
         e.rating - mu - m.m_effect - u.u_effect - g.g_effect AS r
  FROM edx_rows e CROSS JOIN mu_t
  LEFT JOIN m_eff m ON e.movieId IS NOT DISTINCT FROM m.movieId
  LEFT JOIN u_eff u ON e.userId IS NOT DISTINCT FROM u.userId
  LEFT JOIN g_eff g ON e.genres IS NOT DISTINCT FROM g.genres
),
y_eff AS (SELECT timestamp_year, CASE WHEN count(r) = count(*) THEN avg(r) END AS y_effect
          FROM time_resid GROUP BY timestamp_year),
mo_eff AS (SELECT timestamp_month, CASE WHEN count(r) = count(*) THEN avg(r) END AS month_effect
           FROM time_resid GROUP BY timestamp_month),
d_eff AS (SELECT timestamp_date, CASE WHEN count(r) = count(*) THEN avg(r) END AS d_effect
          FROM time_resid GROUP BY timestamp_date)"""


def _attach(source: str) -> str:
    return f"""
  SELECT s.*, m.m_effect, u.u_effect, g.g_effect, y.y_effect, mo.month_effect, d.d_effect,
         mu_t.mu
  FROM {source} s CROSS JOIN mu_t
  LEFT JOIN m_eff m ON s.movieId IS NOT DISTINCT FROM m.movieId
  LEFT JOIN u_eff u ON s.userId IS NOT DISTINCT FROM u.userId
  LEFT JOIN g_eff g ON s.genres IS NOT DISTINCT FROM g.genres
  LEFT JOIN y_eff y ON s.timestamp_year IS NOT DISTINCT FROM y.timestamp_year
  LEFT JOIN mo_eff mo ON s.timestamp_month IS NOT DISTINCT FROM mo.timestamp_month
  LEFT JOIN d_eff d ON s.timestamp_date IS NOT DISTINCT FROM d.timestamp_date"""


SCORED_CTE = MODEL_CTE + f""",
test_scored AS ({_attach("test")}),
validation_scored AS ({_attach("validation")})"""

# Prediction of each model from the attached effect columns.
PREDICTIONS = {
    "Model.1": "mu",
    "Model.2": "mu + m_effect + u_effect",
    "Model.3": "mu + m_effect + u_effect + g_effect",
    "Model.4_1": "mu + m_effect + u_effect + g_effect + y_effect",
    "Model.4_2": "mu + m_effect + u_effect + g_effect + month_effect",
    "Model.4_3": "mu + m_effect + u_effect + g_effect + d_effect",
}
METHODS = {
    "Model.1": "Average rating model",
    "Model.2": "Movie & User Effect Model",
    "Model.3": "Movie & User & Genre Effect Model",
    "Model.4_1": "year Effect Model",
    "Model.4_2": "month Effect Model",
    "Model.4_3": "date Effect Model",
}


def _clamp(p: str) -> str:
    return f"(CASE WHEN ({p}) > 5 THEN 5.0 WHEN ({p}) < 0 THEN 0.0 ELSE ({p}) END)"


def _rmse(p: str) -> str:
    return (
        f"CASE WHEN count(rating - ({p})) = count(*) AND count(*) > 0 "
        f"THEN sqrt(avg((rating - ({p})) * (rating - ({p})))) END"
    )


def _score_row(model: str, method: str, p: str, source: str, clamped: bool = True) -> str:
    c = _clamp(p) if clamped else p
    return f"""
SELECT '{model}' AS Model, '{method}' AS Method, {_rmse(p)} AS rmse_raw,
       {_rmse(c)} AS rmse_clamped, min({p}) AS pred_min, max({p}) AS pred_max,
       min({c}) AS clamped_min, max({c}) AS clamped_max
FROM {source}"""


SCORES_CTE = SCORED_CTE + ",\nscores AS (" + "\nUNION ALL".join(
    _score_row(m, METHODS[m], p, "test_scored", clamped=(m != "Model.1"))
    for m, p in PREDICTIONS.items()
) + "),\nfinal AS (" + _score_row(
    "*final RMSE", "Model.4_3 date Effect Model", PREDICTIONS["Model.4_3"], "validation_scored"
) + ")\n"

SCORE_COLUMNS = "Model, Method, rmse_raw, rmse_clamped, pred_min, pred_max"

GLOBAL_MEAN_SQL = MODEL_CTE + "\nSELECT mu, n FROM mu_t"
MOVIE_EFFECTS_SQL = MODEL_CTE + "\nSELECT movieId, m_effect FROM m_eff"
USER_EFFECTS_SQL = MODEL_CTE + "\nSELECT userId, u_effect FROM u_eff"
GENRE_EFFECTS_SQL = MODEL_CTE + "\nSELECT genres, g_effect FROM g_eff"
YEAR_EFFECTS_SQL = MODEL_CTE + "\nSELECT timestamp_year, y_effect FROM y_eff"
MONTH_EFFECTS_SQL = MODEL_CTE + "\nSELECT timestamp_month, month_effect FROM mo_eff"
DATE_EFFECTS_SQL = MODEL_CTE + "\nSELECT timestamp_date, d_effect FROM d_eff"

RESIDUAL_EFFECT_SQL = MODEL_CTE + """
SELECT genres AS key_value, CASE WHEN count(r) = count(*) THEN avg(r) END AS effect,
       count(*) AS n
FROM (
  SELECT t.genres, t.rating - mu - m.m_effect - u.u_effect AS r
  FROM train t CROSS JOIN mu_t
  LEFT JOIN m_eff m ON t.movieId IS NOT DISTINCT FROM m.movieId
  LEFT JOIN u_eff u ON t.userId IS NOT DISTINCT FROM u.userId
) GROUP BY genres
"""

FIT_EFFECT_TABLES_SQL = MODEL_CTE + """
SELECT 'movie' AS term, CAST(movieId AS VARCHAR) AS key_value, m_effect AS effect FROM m_eff
UNION ALL SELECT 'user', CAST(userId AS VARCHAR), u_effect FROM u_eff
UNION ALL SELECT 'genre', genres, g_effect FROM g_eff
UNION ALL SELECT 'year', timestamp_year, y_effect FROM y_eff
UNION ALL SELECT 'month', timestamp_month, month_effect FROM mo_eff
UNION ALL SELECT 'date', timestamp_date, d_effect FROM d_eff
"""

ATTACH_EFFECTS_SQL = SCORED_CTE + """
SELECT userId, movieId, rating, timestamp, genres, timestamp_date, m_effect, u_effect, g_effect,
       y_effect, month_effect, d_effect
FROM test_scored
"""

PREDICT_ADDITIVE_SQL = SCORED_CTE + f"""
SELECT userId, movieId, rating, timestamp, genres, timestamp_year, timestamp_month,
       timestamp_date, m_effect, u_effect, g_effect, NULL::DOUBLE AS y_effect,
       NULL::DOUBLE AS month_effect, d_effect, {PREDICTIONS["Model.4_3"]} AS pred
FROM test_scored
"""

RMSE_SQL = MODEL_CTE + """
SELECT CASE WHEN count(rating - mu) = count(*) AND count(*) > 0
            THEN sqrt(avg((rating - mu) * (rating - mu))) END AS rmse,
       count(*) AS n
FROM test CROSS JOIN mu_t
"""


def _model_sql(model: str) -> str:
    return SCORES_CTE + f"SELECT {SCORE_COLUMNS} FROM scores WHERE Model = '{model}'"


MODEL_MEAN_SQL = _model_sql("Model.1")
MODEL_MOVIE_USER_SQL = _model_sql("Model.2")
MODEL_GENRE_SQL = _model_sql("Model.3")
MODEL_YEAR_SQL = _model_sql("Model.4_1")
MODEL_MONTH_SQL = _model_sql("Model.4_2")
MODEL_DATE_SQL = _model_sql("Model.4_3")
FINAL_VALIDATION_SQL = SCORES_CTE + f"SELECT {SCORE_COLUMNS} FROM final"

LEADERBOARD_SQL = SCORES_CTE + """
SELECT Model, Method, rmse_clamped AS RMSE FROM scores
UNION ALL SELECT Model, Method, rmse_clamped FROM final
"""

SELECT_BEST_MODEL_SQL = SCORES_CTE + """
SELECT Model, Method, rmse_clamped AS RMSE FROM scores
ORDER BY rmse_clamped ASC NULLS LAST, Model LIMIT 1
"""

RANK_MODELS_SQL = SCORES_CTE + """
SELECT Model, Method, rmse_clamped AS RMSE,
       row_number() OVER (ORDER BY rmse_clamped ASC NULLS LAST, Model) = 1 AS best
FROM scores
UNION ALL SELECT Model, Method, rmse_clamped, FALSE FROM final
"""

PREDICTION_RANGE_SQL = SCORES_CTE + """
SELECT Model, pred_min AS raw_min, pred_max AS raw_max, clamped_min, clamped_max FROM scores
UNION ALL SELECT Model, pred_min, pred_max, clamped_min, clamped_max FROM final
"""

CLAMP_PREDICTIONS_SQL = SCORED_CTE + f"""
SELECT userId, movieId, rating, timestamp, {PREDICTIONS["Model.3"]} AS pred_raw,
       {_clamp(PREDICTIONS["Model.3"])} AS pred
FROM test_scored
"""

SCORE_VALIDATION_SQL = SCORED_CTE + f"""
SELECT {ENRICHED}, m_effect, u_effect, g_effect, d_effect,
       {_clamp(PREDICTIONS["Model.4_3"])} AS pred
FROM validation_scored
"""

PREVIEW_PREDICTIONS_SQL = SCORED_CTE + f"""
SELECT row_number() OVER (ORDER BY row_key) AS position, userId, movieId, rating, timestamp,
       m_effect, u_effect, g_effect, d_effect, {PREDICTIONS["Model.4_3"]} AS pred
FROM validation_scored ORDER BY row_key LIMIT 6
"""

LEAK_FREE_TIME_MODELS_SQL = MODEL_CTE + """,
train_resid AS (
  SELECT t.*, t.rating - mu - m.m_effect - u.u_effect - g.g_effect AS r
  FROM train t CROSS JOIN mu_t
  LEFT JOIN m_eff m ON t.movieId IS NOT DISTINCT FROM m.movieId
  LEFT JOIN u_eff u ON t.userId IS NOT DISTINCT FROM u.userId
  LEFT JOIN g_eff g ON t.genres IS NOT DISTINCT FROM g.genres
),
ty AS (SELECT timestamp_year, CASE WHEN count(r) = count(*) THEN avg(r) END AS y_effect
       FROM train_resid GROUP BY timestamp_year),
tm AS (SELECT timestamp_month, CASE WHEN count(r) = count(*) THEN avg(r) END AS month_effect
       FROM train_resid GROUP BY timestamp_month),
td AS (SELECT timestamp_date, CASE WHEN count(r) = count(*) THEN avg(r) END AS d_effect
       FROM train_resid GROUP BY timestamp_date),
s AS (
  SELECT x.rating, mu, m.m_effect, u.u_effect, g.g_effect, ty.y_effect, tm.month_effect,
         td.d_effect
  FROM test x CROSS JOIN mu_t
  LEFT JOIN m_eff m ON x.movieId IS NOT DISTINCT FROM m.movieId
  LEFT JOIN u_eff u ON x.userId IS NOT DISTINCT FROM u.userId
  LEFT JOIN g_eff g ON x.genres IS NOT DISTINCT FROM g.genres
  LEFT JOIN ty ON x.timestamp_year IS NOT DISTINCT FROM ty.timestamp_year
  LEFT JOIN tm ON x.timestamp_month IS NOT DISTINCT FROM tm.timestamp_month
  LEFT JOIN td ON x.timestamp_date IS NOT DISTINCT FROM td.timestamp_date
)
""" + "\nUNION ALL".join(
    f"""
SELECT '{m}' AS Model, '{METHODS[m]}' AS Method, {_rmse(PREDICTIONS[m])} AS rmse_raw,
       {_rmse(_clamp(PREDICTIONS[m]))} AS rmse_clamped FROM s"""
    for m in ("Model.4_1", "Model.4_2", "Model.4_3")
)

# -- profiles of edx ----------------------------------------------------------
EDX_CTE = FOLDS_CTE + ",\nedx_rows AS (SELECT * FROM folds WHERE fold IN ('train', 'test'))"

TABLE_STRUCTURE_SQL = EDX_CTE + """
SELECT position, column_name, data_type, (SELECT count(*) FROM edx_rows) AS n_rows FROM (
  VALUES (1, 'userId', 'bigint'), (2, 'movieId', 'bigint'), (3, 'rating', 'double'),
         (4, 'timestamp', 'bigint'), (5, 'title', 'string'), (6, 'genres', 'string'),
         (7, 'timestamp_year', 'string'), (8, 'timestamp_month', 'string'),
         (9, 'timestamp_date', 'string')
) t(position, column_name, data_type)
"""

PREVIEW_SQL = EDX_CTE + f"""
SELECT row_number() OVER (ORDER BY row_key) AS position, {ENRICHED}
FROM edx_rows ORDER BY row_key LIMIT 6
"""

DISTINCT_COUNTS_SQL = EDX_CTE + """
SELECT count(DISTINCT movieId) + max(CASE WHEN movieId IS NULL THEN 1 ELSE 0 END) AS n_movies,
       count(DISTINCT userId) + max(CASE WHEN userId IS NULL THEN 1 ELSE 0 END) AS n_users,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres
FROM edx_rows
"""

RATING_COUNTS_SQL = EDX_CTE + "\nSELECT rating, count(*) AS count FROM edx_rows GROUP BY rating"

RATING_COUNTS_SORTED_SQL = EDX_CTE + """
SELECT row_number() OVER (ORDER BY rating DESC NULLS LAST) AS position, rating, count FROM (
  SELECT rating, count(*) AS count FROM edx_rows GROUP BY rating)
"""


def _numeric_summary(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return f"""
SELECT '{c}' AS column_name, 'numeric' AS kind, count(*) AS n,
       count(*) - count({c}) AS nulls, min({v}) AS min,
       quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, avg({v}) AS mean,
       quantile_cont({v}, 0.75) AS q3, max({v}) AS max
FROM edx_rows"""


def _character_summary(c: str) -> str:
    return f"""
SELECT '{c}', 'character', count(*), count(*) - count({c}), NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
FROM edx_rows"""


NUMERIC_COLUMNS = ("userId", "movieId", "rating", "timestamp")
CHARACTER_COLUMNS = ("title", "genres", "timestamp_year", "timestamp_month", "timestamp_date")

SUMMARY_STATS_SQL = EDX_CTE + "\nUNION ALL".join(
    [_numeric_summary(c) for c in NUMERIC_COLUMNS] + [_character_summary(c) for c in CHARACTER_COLUMNS]
)

PROFILE_EDX_SQL = EDX_CTE + """,
stats AS (""" + "\nUNION ALL".join(_numeric_summary(c) for c in NUMERIC_COLUMNS) + """)
SELECT 'rows' AS stat, 'all' AS subject, CAST(count(*) AS DOUBLE) AS value FROM edx_rows
UNION ALL
SELECT 'distinct', 'movieId', count(DISTINCT movieId) + max(CASE WHEN movieId IS NULL THEN 1 ELSE 0 END) FROM edx_rows
UNION ALL
SELECT 'distinct', 'userId', count(DISTINCT userId) + max(CASE WHEN userId IS NULL THEN 1 ELSE 0 END) FROM edx_rows
UNION ALL
SELECT 'distinct', 'genres', count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) FROM edx_rows
UNION ALL
SELECT 'count', printf('%.1f', rating), count(*) FROM edx_rows GROUP BY rating
UNION ALL
SELECT stat, column_name, value FROM stats
UNPIVOT (value FOR stat IN (min, q1, median, mean, q3, max, nulls))
"""

# -- typed-log reports --------------------------------------------------------
RATING_QUARANTINE_SQL = """
SELECT userId, movieId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, timestamp,
  CASE WHEN userId IS NULL THEN 'null_user'
       WHEN movieId IS NULL THEN 'null_movie'
       WHEN timestamp IS NULL THEN 'null_timestamp'
       WHEN timestamp <= 0 OR timestamp >= 100000000000 THEN 'bad_timestamp'
       WHEN rating IS NULL OR isnan(rating) THEN 'null_rating'
       WHEN rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2) THEN 'bad_rating'
  END AS reason
FROM ratings
WHERE NOT (userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
    AND timestamp > 0 AND timestamp < 100000000000
    AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2))
"""

_KEYS = """
  CASE WHEN timestamp BETWEEN 0 AND 253402300799
       THEN strftime(make_timestamp(timestamp * 1000000), '{f}') END"""

TIME_BUCKETS_SQL = f"""
SELECT userId, movieId, rating, timestamp,
  {_KEYS.format(f='%Y')} AS timestamp_year,
  {_KEYS.format(f='%Y%m')} AS timestamp_month,
  {_KEYS.format(f='%Y%m%d')} AS timestamp_date
FROM ratings
"""

ENRICH_RATINGS_SQL = f"""
SELECT r.userId, r.movieId, CASE WHEN isnan(r.rating) THEN NULL ELSE r.rating END AS rating,
  r.timestamp, m.title, m.genres, k.timestamp_year, k.timestamp_month, k.timestamp_date
FROM (SELECT *, row_number() OVER () AS rid FROM ratings) r
LEFT JOIN movies m ON r.movieId = m.movieId
JOIN (SELECT rid, {_KEYS.format(f='%Y')} AS timestamp_year,
             {_KEYS.format(f='%Y%m')} AS timestamp_month,
             {_KEYS.format(f='%Y%m%d')} AS timestamp_date
      FROM (SELECT *, row_number() OVER () AS rid FROM ratings)) k ON r.rid = k.rid
"""

DUPLICATE_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp, count(*) AS copies
FROM ratings GROUP BY userId, movieId, rating, timestamp HAVING count(*) >= 2
"""

ORPHAN_RATINGS_SQL = "WITH " + VALID_CTE.strip() + """
SELECT v.movieId, count(*) AS n_ratings, count(DISTINCT v.userId) AS n_users
FROM valid v WHERE v.movieId NOT IN (SELECT movieId FROM movies)
GROUP BY v.movieId
"""

UNRATED_MOVIES_SQL = "WITH " + VALID_CTE.strip() + """
SELECT movieId, title, genres FROM movies
WHERE movieId NOT IN (SELECT movieId FROM valid)
"""

LATEST_RATINGS_SQL = "WITH " + VALID_CTE.strip() + """
SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating,
       max(timestamp) AS timestamp, count(*) AS n_ratings
FROM valid GROUP BY userId, movieId
"""

STREAM_RATING_COUNTS_SQL = "WITH " + VALID_CTE.strip() + """
SELECT rating, count(*) AS count FROM valid GROUP BY rating
"""

STREAM_DAILY_ACTIVITY_SQL = "WITH " + VALID_CTE.strip() + """
SELECT timestamp_date, count(*) AS n_ratings, count(DISTINCT userId) AS n_users,
       avg(rating) AS mean_rating
FROM facts GROUP BY timestamp_date
"""

STREAM_MOVIE_EFFECTS_SQL = "WITH " + VALID_CTE.strip() + """
SELECT movieId, count(*) AS n, avg(rating) - (SELECT avg(rating) FROM valid) AS m_effect
FROM valid GROUP BY movieId
"""

# -- export lines ---------------------------------------------------------------
_INT = "CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"
_DEC = (
    "CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
    "THEN TRY_CAST({f} AS DOUBLE) END"
)
_TRIM = "regexp_replace({f}, '^\\s+|\\s+$', '', 'g')"

LINE_CTES = f"""
line_split AS (
  SELECT file_name, line_no, value, {_TRIM.format(f='value')} AS v,
         string_split({_TRIM.format(f='value')}, '::') AS parts
  FROM rating_lines
),
line_fields AS (
  SELECT file_name, line_no, value, v, len(parts) AS n_fields,
         CASE WHEN len(parts) = 4 THEN {_TRIM.format(f='parts[1]')} END AS f1,
         CASE WHEN len(parts) = 4 THEN {_TRIM.format(f='parts[2]')} END AS f2,
         CASE WHEN len(parts) = 4 THEN {_TRIM.format(f='parts[3]')} END AS f3,
         CASE WHEN len(parts) = 4 THEN {_TRIM.format(f='parts[4]')} END AS f4
  FROM line_split
),
line_typed AS (
  SELECT file_name, line_no, value, v, n_fields,
         {_INT.format(f='f1')} AS userId, {_INT.format(f='f2')} AS movieId,
         {_DEC.format(f='f3')} AS rating, {_INT.format(f='f4')} AS timestamp
  FROM line_fields
),
line_classified AS (
  SELECT *, CASE
    WHEN v = '' THEN 'blank'
    WHEN n_fields <> 4 THEN 'field_count'
    WHEN userId IS NULL AND movieId IS NULL AND rating IS NULL AND timestamp IS NULL
      THEN 'unparsed'
    WHEN userId IS NULL THEN 'null_user'
    WHEN movieId IS NULL THEN 'null_movie'
    WHEN timestamp IS NULL THEN 'null_timestamp'
    WHEN timestamp <= 0 OR timestamp >= 100000000000 THEN 'bad_timestamp'
    WHEN rating IS NULL OR isnan(rating) THEN 'null_rating'
    WHEN rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2) THEN 'bad_rating'
  END AS reason
  FROM line_typed
),
movie_clean AS (
  SELECT file_name, line_no,
    CASE WHEN ends_with(b, chr(13)) THEN b[1:length(b) - 1] ELSE b END AS v
  FROM (SELECT file_name, line_no,
               CASE WHEN starts_with(value, chr(65279)) THEN value[2:] ELSE value END AS b
        FROM movie_lines)
),
movie_cut AS (
  SELECT file_name, line_no, v, instr(v, '::') AS p1 FROM movie_clean WHERE v <> ''
),
movie_parts AS (
  SELECT file_name, line_no,
    CASE WHEN p1 = 0 THEN v ELSE v[1:p1 - 1] END AS id_text,
    CASE WHEN p1 = 0 THEN '' ELSE v[p1 + 2:] END AS rest
  FROM movie_cut
),
movie_parsed AS (
  SELECT file_name, line_no, id_text,
    CASE WHEN instr(rest, '::') = 0 THEN rest ELSE rest[1:instr(rest, '::') - 1] END AS title,
    CASE WHEN instr(rest, '::') = 0 THEN '' ELSE rest[instr(rest, '::') + 2:] END AS genres
  FROM movie_parts
),
movie_cast AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_full_match({_TRIM.format(f='id_text')}, '[0-9]+')
         THEN TRY_CAST({_TRIM.format(f='id_text')} AS BIGINT) END AS movieId,
    title, genres
  FROM movie_parsed
)"""

PARSE_RATINGS_SQL = "WITH " + LINE_CTES.strip() + """
SELECT file_name, line_no, userId, movieId, rating, timestamp FROM line_classified
WHERE reason IS NULL OR reason NOT IN ('blank', 'field_count', 'unparsed')
"""

LINE_QUARANTINE_SQL = "WITH " + LINE_CTES.strip() + """
SELECT file_name, line_no, value, reason FROM line_classified WHERE reason IS NOT NULL
"""

INGEST_RATING_EXPORTS_SQL = "WITH " + LINE_CTES.strip() + """
SELECT file_name, line_no, userId, movieId, rating, timestamp FROM line_classified
WHERE reason IS NULL
"""

PARSE_MOVIES_SQL = "WITH " + LINE_CTES.strip() + """
SELECT file_name, line_no, id_text, title, genres FROM movie_parsed
"""

CAST_MOVIES_SQL = "WITH " + LINE_CTES.strip() + """
SELECT file_name, line_no, movieId, title, genres FROM movie_cast
"""

CATALOGUE_CONFLICTS_SQL = "WITH " + LINE_CTES.strip() + """
SELECT movieId, count(*) AS n_lines, count(DISTINCT title) AS n_titles,
       count(DISTINCT genres) AS n_genres, arg_max(title, (file_name, line_no)) AS kept_title
FROM movie_cast WHERE movieId IS NOT NULL
GROUP BY movieId HAVING count(*) >= 2
"""

_LINE_SOURCES = LINE_CTES.strip() + """,
line_ratings AS (
  SELECT userId, movieId, rating, timestamp FROM line_classified WHERE reason IS NULL
),
line_movies AS (
  SELECT movieId, arg_max(title, (file_name, line_no)) AS title,
         arg_max(genres, (file_name, line_no)) AS genres
  FROM movie_cast WHERE movieId IS NOT NULL GROUP BY movieId
),"""

PREPARE_FOLDS_FROM_LINES_SQL = (
    "WITH " + _LINE_SOURCES
    + FOLDS_CTE[len("WITH "):]
    .replace("FROM ratings\n", "FROM line_ratings\n")
    .replace("LEFT JOIN movies m", "LEFT JOIN line_movies m")
    + f"SELECT {ENRICHED}, fold FROM folds"
)

# -- shrunken effects, recommendations and backtests ------------------------------
def _clamped(pred: str) -> str:
    return f"least(greatest({pred}, 0), 5)"


_PENALTY_CTE = FOLDS_CTE + """,
pen AS (SELECT CAST(p AS DOUBLE) AS p, (SELECT avg(rating) FROM folds WHERE fold = 'train') AS mu FROM range(11) t(p)),
tr AS (SELECT * FROM folds WHERE fold = 'train'),
pm AS (SELECT p, movieId, sum(rating - mu) / (count(*) + p) AS m FROM tr, pen GROUP BY p, movieId),
pu AS (SELECT p, userId, sum(rating - mu - m) / (count(*) + p) AS u FROM tr JOIN pen ON true JOIN pm USING (p, movieId)
       GROUP BY p, userId),
pg AS (SELECT p, genres, sum(rating - mu - m - u) / (count(*) + p) AS g
       FROM tr JOIN pen ON true JOIN pm USING (p, movieId) JOIN pu USING (p, userId) GROUP BY p, genres),
scored AS (
  SELECT f.fold, pen.p, sqrt(avg(power(rating - """ + _clamped("mu + m + u + g") + """, 2))) AS rmse
  FROM folds f JOIN pen ON true JOIN pm USING (p, movieId) JOIN pu USING (p, userId)
  JOIN pg ON pg.p = pen.p AND pg.genres IS NOT DISTINCT FROM f.genres GROUP BY f.fold, pen.p
),
best AS (SELECT p FROM scored WHERE fold = 'test' ORDER BY rmse, p LIMIT 1)
"""

TUNE_EFFECT_PENALTY_SQL = _PENALTY_CTE + """
SELECT t.p AS penalty, t.rmse AS rmse_test, CASE WHEN t.p = best.p THEN v.rmse END AS rmse_validation, t.p = best.p AS best
FROM scored t JOIN scored v ON t.p = v.p AND t.fold = 'test' AND v.fold = 'validation', best
"""

RECOMMEND_MOVIES_SQL = _PENALTY_CTE + """,
liked AS (
  SELECT c.movieId, c.title, m, g FROM movies c JOIN pm USING (movieId) JOIN best USING (p)
  JOIN pg ON pg.p = best.p AND pg.genres IS NOT DISTINCT FROM c.genres
),
open_ AS (
  SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY round(m + g, 6) DESC, movieId) AS rank, liked.*
  FROM (SELECT DISTINCT userId FROM valid) x, liked
  WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.userId = x.userId AND v.movieId = liked.movieId)
)
SELECT userId, rank, movieId, title, m AS m_effect, u AS u_effect, g AS g_effect, """ + _clamped("mu + m + u + g") + """ AS pred
FROM open_ JOIN best ON true JOIN pu USING (p, userId) JOIN pen USING (p) WHERE rank <= 10
"""

BACKTEST_BY_YEAR_SQL = FOLDS_CTE + """,
years AS (SELECT DISTINCT timestamp_year AS y FROM folds QUALIFY y > min(y) OVER ()),
past AS (SELECT y, f.* FROM years JOIN folds f ON f.timestamp_year < y),
bm AS (SELECT y, avg(rating) AS mu, count(*) AS n FROM past GROUP BY y),
em AS (SELECT y, movieId, avg(rating - mu) AS m FROM past JOIN bm USING (y) GROUP BY y, movieId),
eu AS (SELECT y, userId, avg(rating - mu - m) AS u FROM past JOIN bm USING (y) JOIN em USING (y, movieId) GROUP BY y, userId),
eg AS (SELECT y, genres, avg(rating - mu - m - u) AS g
       FROM past JOIN bm USING (y) JOIN em USING (y, movieId) JOIN eu USING (y, userId) GROUP BY y, genres)
SELECT bm.y AS timestamp_year, any_value(bm.n) AS n_history, count(*) AS n_rows,
       count(*) FILTER (eu.u IS NULL) AS cold_users, count(*) FILTER (em.m IS NULL) AS cold_movies,
       sqrt(avg(power(rating - """ + _clamped("mu + coalesce(m, 0) + coalesce(u, 0) + coalesce(g, 0)") + """, 2))) AS rmse,
       sqrt(avg(power(rating - mu, 2))) AS rmse_mean
FROM folds f JOIN bm ON f.timestamp_year = bm.y LEFT JOIN em ON em.y = bm.y AND em.movieId = f.movieId
LEFT JOIN eu ON eu.y = bm.y AND eu.userId = f.userId
LEFT JOIN eg ON eg.y = bm.y AND eg.genres IS NOT DISTINCT FROM f.genres GROUP BY bm.y
"""

# -- order in time ------------------------------------------------------------------
MEMBER_SESSIONS_SQL = "WITH " + VALID_CTE.strip() + """,
marked AS (
  SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w < 1800 THEN 0 ELSE 1 END AS new
  FROM valid WINDOW w AS (PARTITION BY userId ORDER BY timestamp)
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY timestamp) AS session FROM marked
)
SELECT userId, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n_ratings,
       count(DISTINCT movieId) AS n_movies, avg(rating) AS mean_rating
FROM numbered GROUP BY userId, session
"""


def _before(name: str, keys: str) -> str:
    frame = f"({keys} ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"count(*) OVER {frame} AS {name}_n, avg(rating) OVER {frame} AS {name}_mean"


RATINGS_WITH_HISTORY_SQL = FOLDS_CTE + "SELECT userId, movieId, rating, timestamp, " + ", ".join(
    _before(name, keys) for name, keys in (
        ("all", ""), ("user", "PARTITION BY userId"), ("movie", "PARTITION BY movieId"), ("genre", "PARTITION BY genres"))
) + " FROM folds"

SIMILAR_MOVIES_SQL = "WITH " + VALID_CTE.strip() + """,
latest AS (
  SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating FROM valid GROUP BY userId, movieId
),
centred AS (SELECT userId, movieId, rating - avg(rating) OVER (PARTITION BY userId) AS x FROM latest),
norms AS (SELECT movieId, sqrt(sum(x * x)) AS norm FROM centred GROUP BY movieId HAVING sum(x * x) > 0),
pairs AS (
  SELECT a.movieId, b.movieId AS similar_movieId, sum(a.x * b.x) AS dot, count(*) AS n_common
  FROM centred a JOIN centred b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL
),
rated AS (
  SELECT p.*, round(dot / (a.norm * b.norm) * n_common / (n_common + 10), 6) AS similarity
  FROM pairs p JOIN norms a USING (movieId) JOIN norms b ON b.movieId = p.similar_movieId
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, similar_movieId) AS rank
  FROM rated WHERE similarity > 0
)
SELECT r.movieId, rank, similar_movieId, m.title, s.title AS similar_title, similarity, n_common
FROM ranked r LEFT JOIN movies m ON m.movieId = r.movieId LEFT JOIN movies s ON s.movieId = r.similar_movieId
WHERE rank <= 10
"""

ERROR_BREAKDOWN_SQL = "WITH scored AS (" + SCORE_VALIDATION_SQL + """),
train_rows AS (""" + FOLDS_CTE + """SELECT userId, movieId FROM folds WHERE fold = 'train'),
pieces AS (
  SELECT *, list_distinct(list_filter(list_transform(string_split(coalesce(genres, ''), '|'), lambda g: lower(trim(g))),
                                      lambda g: g <> '')) AS found
  FROM scored
),
grouped AS (
  SELECT 'all' AS dimension, 'all' AS group_name, rating, pred FROM scored
  UNION ALL SELECT 'year', timestamp_year, rating, pred FROM scored
  UNION ALL SELECT 'genre', unnest(CASE WHEN len(found) > 0 THEN found ELSE ['(no genres listed)'] END), rating, pred FROM pieces
  UNION ALL SELECT 'member', CAST(CAST(10 ** floor(log10(n)) AS BIGINT) AS VARCHAR), rating, pred
  FROM scored JOIN (SELECT userId, count(*) AS n FROM train_rows GROUP BY userId) USING (userId)
  UNION ALL SELECT 'movie', CAST(CAST(10 ** floor(log10(n)) AS BIGINT) AS VARCHAR), rating, pred
  FROM scored JOIN (SELECT movieId, count(*) AS n FROM train_rows GROUP BY movieId) USING (movieId)
)
SELECT dimension, group_name, count(*) AS n, sqrt(avg((pred - rating) ** 2)) AS rmse, avg(pred - rating) AS bias
FROM grouped GROUP BY dimension, group_name
"""

STREAM_ENRICH_RATINGS_SQL = "WITH " + LINE_CTES.strip() + """,
winners AS (
  SELECT movieId, arg_max({'t': title, 'g': genres}, (file_name, line_no)) AS w
  FROM movie_cast WHERE movieId IS NOT NULL GROUP BY movieId
)
SELECT file_name, line_no, userId, movieId, rating, timestamp, w.t AS title, w.g AS genres,
       strftime(make_timestamp(timestamp * 1000000), '%Y') AS timestamp_year,
       strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS timestamp_month,
       strftime(make_timestamp(timestamp * 1000000), '%Y%m%d') AS timestamp_date
FROM line_classified LEFT JOIN winners USING (movieId) WHERE reason IS NULL
"""
