"""Warm, stratified holdout splits.

``warm_split`` flags a stratified sample as holdout candidates, then keeps
only candidates whose every warm key (movie, member, day by default) occurs
on the rest side.  These are separate tests, one per key, not one composite
key.  Rejected ("cold") candidates return to the training side, so no row is
lost or repeated and the holdout never holds an unseen key.

Each warm test is a left join of the candidates with the distinct keys of the
rest side.  ``distinct`` is a partial aggregate, so a key held by a third of
the rows shrinks map-side; Spark broadcasts key sets that are small enough,
and adaptive execution splits a skewed candidate partition otherwise.  Using
joins with a presence flag instead of a multi-column anti join keeps repeated
rows exact and reports which keys made a row cold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.sample import stratified_sample

WARM_KEYS = ("movieId", "userId", "timestamp_date")
COLD_FLAGS = {"movieId": "cold_movie", "userId": "cold_user", "timestamp_date": "cold_day"}

HOLDOUT = "holdout"
REST = "rest"


def cold_flag_name(key: str) -> str:
    return COLD_FLAGS.get(key, f"cold_{key}")


def rating_row_key(
    user: str = "userId", movie: str = "movieId", rating: str = "rating", ts: str = "timestamp"
) -> Column:
    """``userId:movieId:rating:timestamp``, integers in decimal, rating with one decimal.

    The rating is rounded half up to one decimal through a decimal cast, which
    writes 4.0 and 3.5 like ``%.1f`` without per-row string formatting.  Stars in
    halves are written so already, and a plain cast takes far less time.
    """
    stars = F.col(rating).cast("double")
    in_halves = stars.between(0.5, 1000.0) & (stars * 2 == F.floor(stars * 2))
    rounded = F.round(F.col(rating), 1).cast("decimal(38,1)").cast("string")
    return F.concat_ws(
        ":",
        F.col(user).cast("string"),
        F.col(movie).cast("string"),
        F.when(in_halves, stars.cast("string")).otherwise(rounded),
        F.col(ts).cast("string"),
    )


def warm_check(
    candidates: DataFrame, rest: DataFrame, warm_keys: Sequence[str] = WARM_KEYS
) -> DataFrame:
    """Candidates with a ``cold_*`` flag per key: true when the key is absent from ``rest``.

    NULL keys match NULL keys.
    """
    out = candidates
    for key in warm_keys:
        present = rest.select(F.col(key).alias("_key")).distinct().withColumn("_seen", F.lit(True))
        out = (
            out.join(present, out[key].eqNullSafe(present["_key"]), "left")
            .withColumn(cold_flag_name(key), F.col("_seen").isNull())
            .drop("_key", "_seen")
        )
    return out


def warm_split(
    facts: DataFrame,
    row_key: Column,
    target: str = "rating",
    warm_keys: Sequence[str] = WARM_KEYS,
    fraction: float = 0.1,
    seed: int = 123,
    salt: str = "outer",
    holdout_fold: str = "validation",
    rest_fold: str = "edx",
    materialise=lambda name, build: build(),
    start: str | None = None,
) -> DataFrame:
    """Every input row once, with ``side``, the ``cold_*`` flags and ``fold``.

    ``side`` is holdout for sampled candidates and rest otherwise; the cold
    flags are NULL on the rest side.  ``fold`` is ``holdout_fold`` for warm
    candidates and ``rest_fold`` for the rest and the returned cold rows.

    The flagged sample is read five times (three key sets, the candidates and
    the rest).  ``materialise`` can write it and the tested candidates, so that
    those reads are plain scans; the rest is not written a second time.  It gets
    a function that builds the table, called only when it is not there yet.
    ``start`` names the column with the start of each row's hash, if ``facts`` has it
    (see ``stratified_sample``).
    """
    cols = [c for c in facts.columns if c != start]
    flagged = materialise(
        "flags", lambda: stratified_sample(facts, target, row_key, fraction, seed, salt, "_holdout", start)
    )
    candidates = flagged.filter(F.col("_holdout")).drop("_holdout")
    rest = flagged.filter(~F.col("_holdout")).drop("_holdout")
    flags = [cold_flag_name(k) for k in warm_keys]
    checked_rows = warm_check(candidates, rest, warm_keys)
    any_cold = F.lit(False)
    for f in flags:
        any_cold = any_cold | F.col(f)
    checked_rows = checked_rows.withColumns(
        {
            "side": F.lit(HOLDOUT),
            "fold": F.when(any_cold, F.lit(rest_fold)).otherwise(F.lit(holdout_fold)),
        }
    )
    rest_rows = rest.withColumns(
        {"side": F.lit(REST), **{f: F.lit(None).cast("boolean") for f in flags},
         "fold": F.lit(rest_fold)}
    )
    out_cols = [*cols, "side", *flags, "fold"]
    checked = materialise("candidates", lambda: checked_rows.select(*out_cols))
    return checked.unionByName(rest_rows.select(*out_cols))
