"""Explainable additive rating models: ``rating ~ mu + movie + user + genre + time``.

Each term is the plain mean, per key, of the rating left after the intercept
and every earlier term, fitted in order with no shrinkage, weighting or
iteration, so the order of the terms matters.  A mean is NULL when any
residual in its group is NULL.  Lookups match NULL keys with NULL keys (a
movie missing from the catalogue has a NULL genre, which is a group of its
own).

Scale notes.  Every fit is ``groupBy(key).agg`` with partial aggregation, so
a movie holding a third of the rows is combined map-side.  Looking effects
up is a chain of left joins: short tables go to all executors (see ``for_lookup``).
Long ones are shuffled and hashed, so the ratings are never sorted, and come first,
before the other effects make the rows wider.  A fit looks members up last instead: by then
one number stands for all other effects of a row, and only the fitted key is left beside it.
The three time terms share
one pass: residual sums and counts per day are rolled up to months and
years, which gives the exact means without refitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.numeric import strict_mean


@dataclass(frozen=True)
class Term:
    name: str
    key: str
    column: str


TERMS: dict[str, Term] = {
    "movie": Term("movie", "movieId", "m_effect"),
    "user": Term("user", "userId", "u_effect"),
    "genre": Term("genre", "genres", "g_effect"),
    "year": Term("year", "timestamp_year", "y_effect"),
    "month": Term("month", "timestamp_month", "month_effect"),
    "date": Term("date", "timestamp_date", "d_effect"),
}
EFFECT_COLUMNS = tuple(t.column for t in TERMS.values())
ENTITY_TERMS = ("movie", "user", "genre")
TIME_TERMS = ("date", "month", "year")
#: Keys of an effect table that goes to all executors, where it takes about 100 bytes a key.
BROADCAST_KEYS = 1_250_000


def global_mean(df: DataFrame, target: str = "rating") -> DataFrame:
    """One row: ``mu`` (NULL if any target is NULL or there are no rows) and ``n``."""
    return df.agg(strict_mean(F.col(target)).alias("mu"), F.count(F.lit(1)).alias("n"))


def mean_value(df: DataFrame, target: str = "rating") -> float | None:
    """The intercept as a driver-side scalar (one aggregate row)."""
    return global_mean(df, target).first()["mu"]


def lookup(df: DataFrame, table: DataFrame, key: str, *columns: str) -> DataFrame:
    """Left join the ``columns`` of one effect table on ``key`` (NULL matches NULL); row count unchanged."""
    eff = table.select(F.col(key).alias("_key"), *columns)
    return df.join(eff, df[key].eqNullSafe(eff["_key"]), "left").drop("_key")


def for_lookup(table: DataFrame, keys: int | None = None) -> DataFrame:
    """A written effect table, with a hint on how to join it: by its number of ``keys`` (counted if not given)."""
    if keys is None:
        keys = table.count()
    return F.broadcast(table) if keys <= BROADCAST_KEYS else table.hint("shuffle_hash")


def attach_effects(df: DataFrame, tables: Iterable[tuple[Term, DataFrame]]) -> DataFrame:
    for term, table in sorted(tables, key=lambda pair: pair[0].name != "user"):
        df = lookup(df, table, term.key, term.column)
    return df


def residuals(
    df: DataFrame, key: str, mu: float | None, earlier: Sequence[tuple[Term, DataFrame]], target: str
) -> DataFrame:
    """``key`` of every row and ``_left``, what ``mu`` and the ``earlier`` effects leave of its target."""
    looked_up = dict.fromkeys(t.key for t, _ in earlier)
    rows = df.select(
        F.col(key).alias("_group"), *looked_up, (F.col(target) - F.lit(mu).cast("double")).alias("_left"))
    for term, table in sorted(earlier, key=lambda pair: pair[0].name == "user"):
        looked_up.pop(term.key)
        rows = lookup(rows, table, term.key, term.column).select(
            "_group", *looked_up, (F.col("_left") - F.col(term.column)).alias("_left"))
    return rows.select(F.col("_group").alias(key), "_left")


def residual_effect(
    df: DataFrame,
    key: str,
    mu: float | None,
    earlier: Sequence[tuple[Term, DataFrame]] = (),
    target: str = "rating",
    effect: str = "effect",
) -> DataFrame:
    """Per distinct ``key`` (NULL included): mean residual after ``mu`` and ``earlier`` effects, and n."""
    rows = residuals(df, key, mu, earlier, target)
    return rows.groupBy(key).agg(strict_mean(F.col("_left")).alias(effect), F.count(F.lit(1)).alias("n"))


def fit_term(
    df: DataFrame,
    term: Term,
    mu: float | None,
    earlier: Sequence[tuple[Term, DataFrame]] = (),
    target: str = "rating",
) -> DataFrame:
    """Effect table ``(key, column)`` of one term."""
    return residual_effect(df, term.key, mu, earlier, target, term.column).select(
        term.key, term.column
    )


def daily_residuals(
    df: DataFrame,
    mu: float | None,
    earlier: Sequence[tuple[Term, DataFrame]],
    target: str = "rating",
) -> DataFrame:
    """Residual sum, non-NULL count and row count per day, with the month and year that its key starts with."""
    day = TERMS["date"].key
    daily = residuals(df, day, mu, earlier, target).groupBy(day).agg(
        F.sum("_left").alias("_s"), F.count("_left").alias("_c"), F.count(F.lit(1)).alias("_n")
    )
    return daily.withColumns({
        TERMS["month"].key: F.substring(day, 1, 6), TERMS["year"].key: F.substring(day, 1, 4),
    })


def roll_up(daily: DataFrame, term: Term) -> DataFrame:
    """Exact mean residual per coarser calendar key from the daily sums."""
    agg = daily.groupBy(term.key).agg(
        F.sum("_s").alias("_s"), F.sum("_c").alias("_c"), F.sum("_n").alias("_n")
    )
    return agg.select(
        term.key, F.when(F.col("_c") == F.col("_n"), F.col("_s") / F.col("_n")).alias(term.column)
    )


@dataclass
class AdditiveModel:
    """``mu`` and one lookup table per fitted term."""

    mu: float | None
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def with_term(self, name: str, table: DataFrame) -> AdditiveModel:
        return AdditiveModel(self.mu, {**self.tables, name: table})

    def pairs(self, names: Sequence[str]) -> list[tuple[Term, DataFrame]]:
        return [(TERMS[n], self.tables[n]) for n in names]

    def attach(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        return attach_effects(df, self.pairs(names))

    def prediction(self, names: Sequence[str]) -> Column:
        """``mu`` plus the named effect columns; NULL if any is NULL."""
        p = F.lit(self.mu).cast("double")
        for n in names:
            p = p + F.col(TERMS[n].column)
        return p

    def predict(self, df: DataFrame, names: Sequence[str], pred: str = "pred") -> DataFrame:
        return self.attach(df, names).withColumn(pred, self.prediction(names))


def fit_entity_terms(
    train: DataFrame,
    mu: float | None,
    names: Sequence[str] = ENTITY_TERMS,
    materialise=lambda name, df: df,
) -> AdditiveModel:
    """Fit the entity terms in order; ``materialise`` writes each table to cut the lineage."""
    model = AdditiveModel(mu)
    for name in names:
        table = fit_term(train, TERMS[name], mu, model.pairs(list(model.tables)))
        model = model.with_term(name, materialise(name, table))
    return model


def fit_time_terms(
    data: DataFrame,
    model: AdditiveModel,
    earlier: Sequence[str] = ENTITY_TERMS,
    materialise=lambda name, df: df,
) -> AdditiveModel:
    """Fit day, month and year terms on ``data``, each an alternative after ``earlier``."""
    daily = materialise("daily", daily_residuals(data, model.mu, model.pairs(earlier)))
    for name in TIME_TERMS:
        model = model.with_term(name, materialise(name, roll_up(daily, TERMS[name])))
    return model
