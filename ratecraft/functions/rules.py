"""Validity rules for rating rows.

A rating row is valid when userId, movieId and timestamp are present,
0 < timestamp < 100000000000 (epoch seconds, which rejects millisecond
stamps and zero), and the rating is a number in [0.5, 5] on the half-star
grid.  ``rating_reason`` names the first rule a row breaks, NULL when valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
MAX_TIMESTAMP = 100000000000

# Quarantine reasons in the order they are tested.
REASONS = (
    "null_user",
    "null_movie",
    "null_timestamp",
    "bad_timestamp",
    "null_rating",
    "bad_rating",
)


def rating_reason(
    user: Column, movie: Column, rating: Column, timestamp: Column, check_user: bool = False
) -> Column:
    on_grid = (rating / F.lit(RATING_STEP)) == F.floor(rating / F.lit(RATING_STEP))
    in_range = (rating >= F.lit(MIN_RATING)) & (rating <= F.lit(MAX_RATING))
    expr = F
    if check_user:
        expr = expr.when(user.isNull(), F.lit("null_user"))
        expr = expr.when(movie.isNull(), F.lit("null_movie"))
    else:
        expr = expr.when(movie.isNull(), F.lit("null_movie"))
    return (
        expr.when(timestamp.isNull(), F.lit("null_timestamp"))
        .when((timestamp <= 0) | (timestamp >= F.lit(MAX_TIMESTAMP)), F.lit("bad_timestamp"))
        .when(rating.isNull() | F.isnan(rating), F.lit("null_rating"))
        .when(~(in_range & on_grid), F.lit("bad_rating"))
    )


def is_valid_rating(
    user: Column, movie: Column, rating: Column, timestamp: Column
) -> Column:
    return user.isNotNull() & rating_reason(user, movie, rating, timestamp).isNull()
