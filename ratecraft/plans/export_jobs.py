"""Jobs over raw export lines and zip archives.

Every job takes ``(spark, data_dir)`` and reads ``rating_lines``,
``movie_lines`` or ``archives`` from that folder.  Folds built from lines or
archives follow exactly the rules of the typed folds; only the parsing and
the quarantine differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.plans import context
from ratecraft.plans.folds import FOLD_COLUMNS
from ratecraft.plans.model_jobs import ranked_results
from ratecraft.plans.models import validation_predictions
from ratecraft.plans.profile_jobs import effect_histograms, profile
from ratecraft.sources import archives
from ratecraft.sources import lines as line_parsers
from ratecraft.sources.tables import read_table


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the rating export lines that have four fields."""
    return line_parsers.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


def parse_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines cut into id text, title and genres."""
    return line_parsers.parse_movie_lines(read_table(spark, data_dir, "movie_lines"))


def cast_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines with the movie id as an integer."""
    return line_parsers.cast_movies(
        line_parsers.parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    )


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids listed on several catalogue lines, with their distinct titles and genres."""
    return line_parsers.catalogue_conflicts(cast_movies(spark, data_dir))


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating export lines that give no valid rating, with the reason."""
    c = line_parsers.classify_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return c.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def prepare_folds_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three folds built from raw rating and catalogue export lines."""
    return context.lines_folds(spark, data_dir).folds.select(*FOLD_COLUMNS)


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the rating and catalogue members of every readable archive."""
    return archives.archive_lines(context.extracted_archives(spark, data_dir))


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: readable or not, wanted members present, and their line counts."""
    return archives.archive_inventory(context.extracted_archives(spark, data_dir))


def prepare_folds_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three folds built from every archive's rating and catalogue members."""
    return context.archive_folds(spark, data_dir).folds.select(*FOLD_COLUMNS)


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad archive lines with path, member, line number and reason."""
    return context.archive_quarantine_rows(spark, data_dir)


def report_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from zipped exports to the ranked results.

    Writes folds, profile, effect tables, predictions and results as stages;
    a rerun resumes after the last finished one.  Calendar keys are computed
    in UTC regardless of the session zone, and the session zone is set to
    UTC for the run so displayed timestamps agree.
    """
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        fitted = context.archive_models(spark, data_dir)
        ws = fitted.workspace
        ws.stage("profile", lambda: profile(fitted.folds.edx))
        ws.stage("histograms", lambda: effect_histograms(fitted))
        validation_predictions(fitted)
        return ranked_results(fitted)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
