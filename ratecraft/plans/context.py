"""Fold sets and fitted models for the three kinds of input.

* typed:    ``ratings`` and ``movies`` tables.
* lines:    ``rating_lines`` and ``movie_lines`` (raw export lines).
* archives: ``archives`` (zip exports as a binary-file listing).

A folder without these line or archive tables may hold the export files themselves:
``ratings*.dat`` and ``movies*.dat``, or zip files.

Each kind gets its own workspace, so stages of one input never mix with
another's.  All functions take the data folder and read ``<name>.parquet``
tables from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.validate import checked_ratings
from ratecraft.plans.folds import STARTS, FoldSet, build_folds, narrow_facts, spread, with_hash_starts
from ratecraft.plans.models import FittedModels, fit_models
from ratecraft.plans.workspace import Workspace
from ratecraft.sources.archives import (
    EXTRACT_SCHEMA,
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    archive_batches,
    archive_lines,
    extract_archives,
    read_archive_folder,
    whole_archives,
)
from ratecraft.sources.lines import (
    cast_movies,
    classify_rating_lines,
    latest_catalogue,
    parse_movie_lines,
    read_export_files,
)
from ratecraft.sources.tables import has_table, read_table, table_path

# Export files that stand for a line table where a folder has none.
EXPORT_FILES = {"rating_lines": "ratings*.dat", "movie_lines": "movies*.dat"}


def typed_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.for_inputs(
        spark, "typed", [table_path(data_dir, "ratings"), table_path(data_dir, "movies")]
    )


def typed_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written ``checked`` stage: every rating row with its reason (NULL when valid)."""
    ws = typed_workspace(spark, data_dir)
    return ws.stage(
        "checked", lambda: with_hash_starts(checked_ratings(spread(read_table(spark, data_dir, "ratings"))))
    )


def typed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the typed log that fail a rule, with the first failed rule."""
    return typed_checked(spark, data_dir).filter(F.col("reason").isNotNull()).select(
        "userId", "movieId", "rating", "timestamp", "reason"
    )


def typed_folds(spark: SparkSession, data_dir: str) -> FoldSet:
    ws = typed_workspace(spark, data_dir)
    checked = typed_checked(spark, data_dir)
    return build_folds(
        ws,
        lambda: read_table(spark, data_dir, "movies").select("movieId", "title", "genres"),
        facts=checked.filter(F.col("reason").isNull()),
    )


def typed_models(spark: SparkSession, data_dir: str) -> FittedModels:
    return fit_models(typed_folds(spark, data_dir))


# -- export lines --------------------------------------------------------------
def lines_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.for_inputs(
        spark, "lines",
        [table_path(data_dir, n) if has_table(spark, data_dir, n) else data_dir for n in EXPORT_FILES],
    )


def export_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table, or the lines of the export files that stand for it."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return read_export_files(spark, data_dir, EXPORT_FILES[name])


def lines_catalogue(movie_lines: DataFrame, order=("file_name", "line_no")) -> DataFrame:
    return latest_catalogue(cast_movies(parse_movie_lines(movie_lines, order), order), order)


def valid_facts(classified: DataFrame) -> DataFrame:
    """Fact rows of the valid classified lines, read straight from their written
    stage (the scan keeps only the rating columns and hash starts)."""
    return narrow_facts(
        classified.filter(F.col("reason").isNull()).select("userId", "movieId", "rating", "timestamp", *STARTS.values())
    )


def lines_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written ``classified_lines`` stage: every rating line with its parse
    result and reason (NULL when valid); facts and quarantine are its filters."""
    ws = lines_workspace(spark, data_dir)
    return ws.stage(
        "classified_lines",
        lambda: with_hash_starts(spread(classify_rating_lines(export_lines(spark, data_dir, "rating_lines")))),
    )


def lines_folds(spark: SparkSession, data_dir: str) -> FoldSet:
    ws = lines_workspace(spark, data_dir)
    classified = lines_classified(spark, data_dir)
    return build_folds(
        ws,
        lambda: lines_catalogue(export_lines(spark, data_dir, "movie_lines")),
        facts=valid_facts(classified),
    )


def lines_models(spark: SparkSession, data_dir: str) -> FittedModels:
    return fit_models(lines_folds(spark, data_dir))


# -- zip archives -------------------------------------------------------------
def archives_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    listed = has_table(spark, data_dir, "archives")
    return Workspace.for_inputs(spark, "archives", [table_path(data_dir, "archives") if listed else data_dir])


def archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``archives`` table, or the zip files of a folder that has no such table."""
    if has_table(spark, data_dir, "archives"):
        return read_table(spark, data_dir, "archives")
    return read_archive_folder(spark, data_dir)


def extracted_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and an inventory row of every archive.

    Tasks hand over their files as they finish, not at the end of the job.  A run
    after a stop keeps every archive that these files hold whole and opens only
    the others.
    """
    ws = archives_workspace(spark, data_dir)
    listing = archive_listing(spark, data_dir).select("path", "content")
    earlier = len(ws.children("extracted"))
    runs = spark.read.schema(f"{EXTRACT_SCHEMA}, run int")
    if not ws.finished("extracted"):
        left = listing
        if earlier:
            whole = whole_archives(runs.parquet(ws.path("extracted")), listing)
            left = listing.join(whole, F.col("path").eqNullSafe(F.col("_path")), "left_anti")
        with archive_batches(spark):
            (extract_archives(left).write
             .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
             .parquet(ws.path(f"extracted/run={earlier}")))
        earlier += 1
    rows = runs.parquet(ws.path("extracted"))
    if earlier > 1:
        whole = whole_archives(rows, listing)
        rows = rows.join(whole, F.col("path").eqNullSafe(F.col("_path")) & (F.col("run") == F.col("_run")), "left_semi")
    return rows.drop("run")


def archive_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written ``classified_lines`` stage of the archives' rating members."""
    ws = archives_workspace(spark, data_dir)
    lines = archive_lines(extracted_archives(spark, data_dir))
    rating_rows = lines.filter(F.col("member") == RATINGS_MEMBER)
    return ws.stage("classified_lines", lambda: with_hash_starts(spread(classify_rating_lines(rating_rows))))


def archive_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad archive rating lines with path, member, line number and reason."""
    return archive_classified(spark, data_dir).filter(F.col("reason").isNotNull()).select(
        "path", "member", "line_no", "value", "reason"
    )


def archive_folds(spark: SparkSession, data_dir: str) -> FoldSet:
    ws = archives_workspace(spark, data_dir)
    lines = archive_lines(extracted_archives(spark, data_dir))
    movie_rows = lines.filter(F.col("member") == MOVIES_MEMBER)
    classified = archive_classified(spark, data_dir)
    return build_folds(
        ws,
        lambda: lines_catalogue(movie_rows, ("path", "line_no")),
        facts=valid_facts(classified),
    )


def archive_models(spark: SparkSession, data_dir: str) -> FittedModels:
    return fit_models(archive_folds(spark, data_dir))
