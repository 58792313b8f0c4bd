"""Exactly-once ingestion, order-free upserts and restartable streams.

The inputs are parts of the smallest data folder copied into a fresh
temporary folder per test, so a run can add files between restarts.
"""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import differences, duckdb_over
from ratecraft.plans import context
from ratecraft.plans.sql_checks import (
    INGEST_RATING_EXPORTS_SQL, LINE_QUARANTINE_SQL, STREAM_RATING_COUNTS_SQL,
)
from ratecraft.plans.workspace import Workspace
from ratecraft.streaming import jobs as stream_jobs


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _workspace(spark, name):
    return Workspace(spark, tempfile.mkdtemp(prefix=f"ratecraft-{name}-"))


def test_changed_nested_file_of_equal_size_changes_the_stages(spark):
    folder = tempfile.mkdtemp(prefix="ratecraft-nested-")
    os.makedirs(f"{folder}/day=1")
    places = []
    for text, when in (("a", 1_000_000_000), ("b", 1_000_000_100)):
        with open(f"{folder}/day=1/part", "w") as f:
            f.write(text)
        os.utime(f"{folder}/day=1/part", (when, when))
        places.append(Workspace.for_inputs(spark, "x", [folder]).root)
    assert places[0] != places[1]


def test_stream_restart_counts_each_row_once(spark, small, monkeypatch):
    folder = tempfile.mkdtemp(prefix="ratecraft-stream-")
    table = f"{folder}/ratings.parquet"
    ratings = spark.read.parquet(f"{small}/ratings.parquet")
    ratings.repartition(3).write.parquet(table)
    ckpt = tempfile.mkdtemp(prefix="ratecraft-stream-ws-")
    monkeypatch.setattr(
        Workspace, "for_paths",
        classmethod(lambda cls, spark, kind, inputs: cls(spark, f"{ckpt}/{kind}")),
    )
    first = {r.rating: r["count"] for r in stream_jobs.stream_rating_counts(spark, folder).collect()}
    # a restart with no new files changes nothing
    again = {r.rating: r["count"] for r in stream_jobs.stream_rating_counts(spark, folder).collect()}
    assert again == first
    # late rows arrive in a new file: only they are added
    extra = ratings.limit(50)
    extra.write.mode("append").parquet(table)
    after = stream_jobs.stream_rating_counts(spark, folder)
    con = duckdb_over(small)
    con.execute(f"CREATE OR REPLACE VIEW ratings AS SELECT * FROM read_parquet('{table}/*.parquet')")
    assert differences(after, STREAM_RATING_COUNTS_SQL, con) == []
    # the current table after the new file was compacted from the first snapshot
    snapshots = sorted(os.listdir(f"{ckpt}/stream-rating-counts/counts-latest"))
    assert len(snapshots) == 2


def test_archives_of_finished_tasks_are_not_opened_again(spark, small, monkeypatch):
    folder = tempfile.mkdtemp(prefix="ratecraft archives ")
    listing = spark.read.parquet(f"{small}/archives.parquet")
    listing.coalesce(1).write.parquet(f"{folder}/archives.parquet")
    straight = context.extract_archives(listing)
    full = [r.path for r in straight.filter("kind = 'archive' and rating_lines > 1").orderBy("path").collect()]
    # what a stopped run leaves: two whole archives, one with lines missing, no mark of success
    path = F.col("path")
    left = straight.filter(path.isin(full[:2]) | ((path == full[2]) & (F.coalesce("line_no", F.lit(1)) == 1)))
    left.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        context.archives_workspace(spark, folder).path("extracted/run=0"))

    real, opened = context.extract_archives, []

    def recording(df):
        opened.extend(r.path for r in df.select("path").collect())
        return real(df)

    monkeypatch.setattr(context, "extract_archives", recording)
    for _ in range(2):
        got = context.extracted_archives(spark, folder)
        assert sorted(opened) == sorted({r.path for r in listing.select("path").collect()} - set(full[:2]))
        assert got.exceptAll(straight).count() == 0 and straight.exceptAll(got).count() == 0


def test_folds_of_zip_files_equal_those_of_their_listing(spark, small):
    folder = tempfile.mkdtemp(prefix="ratecraft zips ")
    for r in spark.read.parquet(f"{small}/archives.parquet").orderBy("path").collect():
        with open(f"{folder}/{os.path.basename(r.path)}", "wb") as f:
            f.write(r.content)
    got, listed = context.archive_folds(spark, folder).folds, context.archive_folds(spark, small).folds
    assert got.count() == listed.count() > 0 and got.exceptAll(listed).count() == 0


def test_folds_of_export_files_equal_those_of_the_line_tables(spark, small):
    folder = tempfile.mkdtemp(prefix="ratecraft exports ")
    for table, kind in (("rating_lines", "ratings"), ("movie_lines", "movies")):
        rows = spark.read.parquet(f"{small}/{table}.parquet").orderBy("file_name", "line_no").collect()
        for number, name in enumerate(sorted({r.file_name for r in rows})):
            with open(f"{folder}/{kind}_{number:04d}.dat", "w", newline="") as f:
                f.writelines(f"{r.value}\n" for r in rows if r.file_name == name)
    got, tables = context.lines_folds(spark, folder).folds, context.lines_folds(spark, small).folds
    assert got.count() == tables.count() > 0 and got.exceptAll(tables).count() == 0
