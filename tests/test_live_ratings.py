"""The live table of enriched ratings, whatever comes first and wherever it stops.

The export lines are made up for the test.
"""

import os
import tempfile

import pytest

from ratecraft.streaming.enriched import LiveRatings, stream_enrich_ratings

RATINGS = [("r1", 1, "1::10::4::978300760"), ("r1", 2, "1::20::3.5::978300760"), ("r1", 3, "broken"),
           ("r2", 1, "2::10::5::978300760"), ("r2", 2, "2::30::1::978300760")]
MOVIES = [("m1", 1, "10::Old (1990)::Drama"), ("m1", 2, "20::Other (1991)"), ("m2", 1, "10::New (1990)::Drama|War")]
WANT = {("r1", 1): ("New (1990)", "Drama|War"), ("r1", 2): ("Other (1991)", ""),
        ("r2", 1): ("New (1990)", "Drama|War"), ("r2", 2): (None, None)}


@pytest.fixture
def folder(spark):
    path = tempfile.mkdtemp(prefix="ratecraft-live-")
    for table in ("rating_lines", "movie_lines"):
        os.makedirs(f"{path}/{table}.parquet")
        _arrive(spark, path, table, [])
    return path


def _arrive(spark, path, table, lines):
    spark.createDataFrame(lines, "file_name string, line_no long, value string").coalesce(1).write.mode("append").parquet(f"{path}/{table}.parquet")


def _titles(spark, path):
    rows = stream_enrich_ratings(spark, path).collect()
    assert len({(r.file_name, r.line_no) for r in rows}) == len(rows)
    return {(r.file_name, r.line_no): (r.title, r.genres) for r in rows}


def test_ratings_before_their_catalogue_lines_and_corrections(spark, folder):
    _arrive(spark, folder, "rating_lines", RATINGS[:3])
    assert _titles(spark, folder) == {("r1", 1): (None, None), ("r1", 2): (None, None)}
    _arrive(spark, folder, "movie_lines", MOVIES[2:])
    assert _titles(spark, folder)["r1", 1] == ("New (1990)", "Drama|War")
    _arrive(spark, folder, "movie_lines", MOVIES[:2])  # an older line of a movie does not replace the newer one
    _arrive(spark, folder, "rating_lines", RATINGS[2:])
    assert _titles(spark, folder) == WANT


def test_a_stop_within_a_batch_loses_and_repeats_nothing(spark, folder, monkeypatch):
    _arrive(spark, folder, "rating_lines", RATINGS)
    _arrive(spark, folder, "movie_lines", MOVIES[:2])
    assert _titles(spark, folder)["r2", 1] == ("Old (1990)", "Drama")
    _arrive(spark, folder, "movie_lines", MOVIES[2:])

    def stop(self, rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # the catalogue is written, the corrected rows are not
        patch.setattr(LiveRatings, "_append", stop)
        with pytest.raises(Exception, match="stopped"):
            stream_enrich_ratings(spark, folder)
    assert _titles(spark, folder) == WANT
