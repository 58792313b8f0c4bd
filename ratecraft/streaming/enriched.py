"""A live table of enriched ratings, fed by a stream of ratings and one of catalogue lines.

Either can come first.  A batch of ratings is written with the title and genres known
so far.  A batch of catalogue lines writes again the rows of its movies that are already
in the table.  The table keeps the row written last for each rating line, so a batch
that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.enrich import time_buckets
from ratecraft.plans.ingest import LOG_COLUMNS
from ratecraft.plans.workspace import Workspace
from ratecraft.sources.lines import cast_movies, classify_rating_lines, parse_movie_lines
from ratecraft.sources.tables import table_path
from ratecraft.streaming.jobs import EpochSink, run_stream

LINE_KEY = ("file_name", "line_no")
CALENDAR = ("timestamp_year", "timestamp_month", "timestamp_date")
COLUMNS = (*LOG_COLUMNS, "title", "genres", *CALENDAR)


class LiveRatings:
    """The written table, and the batch targets of the two streams (which run one after the other)."""

    def __init__(self, ws: Workspace):
        self.ws = ws
        self.rows = EpochSink(ws, "enriched")
        self.catalogue = EpochSink(ws, "catalogue")

    def _append(self, rows: DataFrame) -> None:
        self.rows.write(rows.select(*COLUMNS), self.rows.last_epoch() + 1)

    def add_ratings(self, batch: DataFrame, epoch_id: int) -> None:
        rows = classify_rating_lines(batch).where("reason IS NULL").dropDuplicates(LINE_KEY).select(*LOG_COLUMNS)
        known = self.catalogue.latest(["movieId"])
        if known is None:
            rows = rows.withColumns({c: F.lit(None).cast("string") for c in ("title", "genres")})
        else:
            rows = rows.join(known.select("movieId", "title", "genres"), "movieId", "left")
        self._append(time_buckets(rows))

    def add_catalogue(self, batch: DataFrame, epoch_id: int) -> None:
        """Keep the batch's lines that win over those known, and correct the rows of their movies."""
        place = F.struct(*LINE_KEY)
        lines = cast_movies(parse_movie_lines(batch)).where("movieId IS NOT NULL").withColumn("place", place)
        won = lines.groupBy("movieId").agg(F.max_by(F.struct("title", "genres", "place"), "place").alias("_w")).select("movieId", "_w.*")
        known = self.catalogue.latest(["movieId"], before=epoch_id)
        if known is not None:
            won = won.join(known.select("movieId", F.col("place").alias("_known")), "movieId", "left").where(
                "_known IS NULL OR place > _known").drop("_known")
        won = self.catalogue.write(won, epoch_id)
        written = self.rows.latest(LINE_KEY)
        if written is not None:
            self._append(written.drop("title", "genres").join(won.select("movieId", "title", "genres"), "movieId"))


def stream_enrich_ratings(spark: SparkSession, data_dir: str, max_files: int = 1000) -> DataFrame:
    """Every valid rating line with its calendar keys and the newest catalogue line of its movie.

    Reads what has come to ``rating_lines`` and ``movie_lines`` since the last call.  Of
    several lines of a movie, the one with the greatest file name, then line number, counts.
    """
    ratings, movies = (table_path(data_dir, t) for t in ("rating_lines", "movie_lines"))
    live = LiveRatings(Workspace.for_paths(spark, "stream-enriched", [ratings, movies]))
    run_stream(spark, live.ws, movies, None, live.catalogue, "append", max_files, live.add_catalogue)
    run_stream(spark, live.ws, ratings, None, live.rows, "append", max_files, live.add_ratings)
    return live.rows.latest(LINE_KEY).select(*COLUMNS)
