"""Structured Streaming jobs over the rating log and the export lines.

Each job reads its table as a file stream, keeps running aggregates in
Spark's state store (checkpointed under the job's workspace) and emits
changed keys per micro-batch.  The sink writes each epoch as its own stage
and skips an epoch that is already committed, so a replayed epoch after a
failure is written once; with the source and state checkpoints this gives
exactly-once results across restarts.  The current result is the latest
emitted value of every key.

No watermark is set: late rows (old timestamps arriving last) are counted in
their own day like any other row, which the per-key state allows because
the keys (rating values, days, movies) are bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.calendar import day_key
from ratecraft.functions.rules import is_valid_rating
from ratecraft.plans.workspace import Workspace, changed_names, names_table
from ratecraft.sources.lines import classify_rating_lines
from ratecraft.sources.tables import table_path


class EpochSink:
    """``foreachBatch`` target writing each epoch once, as a stage of a workspace.

    The current value of every key is kept compacted: a snapshot stage
    ``<name>-latest/upto=<epoch>`` holds the last emitted row of every key up
    to that epoch, built from the previous snapshot and only the epochs after
    it, so reading the current table never rescans the whole history.
    """

    def __init__(self, ws: Workspace, name: str):
        self.ws = ws
        self.name = name

    def write(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        return self.ws.stage(
            f"{self.name}/epoch={epoch_id:012d}", lambda: batch.withColumn("_epoch", F.lit(epoch_id))
        )

    def _finished(self, name: str) -> list[tuple[int, str]]:
        """(number after ``=``, finished path) of the stages under ``name``, in order."""
        out = []
        for child in self.ws.children(name):
            path = self.ws.finished(child)
            if path is not None:
                out.append((int(child.rsplit("=", 1)[1]), path))
        return out

    def rows(self) -> DataFrame | None:
        paths = [p for _, p in self._finished(self.name)]
        return self.ws.spark.read.parquet(*paths) if paths else None

    def last_epoch(self) -> int:
        """The number of the last written epoch, -1 if there is none."""
        return max((e for e, _ in self._finished(self.name)), default=-1)

    def latest(self, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
        """The last emitted row of every key (a partial aggregate, no per-key sort), of epochs ``before`` one if given."""
        epochs = [(e, p) for e, p in self._finished(self.name) if before is None or e < before]
        if not epochs:
            return None
        upto = epochs[-1][0]
        spark = self.ws.spark

        def compact() -> DataFrame:
            earlier = [s for s in self._finished(f"{self.name}-latest") if s[0] < upto]
            since = earlier[-1][0] if earlier else -1
            rows = spark.read.parquet(*[p for e, p in epochs if e > since])
            if earlier:
                rows = spark.read.parquet(earlier[-1][1]).unionByName(rows)
            values = [c for c in rows.columns if c not in keys and c != "_epoch"]
            last = F.max_by(F.struct(*values, "_epoch"), F.col("_epoch")).alias("_last")
            return rows.groupBy(*keys).agg(last).select(
                *keys, *[F.col(f"_last.{c}") for c in (*values, "_epoch")]
            )

        snapshot = self.ws.stage(f"{self.name}-latest/upto={upto:012d}", compact)
        return snapshot.drop("_epoch")


def run_stream(
    spark: SparkSession,
    ws: Workspace,
    source_path: str,
    transform: Callable[[DataFrame], DataFrame] | None,
    sink: EpochSink,
    output_mode: str = "update",
    max_files: int = 1000,
    write: Callable[[DataFrame, int], object] | None = None,
) -> None:
    """Process everything available in ``source_path`` and stop (restartable).

    A micro-batch takes at most ``max_files`` files, so a stop during a large
    backlog repeats only one of them.  ``write`` takes the batches instead of the sink.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    folder, name_filter = _stream_location(ws, source_path)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    stream = reader.parquet(folder)
    if transform:
        stream = transform(stream)
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", ws.path(f"{sink.name}-checkpoint"))
        .foreachBatch(write or sink.write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _stream_location(ws: Workspace, path: str) -> tuple[str, str | None]:
    """A file stream reads a folder; a table stored as one file is read from its
    parent folder with a file-name filter."""
    fs, p = ws._fs(path)
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return p.getParent().toString(), p.getName()


def _valid(stream: DataFrame) -> DataFrame:
    ok = is_valid_rating(F.col("userId"), F.col("movieId"), F.col("rating"), F.col("timestamp"))
    return stream.filter(ok)


def rating_counts_stream(stream: DataFrame) -> DataFrame:
    return _valid(stream).groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


def daily_pairs_stream(stream: DataFrame) -> DataFrame:
    """Per (day, member): row count and rating sum; days roll up from these."""
    v = _valid(stream).withColumn("timestamp_date", day_key(F.col("timestamp")))
    return v.groupBy("timestamp_date", "userId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )


def movie_sums_stream(stream: DataFrame) -> DataFrame:
    return _valid(stream).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )


def run_over_ratings(spark: SparkSession, data_dir: str, kind: str, name: str,
                     transform: Callable[[DataFrame], DataFrame]) -> EpochSink:
    """Bring a running aggregate over the rating log up to date; returns its sink.

    A stream never takes back what it has counted.  So the files it has read are
    listed, and where one of them has been rewritten or deleted, a new stream starts
    over the files that the log has now, with a state of its own.
    """
    path = table_path(data_dir, "ratings")
    first = ws = Workspace.for_paths(spark, kind, [path])
    if later := first.children("anew"):
        ws = Workspace(spark, first.path(later[-1]))

    def note(known: str | None) -> bool:
        """List the files that are there; False where a listed one is gone."""
        files = ws.files(path)
        new, gone = changed_names(ws.read(known), files) if known else (files, False)
        if new and not gone:
            ws.stage(f"files/{len(ws.children('files')):09d}", lambda: names_table(spark, files))
        return not gone

    def noted() -> str | None:
        return next((f for f in reversed(ws.children("files")) if ws.finished(f)), None)

    if not note(noted()):
        ws = Workspace(spark, first.path(f"anew/{len(later) + 1:09d}"))
        note(None)
    sink = EpochSink(ws, name)
    run_stream(spark, ws, path, transform, sink)
    note(noted())  # the stream may have read files that came while it ran
    return sink


def stream_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of valid ratings per rating value over the streamed rating log."""
    return run_over_ratings(spark, data_dir, "stream-rating-counts", "counts", rating_counts_stream).latest(["rating"])


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: ratings, distinct members and mean rating, late rows included."""
    sink = run_over_ratings(spark, data_dir, "stream-daily-activity", "pairs", daily_pairs_stream)
    pairs = sink.latest(["timestamp_date", "userId"])
    return pairs.groupBy("timestamp_date").agg(
        F.sum("n").cast("long").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def stream_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's mean rating minus the overall mean, kept current as ratings stream in."""
    movies = run_over_ratings(spark, data_dir, "stream-movie-effects", "movies", movie_sums_stream).latest(["movieId"])
    total = movies.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    mu = total["s"] / total["n"] if total["n"] else None
    return movies.select(
        "movieId", F.col("n").cast("long").alias("n"),
        (F.col("s") / F.col("n") - F.lit(mu).cast("double")).alias("m_effect"),
    )


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log of the export lines parsed as they arrive; bad lines go to the quarantine."""
    path = table_path(data_dir, "rating_lines")
    ws = Workspace.for_paths(spark, "stream-ingest-lines", [path])
    sink = EpochSink(ws, "classified")
    run_stream(spark, ws, path, classify_rating_lines, sink, output_mode="append")
    rows = sink.rows().drop("_epoch").dropDuplicates(["file_name", "line_no"])
    return rows.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "userId", "movieId", "rating", "timestamp"
    )


def stream_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine sink of ``stream_ingest_lines``: bad lines with their reason."""
    path = table_path(data_dir, "rating_lines")
    ws = Workspace.for_paths(spark, "stream-ingest-lines", [path])
    sink = EpochSink(ws, "classified")
    run_stream(spark, ws, path, classify_rating_lines, sink, output_mode="append")
    rows = sink.rows().drop("_epoch").dropDuplicates(["file_name", "line_no"])
    return rows.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")
