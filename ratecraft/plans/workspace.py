"""Stage tables of a job run, kept in the cluster's shared checkpoint folder.

Every stage is written once as Parquet and read back, which cuts the lineage
(a lost executor recomputes from the last written stage, not from the raw
input) and lets a rerun after a stop resume from the last finished stage.

Stages live under ``<spark.checkpoint.dir>/ratecraft/<digest>/<name>/<attempt>``.
The digest covers the source of the stage jobs and the path, size and
modification time of every input file, so changed code or data never reuses
an old stage.  Tables that grow from run to run (logs, current tables, stream
state) are found by their input's location and ``STATE_FORMAT`` alone, so a
new release of the library goes on with them.  A stage is finished when its attempt folder holds ``_SUCCESS``;
an interrupted attempt is left alone and a new attempt is written beside it,
so nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Raise it only when the meaning of what logs and streams keep changes: they then start anew.
STATE_FORMAT = "2"
#: Parts of the package that no stage depends on.
NOT_IN_STAGES = ("llm", "sql_checks.py")

#: Files that a task has open when it writes a partitioned table; rows of further partitions are sorted.
OPEN_FILES = 8

PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _code_digest() -> str:
    h = hashlib.sha1()
    for base, dirs, files in sorted(os.walk(PACKAGE_DIR)):
        dirs[:] = sorted(set(dirs) - set(NOT_IN_STAGES))
        for f in sorted(set(files) - set(NOT_IN_STAGES)):
            if f.endswith((".py", ".sql")):
                p = os.path.join(base, f)
                h.update(os.path.relpath(p, PACKAGE_DIR).encode())
                with open(p, "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()


CODE_DIGEST = _code_digest()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local master (tests, a laptop) a fresh
    temporary folder is set; on a cluster the setting is required, since a
    machine-local folder is not shared between executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ratecraft-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def names_table(spark: SparkSession, names: Collection[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "name string").coalesce(1)


def changed_names(known: DataFrame, names: Collection[str]) -> tuple[list[str], bool]:
    """The ``names`` that ``known`` lacks, and whether ``known`` has others that are gone.

    Only what changed comes to the driver.
    """
    now = names_table(known.sparkSession, names).withColumn("now", F.lit(True))
    both = known.withColumn("known", F.lit(True)).join(now, "name", "full_outer")
    gone, new = F.count_if(F.col("now").isNull()), F.collect_list(F.when(F.col("known").isNull(), F.col("name")))
    changed = both.agg(gone.alias("gone"), new.alias("new")).first()
    return changed["new"], changed["gone"] > 0


@contextmanager
def open_files(spark: SparkSession, most: int = OPEN_FILES) -> Iterator[None]:
    """Let a task write to several partitions of a table at once instead of sorting its rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Workspace:
    """Named Parquet stages under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- construction -----------------------------------------------------
    @classmethod
    def for_inputs(cls, spark: SparkSession, kind: str, inputs: Sequence[str]) -> Workspace:
        """Workspace for one job kind over the given input paths."""
        h = hashlib.sha1()
        h.update(CODE_DIGEST.encode())
        h.update(kind.encode())
        probe = cls(spark, checkpoint_root(spark))
        for p in inputs:
            h.update(probe._fingerprint(p).encode())
        return cls(spark, f"{probe.root}/ratecraft/{kind}-{h.hexdigest()[:20]}")

    @classmethod
    def for_paths(cls, spark: SparkSession, kind: str, inputs: Sequence[str]) -> Workspace:
        """Workspace keyed by input locations only, for tables that grow as inputs grow
        (logs, current tables, stream state)."""
        h = hashlib.sha1()
        h.update(STATE_FORMAT.encode())
        h.update(kind.encode())
        probe = cls(spark, checkpoint_root(spark))
        for p in inputs:
            fs, path = probe._fs(p)
            h.update(fs.makeQualified(path).toString().encode())
        return cls(spark, f"{probe.root}/ratecraft/{kind}-{h.hexdigest()[:20]}")

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def files(self, path: str) -> dict[str, str]:
        """The files of a table as they are now: path by a name of path, size and modification time."""
        fs, p = self._fs(path)
        found, files = {}, fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            file = status.getPath()
            if not file.getName().startswith(("_", ".")):
                found[f"{file}:{status.getLen()}:{status.getModificationTime()}"] = file.toString()
        return found

    def _fingerprint(self, path: str) -> str:
        fs, p = self._fs(path)
        qualified = fs.makeQualified(p).toString()
        if not fs.exists(p):
            return f"{qualified}:missing"
        return "\n".join([qualified, *sorted(self.files(path))])

    # -- stages -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def finished(self, name: str) -> str | None:
        """Path of the finished attempt of a stage, or None."""
        fs, p = self._fs(self.path(name))
        if not fs.exists(p):
            return None
        attempts = sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())
        for a in attempts:
            if fs.exists(self._Path(f"{a}/_SUCCESS")):
                return a
        return None

    def children(self, name: str) -> list[str]:
        """Names of the stages directly under ``name`` (such as ``name/epoch=...``)."""
        fs, p = self._fs(self.path(name))
        if not fs.exists(p):
            return []
        return sorted(
            f"{name}/{s.getPath().getName()}" for s in fs.listStatus(p) if s.isDirectory()
        )

    def finished_children(self, name: str) -> list[str]:
        """Finished attempt paths of the stages under ``name``, in name order."""
        out = []
        for child in self.children(name):
            done = self.finished(child)
            if done is not None:
                out.append(done)
        return out

    def read(self, name: str) -> DataFrame:
        done = self.finished(name)
        if done is None:
            raise FileNotFoundError(f"stage {name} has not been written under {self.root}")
        return self.spark.read.parquet(done)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the finished stage, or build, write and then read it.

        Columns in ``partition_by`` should have few values: a task keeps a file open for
        each, so that its rows need no sorting.
        """
        done = self.finished(name)
        if done is None:
            target = f"{self.path(name)}/{uuid.uuid4().hex}"
            writer = build().write.mode("errorifexists")
            if partition_by:
                with open_files(self.spark):
                    writer.partitionBy(*partition_by).parquet(target)
            else:
                writer.parquet(target)
            done = target
        return self.spark.read.parquet(done)
