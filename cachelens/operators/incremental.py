"""Incremental loading of capture files into the typed log, exactly once per file.

State lives under one folder:

* ``log/run=<id>/hour=<h>/`` — typed rows written by load run ``<id>``;
* ``manifest/run=<id>/`` — the file ids that run loaded, written only after
  its rows. A run counts as committed once its manifest folder carries the
  ``_SUCCESS`` marker.

Readers see the rows of committed runs only, so a run stopped anywhere
leaves no visible rows, and the next run loads its files again. A file is
loadable when it has closed and has arrived by ``as_of``; files already
named by a committed manifest are skipped, and still-open files wait.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachelens.operators.ingest import STORED_COLUMNS, parse_with_pools, write_log
from cachelens.operators.joins import bounded_broadcast
from cachelens.schema import LOG_COLUMNS, STORED_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_children(spark: SparkSession, base: str, prefix: str) -> list:
    """Names after ``prefix`` of the sub-folders of ``base`` that hold a ``_SUCCESS`` marker."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(name[len(prefix):])
    return sorted(out)


class IncrementalLog:
    """A typed log table filled file by file from the capture manifest."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.log_dir = f"{self.state_dir}/log"
        self.manifest_dir = f"{self.state_dir}/manifest"

    def committed_runs(self) -> list:
        return committed_children(self.spark, self.manifest_dir, "run=")

    def loaded_files(self) -> DataFrame:
        runs = self.committed_runs()
        if not runs:
            return self.spark.createDataFrame([], "file_id bigint")
        paths = [f"{self.manifest_dir}/run={r}" for r in runs]
        return self.spark.read.parquet(*paths).select("file_id")

    def table(self, keep_location: bool = False) -> DataFrame:
        """The rows of all committed runs."""
        runs = self.committed_runs()
        cols = STORED_COLUMNS if keep_location else LOG_COLUMNS
        if not runs:
            from cachelens.schema import LOG_SCHEMA
            return self.spark.createDataFrame([], LOG_SCHEMA).select(*LOG_COLUMNS)
        paths = [f"{self.log_dir}/run={r}" for r in runs]
        return self.spark.read.schema(STORED_SCHEMA).option("basePath", self.log_dir).parquet(*paths).select(*cols)

    def pending_files(self, files: DataFrame, as_of=None) -> DataFrame:
        """Closed files arrived by ``as_of`` (default: the latest arrival) and not yet loaded."""
        if as_of is None:
            as_of = files.agg(F.max("arrived_at")).first()[0]
        ready = files.where(F.col("closed_at").isNotNull() & (F.col("arrived_at") <= F.lit(as_of)))
        return ready.select("file_id").join(self.loaded_files(), "file_id", "left_anti")

    def load(self, lines: DataFrame, files: DataFrame, pools: DataFrame, as_of=None,
             stop_before_commit: bool = False, max_broadcast_files: int = 1_000_000) -> str | None:
        """Load pending files as one run; returns the run id, or None when nothing was pending.

        ``stop_before_commit`` writes the rows and stops without the manifest,
        as a run killed at that point would.
        """
        pending = self.pending_files(files, as_of)
        if pending.isEmpty():
            return None
        run = uuid.uuid4().hex
        ids = bounded_broadcast(pending, max_broadcast_files)
        chosen = lines.join(ids, "file_id", "left_semi")
        typed, _ = parse_with_pools(chosen, pools)
        write_log(typed, f"{self.log_dir}/run={run}")
        if stop_before_commit:
            return None
        # The manifest names exactly the files whose rows were just written.
        ids.coalesce(1).write.parquet(f"{self.manifest_dir}/run={run}")
        return run
