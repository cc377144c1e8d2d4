"""Keyed export of parsed rows, upsert into a keyed store, and export through a writer of the user.

The row key is the row's time printed as Spark prints a DOUBLE; every other
column is stored as text. Within one export the row with the greatest
``line_id`` wins a row key (a partial ``max_by`` aggregate, so a hot row key
is reduced map-side).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from cachelens.operators.filters import pool_key_filter
from cachelens.schema import VALUE_COLUMNS

EXPORT_COLUMNS = ["rowkey"] + VALUE_COLUMNS


def keyed_rows(log: DataFrame, pool="all", key="all") -> DataFrame:
    """One row per row key of the selected rows, all columns as strings."""
    rows = log.where(pool_key_filter(pool, key))
    others = [c for c in VALUE_COLUMNS if c != "time"]
    latest = rows.groupBy(F.col("time").cast("string").alias("rowkey")).agg(
        F.max_by(F.struct(*others), F.col("line_id")).alias("r"))
    return latest.select("rowkey", F.col("rowkey").alias("time"), *[F.col("r")[c].cast("string").alias(c) for c in others])


def write_keyed(rows: DataFrame, target: str) -> None:
    """Write keyed rows as a new table at ``target``.

    Each row has a time of its own, printed twice, which Zstandard stores in far less space than Spark's default codec.
    """
    rows.write.mode("errorifexists").option("compression", "zstd").parquet(target)


def export_keyed(log: DataFrame, target: str, pool="all", key="all") -> bool:
    """Write the keyed rows to ``target`` (created when missing); nothing when no row passes.

    Returns whether anything was written.
    """
    if log.where(pool_key_filter(pool, key)).isEmpty():
        return False
    write_keyed(keyed_rows(log, pool, key), target)
    return True


def merge_keyed(store: DataFrame, exported: DataFrame, merge_time=None) -> DataFrame:
    """The store after an upsert: exported rows replace or join stored rows by row key.

    Stored rows whose key is not exported stay unchanged (nulls and put_ts
    included); exported rows get ``put_ts`` = the merge time.
    """
    ts = F.current_timestamp() if merge_time is None else F.lit(merge_time).cast("timestamp")
    kept = store.join(exported.select("rowkey"), "rowkey", "left_anti")
    fresh = exported.select(*EXPORT_COLUMNS, ts.alias("put_ts"))
    return kept.select(*EXPORT_COLUMNS, "put_ts").unionByName(fresh)


def write_merged(spark: SparkSession, store: DataFrame, exported: DataFrame, target: str,
                 merge_time=None) -> DataFrame:
    """Write the merged store as a new table version at ``target`` and return it."""
    write_keyed(merge_keyed(store, exported, merge_time), target)
    return spark.read.parquet(target)


class FolderTarget:
    """An append-only store in a folder: one Parquet file per part, and a list of parts per export.

    Only listed parts belong to the store. A target of another kind, such as a
    client library's, needs the same three methods; its objects are sent to the tasks.
    """

    def __init__(self, path: str):
        self.path = path

    def _file(self, name: str):
        system, path = fs.FileSystem.from_uri(self.path) if ":" in self.path else (fs.LocalFileSystem(), self.path)
        system.create_dir(f"{path}/{name.rpartition('/')[0]}", recursive=True)
        return system.open_output_stream(f"{path}/{name}")

    def open(self, part: str, schema: pa.Schema):
        """A connection that takes the rows of one part: ``write_batch(rows)`` and ``close()``."""
        return pq.ParquetWriter(self._file(f"parts/{part}.parquet"), schema)

    def publish(self, export: str, parts: list[str]) -> None:
        """Add parts to the store, all at once."""
        with self._file(f"exports/{export}.txt") as listed:
            listed.write("".join(f"{part}\n" for part in parts).encode())

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of the store."""
        parts = [r.value for r in spark.read.text(f"{self.path}/exports").collect()]
        return spark.read.parquet(*[f"{self.path}/parts/{part}.parquet" for part in parts])


@dataclass
class _Written(WriterCommitMessage):
    part: str


class _Export(DataSourceArrowWriter):
    def __init__(self, target, export: str):
        self.target, self.export = target, export

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        task = TaskContext.get()
        part, connection = f"{self.export}-{task.partitionId()}-{task.taskAttemptId()}", None
        try:
            for rows in batches:
                connection = connection or self.target.open(part, rows.schema)
                connection.write_batch(rows)
        finally:
            if connection is not None:
                connection.close()
        return _Written(part if connection is not None else "")

    def commit(self, messages: list) -> None:
        self.target.publish(self.export, [m.part for m in messages if m.part])

    def abort(self, messages: list) -> None:
        """Parts of a failed export are never published."""


def export_to_writer(log: DataFrame, target, pool="all", key="all") -> bool:
    """Send the selected rows to an outside store, each once; returns whether there were any.

    Each task opens one connection and writes a part of its own. Spark tells
    which tasks succeeded, and only their parts are published, in one step at
    the end: what a failed task or a second copy of it wrote never counts, and
    an export that fails adds nothing.
    """
    rows, export = log.where(pool_key_filter(pool, key)), uuid.uuid4().hex
    if rows.isEmpty():
        return False

    class Export(DataSource):
        @classmethod
        def name(cls) -> str:
            return f"export_{export}"

        def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
            return _Export(target, export)

    log.sparkSession.dataSource.register(Export)
    rows.write.format(Export.name()).mode("append").save()
    return True
