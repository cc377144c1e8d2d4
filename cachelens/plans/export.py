"""Export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators.export import EXPORT_COLUMNS, FolderTarget, export_keyed, keyed_rows, write_merged
from cachelens.operators.export import export_to_writer as send
from cachelens.plans.log_sql import LOG_SELECT, with_log
from cachelens.session import new_output_dir
from cachelens.sources.tables import access_log, export_store


def keyed_export(spark: SparkSession, root: str, pool="all", key="all") -> DataFrame:
    """Export filtered rows to a new keyed table and read it back."""
    target = new_output_dir(spark, "keyed_export")
    log = access_log(spark, root)
    if export_keyed(log, target, pool, key):
        return spark.read.parquet(target)
    return keyed_rows(log.limit(0), pool, key)


def keyed_export_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the new export into the stored export table; written as a new version."""
    target = new_output_dir(spark, "keyed_export_merge")
    exported = keyed_rows(access_log(spark, root))
    return write_merged(spark, export_store(spark, root), exported, target).select(
        *EXPORT_COLUMNS, "put_ts")


def export_to_writer(spark: SparkSession, root: str, pool: str = "all", key: str = "all") -> DataFrame:
    """The selected rows after their export to an append-only store."""
    log, target = access_log(spark, root), FolderTarget(new_output_dir(spark, "export_to_writer"))
    return target.read(spark) if send(log, target, pool, key) else log.limit(0)


EXPORT_TO_WRITER_SQL = with_log(f"SELECT {LOG_SELECT} FROM cache_log")
