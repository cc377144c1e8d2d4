"""Readers for the tables of a capture folder.

A capture folder holds one Parquet table per name: ``capture_lines``,
``capture_files``, ``pool_file`` and ``export_store``. The typed access log is
derived from the first and the pool file on every read, so the work of every
job grows with the captured lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachelens.functions.columns import int_token
from cachelens.schema import LOG_COLUMNS, STORED_SCHEMA
from cachelens.sources.capture import kept, parse_lines, spread, tokens
from cachelens.sources.pools import assign_pools, pool_members


def table_path(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def capture_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "capture_lines")


def pool_file(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pool_file")


def capture_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "capture_files")


def export_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_store")


def typed_log(lines: DataFrame, pools: DataFrame, keep_location: bool = False, failfast: bool = False) -> DataFrame:
    """Kept capture lines as the typed access log, tagged with pools.

    With ``failfast`` a line with a bad time or address fails the load.

    With ``keep_location`` the ``file_id`` and ``line_no`` of every row stay.
    """
    rows = assign_pools(kept(parse_lines(spread(lines)), failfast), pool_members(pools))
    cols = list(LOG_COLUMNS)
    if keep_location:
        cols = cols[:1] + ["file_id", "line_no"] + cols[1:]
    return rows.select(*cols)


def access_log(spark: SparkSession, root: str, keep_location: bool = False,
               hours_of: tuple[float | None, float | None] = (None, None)) -> DataFrame:
    """The typed access log of a capture folder, read from its materialized copy.

    Parsing is CPU-heavy and most analyses read the log along several plan
    branches, so the log is parsed once per session and input version,
    written as Parquet partitioned by hour under the shared folder, and read
    back with column pruning and pushed-down filters (see
    :func:`materialized_log`). ``hours_of`` names a first and last time, in epoch
    seconds; only the hours that touch this span are read.
    """
    return materialized_log(spark, root, keep_location, hours_of)


def parsed_access_log(spark: SparkSession, root: str, keep_location: bool = False) -> DataFrame:
    """The typed access log parsed straight from the capture lines, without materializing."""
    return typed_log(capture_lines(spark, root), pool_file(spark, root), keep_location)


def session_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows, without pools, of the capture whose clients renew values with touch.

    Unlike in the access log, ``expire`` also has the new expire time of a touch.
    """
    lines = read_table(spark, root, "session_lines").select(
        "line_id", F.lit(0).cast("bigint").alias("file_id"), F.col("line_id").alias("line_no"), "line")
    renewed = int_token(F.get(tokens(F.col("line")), 6))
    return kept(parse_lines(spread(lines))).withColumn(
        "expire", F.when(F.col("command") == "touch", renewed).otherwise(F.col("expire")))


# A session setting: the folder of log tables that outlive the session.
LOG_DIR_SETTING = "spark.cachelens.log.dir"

# (application id, folder, lasting folder, input fingerprint) -> base folder and folders of the materialized log
_MATERIALIZED: dict = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of every data file under ``path``; changes when the input does."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(path, True)
    out = []
    while it.hasNext():
        st = it.next()
        if not st.getPath().getName().startswith(("_", ".")):
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def materialized_log(spark: SparkSession, root: str, keep_location: bool = False,
                     hours_of: tuple[float | None, float | None] = (None, None)) -> DataFrame:
    """Parse a capture folder once per session and input version; read the stored table.

    The stored table lives in a fresh folder under the shared folder
    (``spark.checkpoint.dir``), so executors on any machine can read it, and
    its lineage starts at the Parquet files rather than at the parser. Where the
    session sets ``spark.cachelens.log.dir``, the table is kept there for later
    sessions, which parse only the files that came since.
    """
    from cachelens.operators.ingest import STORED_COLUMNS, write_log
    from cachelens.operators.lasting import lasting_log
    from cachelens.session import new_output_dir
    root = root.rstrip("/")
    files, pool_version = _fingerprint(spark, table_path(root, "capture_lines")), _fingerprint(spark, table_path(root, "pool_file"))
    lasting = spark.conf.get(LOG_DIR_SETTING, None)
    key = (spark.sparkContext.applicationId, root, lasting, files, pool_version)
    if key not in _MATERIALIZED:
        if lasting and files:
            _MATERIALIZED[key] = lasting_log(spark, lasting, root, list(files), pool_file(spark, root), pool_version)
        else:
            path = new_output_dir(spark, "typed_log")
            write_log(typed_log(capture_lines(spark, root), pool_file(spark, root), True).select(*STORED_COLUMNS), path)
            _MATERIALIZED[key] = path, [path]
    base, paths = _MATERIALIZED[key]
    cols = list(LOG_COLUMNS)
    if keep_location:
        cols = cols[:1] + ["file_id", "line_no"] + cols[1:]
    log = spark.read.schema(STORED_SCHEMA).option("basePath", base).parquet(*paths)
    first, last = hours_of
    if first is not None:
        log = log.where(F.col("hour") > F.lit(int(first // 1) - 3600))
    if last is not None:
        log = log.where(F.col("hour") <= F.lit(int(last // 1)))
    return log.select(*cols)
