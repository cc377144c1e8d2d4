"""A typed log table that outlives its session: each input file is parsed once, by whichever session needs it first.

State lies under one folder for each capture folder and version of its pool file:

* ``log/run=<id>/hour=<h>/`` has the typed rows of the files that one run parsed;
* ``manifest/run=<id>/`` names these files, with size and time of change, and is written after the rows.

A query takes committed runs whose files are all still as they were, no file twice, and parses the
files that no such run covers. So two sessions may fill the table at the same time, and a
replaced file is parsed anew, together with those of its run.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators.incremental import committed_children
from cachelens.operators.ingest import STORED_COLUMNS, parse_with_pools, write_log
from cachelens.schema import CAPTURE_LINES_SCHEMA


def lasting_log(spark: SparkSession, folder: str, root: str, files: list, pools: DataFrame, pool_version: tuple) -> tuple[str, list]:
    """The base folder, and the folders in it with the typed rows of ``files``, after parsing those that no earlier run has parsed.

    ``files`` are (path, size, time of change) of the capture lines below ``root``.
    """
    base = f"{folder.rstrip('/')}/{hashlib.sha256(repr((root, pool_version)).encode()).hexdigest()}"
    missing, taken = set(files), []
    runs = committed_children(spark, f"{base}/manifest", "run=")
    parsed: dict = {}
    if runs:
        listed = spark.read.option("basePath", f"{base}/manifest").parquet(*[f"{base}/manifest/run={r}" for r in runs])
        for r in listed.select("run", "path", "size", "changed").collect():  # one row per input file, as in ``files``
            parsed.setdefault(r.run, set()).add((r.path, r.size, r.changed))
    for run, has in sorted(parsed.items(), key=lambda item: (-len(item[1]), item[0])):
        if has <= missing:
            missing -= has
            taken.append(run)
    if missing:
        run = f"r{uuid.uuid4().hex}"
        lines = spark.read.schema(CAPTURE_LINES_SCHEMA).parquet(*sorted(path for path, _, _ in missing))
        write_log(parse_with_pools(lines, pools)[0].select(*STORED_COLUMNS), f"{base}/log/run={run}")
        spark.createDataFrame(sorted(missing), "path string, size bigint, changed bigint").coalesce(1).write.parquet(
            f"{base}/manifest/run={run}")
        taken.append(run)
    return f"{base}/log", [f"{base}/log/run={run}" for run in taken]
