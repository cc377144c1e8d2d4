"""Export through a user's writer when tasks fail; the failures are made by the test."""

import os
import subprocess
import sys

import pytest

from cachelens.operators.export import FolderTarget, export_to_writer
from tests.helpers import log_frame, norm

SCRIPT = """
import os, sys
from pyspark.sql import SparkSession
from cachelens.operators.export import FolderTarget, export_to_writer
from tests.helpers import log_frame

class FailsOnce(FolderTarget):
    def open(self, part, schema):
        writer, put = super().open(part, schema), None
        put = writer.write_batch
        def write_batch(rows):
            put(rows)
            if not os.path.exists(self.path + "/failed"):
                open(self.path + "/failed", "w").close()
                raise OSError("connection lost")
        writer.write_batch = write_batch
        return writer

spark = SparkSession.builder.master("local[3,2]").config("spark.ui.enabled", "false").getOrCreate()
log = log_frame(spark, [(i // 2, "get", f"k{i % 7}", 0, 0, 0, "END") for i in range(100)]).repartition(5)
target = FailsOnce(sys.argv[1])
assert export_to_writer(log, target)
rows = target.read(spark)
print(os.path.exists(sys.argv[1] + "/failed"), rows.count(), rows.select("line_id").distinct().count())
"""


def test_a_task_that_runs_again_adds_no_row_twice(tmp_path):
    (tmp_path / "parts").mkdir()
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path)], capture_output=True, text=True, timeout=300,
                          env={**os.environ, "PYTHONPATH": os.pathsep.join([os.getcwd(), *sys.path])}, cwd=os.getcwd())
    assert done.stdout.split()[-3:] == ["True", "100", "100"], done.stderr[-3000:]


class Broken(FolderTarget):
    def open(self, part, schema):
        if "-1-" in part:
            raise OSError("no connection")
        return super().open(part, schema)


def test_a_failed_export_adds_nothing(spark, tmp_path):
    log = log_frame(spark, [(i, "get", f"k{i % 3}", 0, 0, 0, "END") for i in range(20)]).repartition(4)
    path = str(tmp_path)
    assert not export_to_writer(log, FolderTarget(path), key="nothing") and not os.listdir(path)
    assert export_to_writer(log, FolderTarget(path), key="k1")
    with pytest.raises(Exception, match="no connection"):
        export_to_writer(log, Broken(path))
    assert norm(FolderTarget(path).read(spark).toPandas()).equals(norm(log.where("key = 'k1'").toPandas()))
