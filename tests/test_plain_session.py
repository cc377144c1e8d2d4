"""Jobs in a session that was started without any settings of this library."""

import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from cachelens.plans import counters
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("gets", counters.stats(spark, {root!r}).first()["gets"])
"""


def test_jobs_need_no_settings(small_root):
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=small_root)], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split()[-1]) > 0
