"""Loading a time window of an archive of text files."""

import os
import pathlib

import pytest

from cachelens.sources.textfiles import load_capture_window


def line(time, key):
    return f"{time} 10.0.0.1:11211 10.1.0.1:40000 get {key} 0 0 0 END 0 0 -1\n"


def test_only_files_of_the_window_are_opened(spark, tmp_path):
    for hour in range(4):  # made-up captures; a line of hour 1 was written late into the file of hour 3
        late = line(4000, "late") if hour == 3 else ""
        (tmp_path / f"hour {hour}.log").write_text(line(hour * 3600, f"a{hour}") + late + line(hour * 3600 + 3599.5, f"b{hour}") + "cut short\n")
    (tmp_path / "empty.log").write_text("")
    pools = tmp_path / "pools.txt"
    pools.write_text("shop 10.0.0.1:11211,\n")

    def load(start, end):
        return load_capture_window(spark, f"{tmp_path}/*.log", str(pools), f"{tmp_path}/ranges", start, end)

    got = load("1970/01/01 01:00:00", "1970/01/01 01:59:59")
    assert sorted((pathlib.Path(r.file).name, r.key, r.poolName) for r in got.collect()) == [("hour%201.log", "a1", "shop"), ("hour%203.log", "late", "shop")]
    assert {os.path.basename(f) for f in got.inputFiles()} >= {"hour%201.log", "hour%203.log"}
    assert not {"hour%200.log", "hour%202.log"} & {os.path.basename(f) for f in got.inputFiles()}
    (tmp_path / "hour 5.log").write_text(line(5000, "added"))
    assert load("1970/01/01 01:10:00", "1970/01/01 01:30:00").count() == 1
    assert load(None, None).count() == 10 and load("1980/01/01 00:00:00", None).count() == 0
    with pytest.raises(ValueError):
        load("yesterday", None)
