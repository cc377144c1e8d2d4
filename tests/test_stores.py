"""Lost stores and outdated values on hand-made logs."""

from cachelens.operators import stores
from tests.test_value_lives import log, rows

# Made-up lines. Lost stores: a returns value 8 though 7 was stored; b returns a value after its delete.
# No proof: c was counted up, d was appended to, e was never seen before.
LOSS = """10 10.0.0.1:1 10.1.0.1:4 set a 0 0 5 STORED 0 0 7
11 10.0.0.1:1 10.1.0.1:4 get a 0 0 0 VALUE 0 5 7
12 10.0.0.1:1 10.1.0.1:4 get a 0 0 0 VALUE 0 5 8
13 10.0.0.1:1 10.1.0.1:4 get a 0 0 0 VALUE 0 5 8
10 10.0.0.1:1 10.1.0.1:4 set b 0 0 5 STORED 0 0 7
11 10.0.0.1:1 10.1.0.1:4 delete b 0 0 0 DELETED 0 0 -1
12 10.0.0.1:1 10.1.0.1:4 get b 0 0 0 VALUE 0 5 7
10 10.0.0.1:1 10.1.0.1:4 set c 0 0 1 STORED 0 0 7
11 10.0.0.1:1 10.1.0.1:4 incr c 0 0 0 2 0 0 -1
12 10.0.0.1:1 10.1.0.1:4 get c 0 0 0 VALUE 0 1 9
10 10.0.0.1:1 10.1.0.1:4 append d 0 0 5 STORED 0 0 7
11 10.0.0.1:1 10.1.0.1:4 get d 0 0 0 VALUE 0 9 9
11 10.0.0.2:1 10.1.0.1:4 get e 0 0 0 END 0 0 -1
12 10.0.0.2:1 10.1.0.1:4 get e 0 0 0 VALUE 0 9 9""".splitlines()

# Made-up lines. The first client misses k, the second stores 8 and 9 and deletes, someone stores 7, and the first
# client stores 7, which is read twice. Its next store follows no miss. The miss of m is followed by its own value only.
REFILLS = """10 10.0.0.1:1 10.1.0.1:4 get k 0 0 0 END 0 0 -1
11 10.0.0.1:1 10.1.0.2:4 set k 0 0 5 STORED 0 0 8
12 10.0.0.1:1 10.1.0.2:4 set k 0 0 5 STORED 0 0 9
13 10.0.0.1:1 10.1.0.2:4 delete k 0 0 0 DELETED 0 0 -1
14 10.0.0.1:1 10.1.0.3:4 set k 0 0 5 STORED 0 0 7
15 10.0.0.1:1 10.1.0.1:4 set k 0 0 5 STORED 0 0 7
16 10.0.0.1:1 10.1.0.2:4 get k 0 0 0 VALUE 0 5 7
17 10.0.0.1:1 10.1.0.2:4 get k 0 0 0 VALUE 0 5 7
18 10.0.0.1:1 10.1.0.1:4 set k 0 0 5 STORED 0 0 6
19 10.0.0.1:1 10.1.0.2:4 get k 0 0 0 VALUE 0 5 6
10 10.0.0.1:1 10.1.0.1:4 get m 0 0 0 END 0 0 -1
11 10.0.0.1:1 10.1.0.2:4 set m 0 0 5 STORED 0 0 7
12 10.0.0.1:1 10.1.0.1:4 set m 0 0 5 STORED 0 0 7""".splitlines()


def test_capture_loss(spark):
    found = rows(stores.capture_loss(log(spark, LOSS)).drop("hour"))
    assert found == [("10.0.0.1", 1, 4, 6, 2, 2 / 6), ("10.0.0.2", 1, 0, 1, 0, None)]


def test_stale_refills(spark):
    for bucket_seconds in (1.0, 100.0):
        assert rows(stores.stale_refills(log(spark, REFILLS), bucket_seconds)) == [
            (6, "default", "10.0.0.1", 1, "k", "10.1.0.1", 3, 5.0, 2)]
