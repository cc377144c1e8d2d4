"""Line parsing and pool lookup on hand-written odd lines."""

import pytest

from cachelens.functions.timeparse import wall_clock_to_epoch
from cachelens.sources.capture import parse_lines
from cachelens.sources.pools import assign_pools, assign_pools_substring, pool_members
from tests.helpers import lines_frame

LINES = [
    "1778500000.123456 10.20.1.11:11211 10.30.1.7:40512 set item:1 1 300 1053 STORED 0 0 684042934",
    "1778500001.5 10.20.1.11:11211 10.30.1.7:40512 GET item:1 0 0 0 VALUE 3000000000 1053 684042934",
    "1778500002.1 10.20.1.11:11211 10.30.1.7:40512 GETS item:1 0 0 0 VALUE 1 1053 684042934",
    "1778500003.0 10.20.1.11:11211 10.30.1.7:40512 set item:2 1 abc 5 STORED 0 0 7   ",
    "1778500003.0 10.20.1.11:11211 10.30.1.7:40512 set item:2 1 +60 5 STORED 0 0 7",
    "1778500004.0 10.20.1.11 10.30.1.7:x1 stats - 0 0 0 OK 0 0 -1",
    "1778500005.0  10.20.1.11:11211 10.30.1.7:40512 get item:3 0 0 0 END 0 0 -1",
    "NaN 10.20.1.11:11211 10.30.1.7:40512 get item:3 0 0 0 END 0 0 -1",
    "# capture restarted on 10.20.4.22 buffer overflow 2756 packets dropped since last report",
    "1778500006.0 10.20.1.11:11211 10.30.1.7:40512 get",
    "",
    "1778500007.0 10.20.1.11:11211 10.30.1.7:40512 set big 0 0 5000000 STORED 0 0 1",
    "1778500008.0 10.20.9.9:11211 10.30.9.5:40000 get c 0 0 0 END 0 0 -1",
]


@pytest.fixture(scope="module")
def parsed(spark):
    return {r.line_id: r for r in parse_lines(lines_frame(spark, LINES)).collect()}


def test_reasons(parsed):
    reasons = [parsed[i + 1].reason for i in range(len(LINES))]
    assert reasons == ["ok", "ok", "ok", "ok", "ok", "ok", "ok", "bad_time", "bad_time", "short",
                       "short", "too_long", "ok"]


def test_fields(parsed):
    r = parsed[1]
    assert (r.time, r.command, r.flag, r.expire, r.len, r.value, r.key, r.result) == (
        1778500000.123456, "set", 1, 300, 1053, 684042934, "item:1", "STORED")
    # get flags are read as 32-bit integers: out of range becomes 0
    assert parsed[2].command == "get" and parsed[2].flag == 0 and parsed[2].len == 1053
    # raw GETS is not a known token: no key, result or length, but stored as gets
    assert (parsed[3].command, parsed[3].key, parsed[3].result, parsed[3].len) == ("gets", "", "", 0)
    assert parsed[4].expire == 0 and parsed[5].expire == 60
    r = parsed[6]
    assert (r.serverIp, r.serverPort, r.clientIp, r.clientPort, r.key) == ("10.20.1.11", 0, "10.30.1.7", 0, "")
    # a doubled space shifts the tokens: the server is empty, the client lands in the command
    assert parsed[7].server == "" and parsed[7].command == "10.30.1.7:40512" and parsed[7].key == ""


def test_pool_members(spark):
    pool_file = spark.createDataFrame([
        (1, "# comment line"), (2, ""), (3, "  catalog 10.20.1.11:11211,10.20.1.12:11211,  "),
        (4, "orphan_pool"), (5, "reco 10.20.7.11:11211,,10.20.7.12:11211 ,"),
        (6, "price\t10.20.3.24:11211,"), (7, "front 10.20.1.11:11211,\r"),
        (8, "web 10.30.9.5:0,"),
    ], "line_no bigint, line string")
    got = sorted(tuple(r) for r in pool_members(pool_file).collect())
    assert got == sorted([
        (1, "#", "comment line"), (3, "catalog", "10.20.1.11:11211"), (3, "catalog", "10.20.1.12:11211"),
        (5, "reco", "10.20.7.11:11211"), (5, "reco", "10.20.7.12:11211"), (7, "front", "10.20.1.11:11211"),
        (8, "web", "10.30.9.5:0"),
    ])
    parsed = parse_lines(lines_frame(spark, LINES)).where("reason = 'ok'")
    pools = {r.line_id: r.poolName for r in assign_pools(parsed, pool_members(pool_file)).collect()}
    assert pools[1] == "catalog"          # earliest line wins a member listed twice
    assert pools[6] == "default"          # no port: no server match, client unknown
    assert pools[13] == "web"             # client IP fallback
    sub = {r.line_id: r.poolName for r in assign_pools_substring(parsed, pool_file).collect()}
    assert sub[1] == "catalog" and sub[13] == "web"
    assert sub[7] == "#"                  # an empty server token is inside every member list


def test_wall_clock_bounds():
    assert wall_clock_to_epoch("2026/05/11 06:00:00") == 1778479200.0
    assert wall_clock_to_epoch(None) is None
    with pytest.raises(ValueError):
        wall_clock_to_epoch("2026/13/11 06:00:00")
