"""Column names, command classes and the per-key order of the access log."""

from pyspark.sql import types as T

# Columns of the typed access log, in order.
LOG_COLUMNS = [
    "line_id", "time", "poolName", "serverIp", "serverPort", "clientIp",
    "clientPort", "command", "flag", "expire", "len", "value", "key", "result",
]

# Columns of the log without the row identifier (the original table shape).
VALUE_COLUMNS = LOG_COLUMNS[1:]

LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("poolName", T.StringType()),
    T.StructField("serverIp", T.StringType()),
    T.StructField("serverPort", T.IntegerType()),
    T.StructField("clientIp", T.StringType()),
    T.StructField("clientPort", T.IntegerType()),
    T.StructField("command", T.StringType()),
    T.StructField("flag", T.LongType()),
    T.StructField("expire", T.LongType()),
    T.StructField("len", T.IntegerType()),
    T.StructField("value", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("result", T.StringType()),
])

# The stored log table also has the place of each line, and is partitioned by hour.
STORED_SCHEMA = T.StructType([
    *LOG_SCHEMA,
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("hour", T.LongType()),
])

CAPTURE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Raw command tokens, case-exact, that decide which tokens hold which field.
GET_TOKENS = ["get", "GET", "gets"]
SET_TOKENS = ["set", "SET", "add", "ADD", "replace", "append", "prepend", "cas"]
OTHER_KNOWN_TOKENS = ["delete", "DELETE", "incr", "decr", "touch"]
KNOWN_TOKENS = GET_TOKENS + SET_TOKENS + OTHER_KNOWN_TOKENS

# Lower-case command prefixes of the commands that write a new value.
UPDATE_PREFIXES = ["set", "add", "incr", "decr", "cas", "replace"]

# Classes reported by the command-class counter, each a command prefix.
PREFIX_CLASSES = ["get", "set", "add", "replace", "cas", "delete", "incr",
                  "decr", "touch", "stats"]

# Total order of one key's rows; rows equal on all of these are interchangeable.
ORDER_COLUMNS = ["time", "command", "result", "len", "value", "expire"]

# Largest value length kept at load time: 4 MiB.
MAX_VALUE_LEN = 4 * 1024 * 1024

# Line-shape rule: a usable line has at least this many space-separated tokens.
MIN_TOKENS = 12

# Largest key the memcached protocol allows.
PROTOCOL_KEY_LIMIT = 250

# Default expire histogram bounds: 30 days; larger values are absolute times.
MAX_RELATIVE_EXPIRE = 2592000
