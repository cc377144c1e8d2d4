"""Reference SQL (DuckDB) that parses capture lines into the typed access log.

``LOG_CTES`` is the text of a ``WITH`` list ending in ``cache_log`` (the kept
rows) and ``parsed_lines`` (every line with its reason); reference statements
of the jobs append their own CTEs and final SELECT.
"""

_BLANKS = "' ' || chr(9) || chr(13) || chr(10)"


def _int(tok: str, kind: str) -> str:
    return (f"(CASE WHEN regexp_full_match({tok}, '[+-]?[0-9]+') "
            f"THEN coalesce(try_cast({tok} AS {kind}), 0) ELSE 0 END)")


def _port(tok: str) -> str:
    return (f"(CASE WHEN strpos({tok}, ':') > 0 "
            f"THEN {_int(f'substr({tok}, strpos({tok}, chr(58)) + 1)', 'INTEGER')} ELSE 0 END)")


def _in(tok: str, words) -> str:
    return f"{tok} IN (" + ", ".join(f"'{w}'" for w in words) + ")"


_GET = ["get", "GET", "gets"]
_SET = ["set", "SET", "add", "ADD", "replace", "append", "prepend", "cas"]
_KNOWN = _GET + _SET + ["delete", "DELETE", "incr", "decr", "touch"]

LOG_CTES = f"""
pool_trim AS (SELECT line_no, trim(line, {_BLANKS}) AS l FROM pool_file),
pool_split AS (SELECT line_no, l, strpos(l, ' ') AS p FROM pool_trim),
pool_lines AS (
  SELECT line_no, trim(substr(l, 1, p - 1), {_BLANKS}) AS pool, substr(l, p + 1) AS members
  FROM pool_split
  WHERE p > 0 AND trim(substr(l, 1, p - 1), {_BLANKS}) <> '' AND trim(substr(l, p + 1), {_BLANKS}) <> ''),
pool_members AS (
  SELECT line_no, pool, trim(m, {_BLANKS}) AS member
  FROM (SELECT line_no, pool, unnest(string_split(members, ',')) AS m FROM pool_lines)
  WHERE trim(m, {_BLANKS}) <> ''),
srv_pool AS (SELECT member AS addr, arg_min(pool, line_no) AS sp FROM pool_members GROUP BY member),
cli_pool AS (SELECT split_part(member, ':', 1) AS ip, arg_min(pool, line_no) AS cp FROM pool_members GROUP BY 1),
tok AS (SELECT line_id, file_id, line_no, line, string_split(rtrim(line, ' '), ' ') AS t FROM capture_lines),
fields AS (
  SELECT line_id, file_id, line_no, line, t,
    {_in('t[4]', _GET)} AS g, {_in('t[4]', _SET)} AS s, {_in('t[4]', _KNOWN)} AS kn,
    CASE WHEN regexp_full_match(t[1], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN try_cast(t[1] AS DOUBLE) END AS t0
  FROM tok),
typed AS (
  SELECT line_id, file_id, line_no, line, len(t) AS ntok, t0, t[2] AS server,
    split_part(t[2], ':', 1) AS "serverIp", {_port('t[2]')} AS "serverPort",
    split_part(t[3], ':', 1) AS "clientIp", {_port('t[3]')} AS "clientPort",
    lower(t[4]) AS command,
    CAST(CASE WHEN g THEN {_int('t[10]', 'INTEGER')} WHEN s THEN {_int('t[6]', 'BIGINT')} ELSE 0 END AS BIGINT) AS flag,
    CAST(CASE WHEN s THEN {_int('t[7]', 'BIGINT')} ELSE 0 END AS BIGINT) AS expire,
    CAST(CASE WHEN g THEN {_int('t[11]', 'INTEGER')} WHEN s THEN {_int('t[8]', 'INTEGER')} ELSE 0 END AS INTEGER) AS len,
    CAST({_int('t[12]', 'BIGINT')} AS BIGINT) AS value,
    CASE WHEN kn THEN t[5] ELSE '' END AS key,
    CASE WHEN kn THEN t[9] ELSE '' END AS result
  FROM fields),
parsed_lines AS (
  SELECT *, CASE WHEN ntok < 12 THEN 'short'
                 WHEN t0 IS NULL OR NOT isfinite(t0) THEN 'bad_time'
                 WHEN len > 4194304 THEN 'too_long' ELSE 'ok' END AS reason
  FROM typed),
located_log AS (
  SELECT line_id, file_id, line_no, floor(t0 * 1e6) / 1e6 AS time,
    coalesce(sp, cp, 'default') AS "poolName", "serverIp", "serverPort", "clientIp", "clientPort",
    command, flag, expire, len, value, key, result, server
  FROM parsed_lines LEFT JOIN srv_pool ON server = addr LEFT JOIN cli_pool ON "clientIp" = ip
  WHERE reason = 'ok'),
cache_log AS (
  SELECT line_id, time, "poolName", "serverIp", "serverPort", "clientIp", "clientPort",
    command, flag, expire, len, value, key, result FROM located_log)"""


def with_log(body: str, extra_ctes: str = "") -> str:
    """A full statement: the log CTEs, optional extra CTEs, then ``body``."""
    ctes = LOG_CTES + ((",\n" + extra_ctes) if extra_ctes else "")
    return "WITH " + ctes + "\n" + body


# Command-class predicates in the reference SQL, equal to the Spark columns.
IS_GET = "starts_with(command, 'get')"
IS_SET = "starts_with(command, 'set')"
IS_DELETE = "starts_with(command, 'delete')"
IS_UPDATE = ("(starts_with(command, 'set') OR starts_with(command, 'add') OR starts_with(command, 'incr') "
             "OR starts_with(command, 'decr') OR starts_with(command, 'cas') OR starts_with(command, 'replace'))")
IS_HIT = "starts_with(result, 'VALUE')"
HAS_ERROR = "contains(result, 'ERROR')"
ORDER_T = "time, command, result, len, value, expire"
LOG_SELECT = ('line_id, time, "poolName", "serverIp", "serverPort", "clientIp", "clientPort", '
              'command, flag, expire, len, value, key, result')
