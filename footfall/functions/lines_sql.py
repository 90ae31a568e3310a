"""DuckDB SQL for parsing the log formats, shared by the ``*_sql`` modules.

Each parser takes a table name or parenthesized subquery and returns a parenthesized subquery. The
logic differs from the Spark code wherever possible, so that the two are unlikely to share a bug.
"""


def pages(source: str, keep_malformed: bool = False) -> str:
    """Select access-log lines with ``request``, ``target`` and ``page`` columns added."""
    return f"""(
    SELECT *, regexp_extract(target, '[^/]*$') AS page
    FROM (
        SELECT *, CASE WHEN request LIKE '% % %'
                       THEN regexp_extract(request, '(?s) (.*) ', 1) END AS target
        FROM (SELECT *, regexp_extract(line, '(?s)"(.*)"', 1) AS request FROM {source}))
    WHERE {keep_malformed} OR target IS NOT NULL)"""


def requests(source: str) -> str:
    """Select well-formed access-log lines and parse them into typed columns."""
    pattern = (
        r'^([^ "]+) [^ "]+ ([^ "]+) \[(\d\d/[A-Z][a-z][a-z]/\d{4}):(\d\d):(\d\d):(\d\d) '
        r'([+-])(\d\d)(\d\d)\] "([^ "]+) ([^ "]+) ([^ "]+)" (\d{3}) (-|\d{1,12})(?: |$)'
    )
    return f"""(
    SELECT * EXCLUDE (f, stamp_day),
           f.host AS host, nullif(f.who, '-') AS remote_user,
           epoch(stamp_day)::BIGINT + f.h::INT * 3600 + f.m::INT * 60 + f.s::INT
               - (f.sign || '1')::INT * (f.zh::INT * 3600 + f.zm::INT * 60) AS request_time,
           {utc_day("request_time")} AS request_day,
           f.method AS method, f.target AS target, regexp_extract(f.target, '^[^?;]*') AS path,
           f.protocol AS protocol, f.status::INT AS status,
           nullif(f.size, '-')::BIGINT AS response_bytes
    FROM (
        SELECT *, try_strptime(f.day, '%d/%b/%Y') AS stamp_day
        FROM (
            SELECT *, CASE WHEN regexp_matches(line, '{pattern}') THEN regexp_extract(line, '{pattern}',
                ['host', 'who', 'day', 'h', 'm', 's', 'sign', 'zh', 'zm',
                 'method', 'target', 'protocol', 'status', 'size']) END AS f
            FROM {source}))
    WHERE year(stamp_day) BETWEEN 1970 AND 2099
      AND f.h <= '23' AND f.m <= '59' AND f.s <= '59' AND f.zh <= '14' AND f.zm <= '59')"""


def tokens(source: str) -> str:
    """Add ``tokens`` to action-log lines, and ``millis`` if the second token is a valid BIGINT."""
    return f"""(
    SELECT *, CASE WHEN regexp_full_match(tokens[2], '[+-]?[0-9]+')
                   THEN try_cast(tokens[2] AS BIGINT) END AS millis
    FROM (
        SELECT *, CASE WHEN regexp_full_match(line, ' +') THEN []
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tokens
        FROM {source}))"""


def actions(source: str) -> str:
    """Select valid actions with their string fields; the timestamp is in ``millis``."""
    return f"""(
    SELECT *, tokens[3] AS userid, tokens[4] AS pageid, tokens[5] AS plate, tokens[6] AS behavior,
           nullif(nullif(tokens[3], ''), 'null') AS known_user
    FROM {tokens(source)}
    WHERE len(tokens) >= 6 AND millis IS NOT NULL)"""


def timed_actions(source: str) -> str:
    """Select valid actions with timestamps from 1970 to 2099 and add ``action_day``."""
    return f"""(
    SELECT *, try({utc_day("millis // 1000")}) AS action_day
    FROM {actions(source)}
    WHERE millis BETWEEN 0 AND 4102444799999)"""


def explode_windows(source: str, epoch_seconds: str = "epoch(arrived_at)") -> str:
    """Explode each row into the two 10-second sliding windows that contain it."""
    return f"""(
    SELECT *, window_start + 10 AS window_end
    FROM (
        SELECT *, floor(({epoch_seconds}) / 5)::BIGINT * 5 - unnest([0, 5]) AS window_start
        FROM {source}))"""


def interval_start(interval_seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned interval containing ``arrived_at``."""
    return f"floor(epoch(arrived_at) / {interval_seconds})::BIGINT * {interval_seconds}"


def utc_day(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"DATE '1970-01-01' + floor(({epoch_seconds}) / 86400)::INT"
