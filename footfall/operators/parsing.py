"""Parse raw lines into typed rows in batch or streaming DataFrames, preserving other columns.

Every parser reads the ``line`` column. ``on_error`` controls how malformed lines are handled:
``"drop"`` filters them out, ``"fail"`` fails the job, and ``"keep"`` keeps them with null fields
and adds a ``reason`` column, which is null for valid lines.
"""

from collections.abc import Callable
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    format_string,
    get,
    raise_error,
    rtrim,
    split,
    substring_index,
    timestamp_millis,
    unix_seconds,
    when,
)

from footfall.functions import access
from footfall.functions.actions import (
    ACTION_FIELDS,
    BEHAVIOR_POSITION,
    LAST_MILLISECOND_OF_2099,
    REGISTER,
    TIMESTAMP_POSITION,
    split_tokens,
    token_equals,
    parse_long,
)
from footfall.functions.clock import utc_day

OnError = Literal["drop", "fail", "keep"]

REQUEST_COLUMNS = (
    "host",
    "remote_user",
    "request_time",
    "request_day",
    "method",
    "target",
    "path",
    "protocol",
    "status",
    "response_bytes",
)


def page_hits(lines: DataFrame, on_error: OnError = "drop") -> DataFrame:
    """Extract ``request``, ``target`` and ``page`` from access log lines.

    The request is the text between the first and last double quote, the target is between the
    request's first and last space, and the page follows the target's last slash. The rest of the
    line is not validated, and values are not trimmed or decoded.
    """
    quote_parts = col("_quoted")
    tokens = col("_words")
    df = _with_column_evaluated_once(lines, "_quoted", split("line", '"'))
    df = _with_column_evaluated_once(
        df, "_words", split(access.inner_text(quote_parts, '"'), " ")
    )
    reason = (
        when(col("line").isNull(), "null_line")
        .when(rtrim("line") == "", "blank")
        .when(tokens.isNull(), "too_few_quotes")
        .otherwise("short_request")
    )
    target = access.inner_text(tokens, " ")
    fields = {
        "request": when(F.size(tokens) > 2, concat_ws(" ", tokens)),
        "target": target,
        "page": access.last_segment(target),
    }
    df = _apply_error_mode(df, F.size(tokens) > 2, reason, on_error, guarded="_words")
    return df.withColumns(fields).drop("_quoted", "_words")


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse Common Log Format lines into ``REQUEST_COLUMNS``, dropping malformed lines.

    ``request_time`` is in epoch seconds and ``request_day`` is its UTC date.
    """
    df = lines.filter(col("line").rlike(access.LOG_LINE_PATTERN))
    df = _with_column_evaluated_once(df, "_fields", split("line", " ", 11))
    host, _, user, time, zone, method, target, protocol, status, size = (
        get("_fields", position) for position in range(10)
    )
    df = df.withColumn("request_time", access.parse_log_time(time, zone))
    fields = {
        "host": host,
        "remote_user": access.null_if_dash(user),
        "request_day": utc_day(col("request_time")),
        "method": substring_index(method, '"', -1),
        "target": target,
        "path": access.extract_path(target),
        "protocol": substring_index(protocol, '"', 1),
        "status": status.cast("int"),
        "response_bytes": access.null_if_dash(size).cast("long"),
    }
    return df.withColumns(fields).drop("_fields")


def tokenize_actions(lines: DataFrame, on_error: OnError = "drop") -> DataFrame:
    """Add ``tokens``. Lines with missing fields are malformed; if kept, they retain any tokens."""
    df = _with_column_evaluated_once(lines, "tokens", split_tokens(col("line")))
    return _apply_error_mode(
        df, _has_all_fields(), _action_error_reason(), on_error, guarded="tokens"
    )


def user_actions(lines: DataFrame, on_error: OnError = "drop") -> DataFrame:
    """Add the six action fields: ``timestamp`` as a 64-bit integer, the others as raw strings."""
    df = _with_column_evaluated_once(lines, "tokens", split_tokens(col("line")))
    df = _with_column_evaluated_once(
        df, "_millis", parse_long(get("tokens", TIMESTAMP_POSITION))
    )
    is_valid = _has_all_fields() & col("_millis").isNotNull()
    fields = {
        name: get("tokens", position) for position, name in enumerate(ACTION_FIELDS)
    }
    fields["timestamp"] = col("_millis")
    if on_error != "drop":
        fields = {name: when(is_valid, field) for name, field in fields.items()}
    df = _apply_error_mode(
        df, is_valid, _action_error_reason(), on_error, guarded="tokens"
    )
    return df.withColumns(fields).drop("tokens", "_millis")


def parse_timed_actions(lines: DataFrame, on_error: OnError = "drop") -> DataFrame:
    """Parse actions dated 1970 to 2099, adding ``event_time`` and its UTC date ``action_day``."""
    # The range check is repeated so a pushed-down filter cannot convert an overflowing value first.
    in_range = col("timestamp").between(0, LAST_MILLISECOND_OF_2099)
    return (
        user_actions(lines, on_error)
        .filter(in_range)
        .withColumn("event_time", timestamp_millis(when(in_range, col("timestamp"))))
        .withColumn("action_day", utc_day(unix_seconds("event_time")))
    )


def get_rejected_rows(
    parser: Callable[[DataFrame, OnError], DataFrame], lines: DataFrame
) -> DataFrame:
    """Return the original rows that ``parser`` would drop, with the rejection ``reason``."""
    return (
        parser(lines, "keep")
        .filter(col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def filter_by_behavior(actions: DataFrame, behavior: str = REGISTER) -> DataFrame:
    """Keep parsed actions with the given behavior."""
    return actions.filter(col("behavior") == behavior)


def filter_by_token(
    tokenized: DataFrame, position: int = BEHAVIOR_POSITION, value: str = REGISTER
) -> DataFrame:
    """Keep rows whose token at ``position`` equals ``value``, ignoring the other tokens."""
    return tokenized.filter(token_equals(position, value))


def filter_lines_containing(lines: DataFrame, text: str) -> DataFrame:
    """Keep lines that contain ``text``, as a cheap pre-filter to avoid parsing the rest."""
    return lines.filter(col("line").contains(text))


def _has_all_fields() -> Column:
    return F.size("tokens") >= len(ACTION_FIELDS)


def _action_error_reason() -> Column:
    return (
        when(col("line").isNull(), "null_line")
        .when(~_has_all_fields(), "too_few_tokens")
        .otherwise("bad_timestamp")
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a plain column's expression into every filter that uses it, which would parse each
    line several times. A generator blocks that pushdown without breaking whole-stage codegen.
    """
    return df.withColumn(name, explode(array(expr)))


def _apply_error_mode(
    df: DataFrame, is_valid: Column, reason: Column, on_error: OnError, guarded: str
) -> DataFrame:
    """Apply the ``on_error`` mode. ``guarded`` names the source column of the parsed fields."""
    if on_error == "drop":
        return df.filter(is_valid)
    if on_error == "keep":
        return df.withColumn("reason", when(is_valid, None).otherwise(reason))
    if on_error == "fail":
        error = raise_error(format_string("malformed line (%s): %s", reason, "line"))
        # The generator stops Spark from pruning the check or pushing field filters below it.
        return _with_column_evaluated_once(
            df, guarded, when(is_valid, col(guarded)).otherwise(error)
        )
    raise ValueError(f"on_error must be one of {get_args(OnError)}, not {on_error!r}")
