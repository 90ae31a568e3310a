"""Parse action-log lines: ``date timestamp userid pageid plate behavior``."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, get, rtrim, split, when

# Action-log fields in order, and their special values. ``plate`` is the site section.
ACTION_FIELDS = ("date", "timestamp", "userid", "pageid", "plate", "behavior")
REGISTER = "register"
VIEW = "view"
UNKNOWN_IDS = ("", "null")

TIMESTAMP_POSITION = ACTION_FIELDS.index("timestamp")
BEHAVIOR_POSITION = ACTION_FIELDS.index("behavior")
LAST_MILLISECOND_OF_2099 = 4_102_444_799_999


def split_tokens(line: Column) -> Column:
    """Split on each space and drop trailing empty tokens.

    A line of only spaces therefore has no tokens, while an empty line has one empty token.
    """
    trimmed = rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return when(only_spaces, array()).otherwise(split(trimmed, " "))


def parse_long(token: Column) -> Column:
    """Parse optionally signed ASCII digits as a long; return null if invalid or out of range.

    A cast alone would also accept surrounding whitespace.
    """
    return when(token.rlike(r"^[+-]?\d++\z"), token.try_cast("long"))


def token_equals(position: int = BEHAVIOR_POSITION, value: str = REGISTER) -> Column:
    """Check whether the ``tokens`` column has ``value`` at the zero-based ``position``."""
    return get("tokens", position) == value


def is_known_id(id_col: str) -> Column:
    """Check whether a user or page id column contains a real id rather than a placeholder."""
    return ~col(id_col).isin(*UNKNOWN_IDS)


def known_user_id() -> Column:
    """Return ``userid``, or null for an anonymous action."""
    return when(is_known_id("userid"), col("userid"))
