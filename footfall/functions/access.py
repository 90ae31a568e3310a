"""Parse access-log lines: ``host ident user [time] "method target protocol" status bytes``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    left,
    lit,
    make_date,
    size,
    substring,
    substring_index,
    unix_date,
    when,
)

from footfall.functions.clock import DAY, HOUR, MINUTE

# Common Log Format with single spaces and a valid time from 1970 to 2099. Extra fields may follow.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
LEAP_YEAR = r"\d\d(?:[02468][048]|[13579][26])"
INVALID_DATE = rf"31/(?:Feb|Apr|Jun|Sep|Nov)|30/Feb|29/Feb/(?!{LEAP_YEAR})"
LOG_DATE = rf"(?!{INVALID_DATE})(?:0[1-9]|[12]\d|3[01])/(?:{'|'.join(MONTHS)})/(?:19[7-9]|20\d)\d"
LOG_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
LOG_ZONE = r"[+-](?:0\d|1[0-4])[0-5]\d"
LOG_TOKEN = r'[^ "]++'
LOG_LINE_PATTERN = (
    rf"^{LOG_TOKEN} {LOG_TOKEN} {LOG_TOKEN} \[{LOG_DATE}:{LOG_TIME_OF_DAY} {LOG_ZONE}\] "
    rf'"{LOG_TOKEN} {LOG_TOKEN} {LOG_TOKEN}" '
    r"\d{3} (?:-|\d{1,12})(?: |\z)"
)


def inner_text(parts: Column, separator: str) -> Column:
    """Return the text between the first and last separator, given the already split ``parts``.

    Returns null if the text had fewer than two separators.
    """
    num_parts = size(parts)
    return when(num_parts > 2, concat_ws(separator, F.slice(parts, 2, num_parts - 2)))


def last_segment(target: Column) -> Column:
    """Return the text after the last slash, or the whole string if there is no slash."""
    return substring_index(target, "/", -1)


def extract_directory(path: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return left(path, F.length(path) - F.length(last_segment(path)))


def extract_path(target: Column) -> Column:
    """Strip the query string and ``;`` parameters from a request target."""
    return substring_index(substring_index(target, "?", 1), ";", 1)


def parse_log_time(time: Column, zone: Column) -> Column:
    """Convert well-formed fields like ``[05/Feb/2025:17:15:02`` and ``+0800]`` to epoch seconds.

    The components are at fixed byte offsets, so slicing is much cheaper than ``to_timestamp``.
    """

    def slice_bytes(field: Column, start: int, length: int) -> Column:
        return substring(field.cast("binary"), start, length).cast("string")

    day, hour, minute, second = (
        slice_bytes(time, start, 2).cast("int") for start in (2, 14, 17, 20)
    )
    month = find_in_set(slice_bytes(time, 5, 3), lit(",".join(MONTHS)))
    epoch_days = unix_date(
        make_date(slice_bytes(time, 9, 4).cast("int"), month, day)
    ).cast("long")
    offset = slice_bytes(zone, 1, 5).cast("int")
    offset_hours = (offset / 100).cast("int")
    offset_minutes = offset % 100
    return (
        epoch_days * DAY
        + (hour - offset_hours) * HOUR
        + (minute - offset_minutes) * MINUTE
        + second
    )


def null_if_dash(field: Column) -> Column:
    """Replace the ``-`` placeholder in a log field with null."""
    return when(field != "-", field)
