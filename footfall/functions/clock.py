"""Time arithmetic on epoch values, so that results are independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_seconds,
    window,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY
MILLIS = 1_000
MICROS = 1_000_000


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down (toward negative infinity) to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))


def interval_start(time_col: str, interval_seconds: int) -> Column:
    """Return the start of the epoch-aligned interval containing ``time_col``, in epoch seconds."""
    return floor_to(unix_seconds(time_col), interval_seconds)


@dataclass(frozen=True)
class Windows:
    """Half-open windows of ``length`` seconds that start at every multiple of ``slide``."""

    length: int = 10
    slide: int = 5

    def __post_init__(self):
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "a window's length must be a positive multiple of its slide"
            )

    def __str__(self) -> str:
        return f"{self.length}/{self.slide}"

    @classmethod
    def tumbling(cls, seconds: int) -> "Windows":
        return cls(seconds, seconds)

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length // self.slide

    def over(self, time_col: Column | str) -> Column:
        """Return the ``window`` grouping column for a timestamp column."""
        return window(time_col, f"{self.length} seconds", f"{self.slide} seconds")

    def starts(self, epoch_seconds: Column) -> Column:
        """Explode ``epoch_seconds`` into one ``window_start`` row per window that contains it."""
        latest = floor_to(epoch_seconds, self.slide)
        earliest = latest - (self.length - self.slide)
        starts = sequence(earliest, latest, lit(self.slide).cast("long"))
        return explode(starts).alias("window_start")

    def end(self) -> Column:
        """Compute ``window_end`` from the ``window_start`` column."""
        return (col("window_start") + self.length).alias("window_end")


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end`` in epoch seconds."""
    return [
        unix_seconds(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
