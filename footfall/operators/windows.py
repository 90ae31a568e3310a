"""Sliding window counts, with optional zero-filling of empty windows.

``fill`` controls which windows get a row: ``"none"`` only those with a match, ``"all"`` every
window from the first to the last that contains any input row, and ``"after_first"`` the same but
starting at the first match.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from footfall.folders import materialize
from footfall.functions.clock import Windows, interval_start

FillMode = Literal["none", "all", "after_first"]


def window_counts(
    df: DataFrame,
    time_col: str,
    condition: Column,
    count_col: str,
    windows: Windows = Windows(),
    fill: FillMode = "none",
) -> DataFrame:
    """Count matching rows per time window: ``window_start``, ``window_end``, ``count_col``.

    Each row is counted once, in a pane one slide wide, and the panes are summed into windows. The
    per-row cost is therefore independent of the window length.
    """
    if fill == "none":
        df = df.filter(condition)
    counts = (
        df.groupBy(interval_start(time_col, windows.slide).alias("pane"))
        .agg(count_if(condition).alias(count_col))
        .select(windows.starts(col("pane")), count_col)
        .groupBy("window_start")
        .agg(F.sum(count_col).alias(count_col))
        .select("window_start", windows.end(), count_col)
    )
    if fill == "none":
        return counts
    counts = materialize(counts)
    return fill_missing_windows(
        counts, count_col, windows, get_window_starts(counts, count_col, windows, fill)
    )


def get_window_starts(
    counts: DataFrame,
    count_col: str,
    windows: Windows,
    fill: FillMode,
    resume_at: int | None = None,
) -> range:
    """Return the window starts for ``fill``, beginning at ``resume_at`` when resuming a series."""
    if fill not in get_args(FillMode):
        raise ValueError(f"fill must be one of {get_args(FillMode)}, not {fill!r}")
    start = col("window_start")
    candidate_start = start if fill == "all" else when(col(count_col) > 0, start)
    first, last = counts.agg(F.min(candidate_start), F.max(start)).first()
    if resume_at is not None:
        first = resume_at
    if first is None or last is None:
        return range(0)
    return range(first, last + windows.slide, windows.slide)


def fill_missing_windows(
    counts: DataFrame, count_col: str, windows: Windows, starts: range
) -> DataFrame:
    """Return one row per window in ``starts``, zero-filling those missing from ``counts``."""
    spine = counts.sparkSession.range(starts.start, starts.stop, starts.step).toDF(
        "window_start"
    )
    return spine.join(
        counts.select("window_start", count_col), "window_start", "left"
    ).select(
        "window_start", windows.end(), coalesce(count_col, lit(0)).alias(count_col)
    )
