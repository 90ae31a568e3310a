"""Audience metrics from an action feed: section views and user sessions."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence, when
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.actions import VIEW, is_known_id, known_user_id
from footfall.functions.clock import (
    DAY,
    MILLIS,
    MINUTE,
    Windows,
    floor_to,
    window_bounds,
)
from footfall.operators import parsing
from footfall.operators.sequences import sessionize
from footfall.sinks.tables import UpsertTable
from footfall.sources.feeds import Feed
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACTION_TOPIC
from footfall.streaming.job import StreamJob, cached


@dataclass(kw_only=True)
class SectionWindows(StreamJob):
    """Count views, exact distinct viewers and anonymous views per site section and window.

    Aggregates in two stages, by viewer and then by section. This avoids collecting a set of viewers
    into one row and spreads popular sections across all tasks to prevent skew.
    """

    windows: Windows = Windows()
    large_state = True
    has_watermark = True

    def writer(self, feed: Feed) -> DataStreamWriter:
        actions = parsing.user_actions(feed.watermarked(self.spark), self.on_error())
        anonymous_views = when(col("viewer").isNull(), col("count")).otherwise(0)
        counts = (
            parsing.filter_by_behavior(actions, VIEW)
            .groupBy(
                self.windows.over("arrived_at"),
                "plate",
                known_user_id().alias("viewer"),
            )
            .count()
            .groupBy("window", "plate")
            .agg(
                F.sum("count").alias("views"),
                count("viewer").alias("viewers"),
                F.sum(anonymous_views).alias("anonymous_views"),
            )
            .select(*window_bounds(), "plate", "views", "viewers", "anonymous_views")
        )
        return self.append_to("counts", counts)

    def result(self) -> DataFrame:
        return self.appended(
            "counts",
            "window_start bigint, window_end bigint, plate string, views bigint, "
            "viewers bigint, anonymous_views bigint",
        )


@dataclass(kw_only=True)
class UserSessions(StreamJob):
    """Maintain a table of event-time sessions for each known user.

    Actions may arrive arbitrarily late and extend an old session or merge two. Sessions could thus
    never be evicted from a state store, so they are kept in a table, one row per session and
    section, and a micro-batch rewrites only those its actions could affect. The table is
    partitioned by day. A session is stored under every day on which an action could extend it, so a
    micro-batch reads only the partitions for its own days.
    """

    pause_seconds: int = 30 * MINUTE

    @cached_property
    def sessions(self) -> UpsertTable:
        schema = (
            "day bigint, userid string, start_ms bigint, plate string, end_ms bigint"
        )
        keys = ["day", "userid", "start_ms", "plate"]
        return self.upsert_table(
            "sessions", f"{schema}, actions bigint", keys, part=col("day")
        )

    def writer(self, feed: Feed) -> DataStreamWriter:
        actions = parsing.parse_timed_actions(feed.records(self.spark), self.on_error())
        df = actions.filter(is_known_id("userid")).select(
            "userid", "plate", "timestamp"
        )
        return df.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .filter(col("day") == _epoch_day(col("start_ms")))
            .groupBy("userid", "start_ms", "end_ms")
            .agg(F.sum("actions").alias("actions"), count("*").alias("sections"))
        )

    def _merge(self, actions: DataFrame, batch_id: int) -> None:
        gap_ms = self.pause_seconds * MILLIS
        intervals = (
            actions.groupBy("userid", "plate", floor_to(col("timestamp"), gap_ms))
            .agg(
                F.min("timestamp").alias("start_ms"),
                F.max("timestamp").alias("end_ms"),
                count("*").alias("actions"),
            )
            .select(*self.sessions.columns[1:])
        )
        days = sequence(
            _epoch_day(col("start_ms") - gap_ms), _epoch_day(col("end_ms") + gap_ms)
        )
        with cached(intervals), cached(
            self._within_reach(intervals, gap_ms)
        ) as affected:
            merged = (
                sessionize(
                    intervals.unionByName(affected),
                    ["userid"],
                    "start_ms",
                    "end_ms",
                    gap_ms,
                )
                .groupBy("userid", "session_start", "session_end", "plate")
                .agg(F.sum("actions").alias("actions"))
                .withColumnsRenamed(
                    {"session_start": "start_ms", "session_end": "end_ms"}
                )
            )
            upserts, deletes = (
                df.withColumn("day", explode(days)) for df in (merged, affected)
            )
            self.sessions.upsert(batch_id, upserts, delete=deletes)

    def _within_reach(self, intervals: DataFrame, gap_ms: int) -> DataFrame:
        start, end = col("start_ms"), col("end_ms")
        intervals = intervals.withColumn(
            "day", explode(sequence(_epoch_day(start), _epoch_day(end)))
        )
        bounds = intervals.groupBy("day", "userid").agg(
            (F.min(start) - gap_ms).alias("earliest"),
            (F.max(end) + gap_ms).alias("latest"),
        )
        stored = self.sessions.read(
            intervals.select("day", "userid"), parts=intervals.select("day")
        )
        return (
            bounds.join(stored, ["day", "userid"])
            .filter((end >= col("earliest")) & (start <= col("latest")))
            .select(*self.sessions.columns[1:])
            .distinct()
        )


def _epoch_day(millis: Column) -> Column:
    return floor(millis / (DAY * MILLIS))


def stream_section_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and viewers per site section in 10-second windows sliding every 5 seconds."""
    return SectionWindows(spark).replay(Recording.of(data_dir, ACTION_TOPIC))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the action topic by user with a 30-minute inactivity gap."""
    return UserSessions(spark).replay(Recording.of(data_dir, ACTION_TOPIC))
