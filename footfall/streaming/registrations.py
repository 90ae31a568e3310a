"""Sliding-window registration counts over an action feed. Lines are not deduplicated."""

from dataclasses import dataclass
from functools import cached_property
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    floor,
    lit,
    row_number,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    window_time,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.actions import REGISTER, token_equals
from footfall.functions.clock import DAY, MICROS, MINUTE, Windows, window_bounds
from footfall.operators import parsing
from footfall.operators.joins import union_all
from footfall.operators.windows import FillMode, get_window_starts, fill_missing_windows
from footfall.sinks.tables import BatchTable, UpsertTable
from footfall.sources.feeds import Feed, StreamFeed
from footfall.sources.recordings import Recording
from footfall.sources.tables import (
    ACCESS_TOPIC,
    ACTION_SOCKET,
    ACTION_TOPIC,
    TOPIC_SCHEMA,
)
from footfall.streaming.job import StreamJob, cached

WINDOW_COUNT_SCHEMA = "window_start bigint, window_end bigint, registrations bigint"
# State is just one counter per window at any volume; each task still pre-aggregates its own rows.
COUNTER_PARTITIONS = 2


@dataclass(kw_only=True)
class RegistrationJob(StreamJob):
    """Base class for jobs that count registrations by arrival time.

    A ``typed`` job parses all six fields, so a line with an unparseable timestamp is malformed.
    Otherwise only the position of the behavior token matters.
    """

    windows: Windows = Windows()
    typed: bool = True
    partitions: int | None = COUNTER_PARTITIONS
    has_watermark = True

    def flagged(self, lines: DataFrame) -> DataFrame:
        """Add ``is_registration``, keeping malformed rows because they still advance time."""
        on_error = self.on_error("keep")
        if self.typed:
            actions = parsing.user_actions(lines, on_error)
            return actions.withColumn("is_registration", col("behavior") == REGISTER)
        return parsing.tokenize_actions(lines, on_error).withColumn(
            "is_registration", token_equals()
        )

    def flagged_with_ticks(self, feed: Feed) -> DataFrame:
        """Return ``flagged`` records plus heartbeat ticks, so idle windows get a zero count."""
        return feed.with_ticks(self.spark, prepare=self.flagged)

    def caption(self) -> str:
        return f"Registrations in the last {self.windows.length} seconds"


@dataclass(kw_only=True)
class RegistrationWindows(RegistrationJob):
    """Publish each window's count once the window has closed, including zero counts.

    The checkpoint holds one counter per open window, so no line is read twice. With
    ``fill="after_first"`` the job emits nothing until the first registration.
    """

    fill: FillMode = "all"

    @cached_property
    def counts(self) -> BatchTable:
        return self.batch_table("counts", WINDOW_COUNT_SCHEMA)

    def writer(self, feed: Feed) -> DataStreamWriter:
        counts = (
            self.flagged_with_ticks(feed)
            .groupBy(self.windows.over("arrived_at"))
            .agg(count_if("is_registration").alias("registrations"))
            .select(*window_bounds(), "registrations")
        )
        return counts.writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _publish(self, closed_windows: DataFrame, batch_id: int) -> None:
        next_start = self.counts.note(batch_id - 1).get("next_window_start")
        with cached(closed_windows):
            if self.fill == "none":
                counts = closed_windows.filter(col("registrations") > 0)
            else:
                starts = get_window_starts(
                    closed_windows, "registrations", self.windows, self.fill, next_start
                )
                counts = fill_missing_windows(
                    closed_windows, "registrations", self.windows, starts
                )
                next_start = starts.stop if starts else next_start
            self.counts.write(batch_id, counts, note={"next_window_start": next_start})
        self.announce(self.caption(), self.counts, batch_id, "window_start")


@dataclass(kw_only=True)
class RegistrationMonitor(RegistrationJob):
    """Report registration counts for live feeds on every trigger, even when they are idle.

    ``sources`` names the feeds. A report is emitted without waiting for its window to close: it
    covers the current micro-batch and earlier ones within the window length. With
    ``fill="after_first"`` a source is omitted until its first registration.
    """

    sources: tuple[str, ...] = ("feed",)
    fill: FillMode = "all"
    echo: bool = True

    @cached_property
    def reports(self) -> BatchTable:
        return self.batch_table("reports", f"source string, {WINDOW_COUNT_SCHEMA}")

    def writer(self, *feeds: Feed) -> DataStreamWriter:
        records = union_all(
            self.flagged_with_ticks(feed).select(
                lit(source).alias("source"), "arrived_at", "is_registration"
            )
            for source, feed in zip(self.sources, feeds, strict=True)
        )
        counts = records.groupBy("source", self.windows.over("arrived_at")).agg(
            count_if("is_registration").alias("registrations"),
            F.max(unix_seconds("arrived_at")).alias("now"),
        )
        in_last_slide = col("now") >= unix_seconds("window.end") - self.windows.slide
        current_counts = counts.filter(in_last_slide).select(
            "source", *window_bounds(), "registrations"
        )
        return current_counts.writeStream.outputMode("update").foreachBatch(
            self._publish
        )

    def result(self) -> DataFrame:
        """Return each source's reports, numbered from 1, keeping the highest count per window."""
        report_number = row_number().over(
            Window.partitionBy("source").orderBy("window_start")
        )
        return (
            self.reports.read()
            .groupBy("source", "window_start", "window_end")
            .agg(F.max("registrations").alias("registrations"))
            .select(report_number.cast("long").alias("report"), "*")
        )

    def watch(self, *feeds: Feed, reports: int) -> DataFrame:
        """Run in real time until the requested number of reports is available, then return them."""
        query, last_batch_id = self.start(*feeds), None
        try:
            while not query.awaitTermination(0.1):
                progress = query.lastProgress
                if progress is not None and progress.batchId != last_batch_id:
                    last_batch_id = progress.batchId
                    if self.result().count() >= reports * len(feeds):
                        break
        finally:
            query.stop()
        return self.result().filter(col("report") <= reports)

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        has_registrations = col("registrations") > 0
        if self.fill == "after_first":
            with cached(counts):
                started_sources = set(self.reports.note(batch_id - 1).get("begun", []))
                started_sources.update(
                    counts.filter(has_registrations)
                    .agg(collect_set("source"))
                    .first()[0]
                )
                output_counts = counts.filter(col("source").isin(started_sources))
                self.reports.write(
                    batch_id, output_counts, note={"begun": sorted(started_sources)}
                )
        else:
            self.reports.write(
                batch_id,
                counts if self.fill == "all" else counts.filter(has_registrations),
            )
        self.announce(self.caption(), self.reports, batch_id, "source", "window_start")


@dataclass(kw_only=True)
class RegistrationSpikes(RegistrationJob):
    """Alert once for each window whose rate exceeds ``factor`` times the preceding baseline rate.

    An alert requires at least ``minimum`` registrations and a full baseline period of feed history.
    """

    typed: bool = False
    baseline_seconds: int = 5 * MINUTE
    factor: float = 3
    minimum: int = 3

    @cached_property
    def alerts(self) -> BatchTable:
        return self.batch_table("alerts", f"{WINDOW_COUNT_SCHEMA}, baseline bigint")

    def writer(self, feed: Feed) -> DataStreamWriter:
        length = self.windows.length
        slide = self.windows.slide
        # Pre-aggregate per slide interval to avoid expanding every row into many long windows.
        panes = (
            self.flagged(feed.watermarked(self.spark))
            .groupBy(Windows.tumbling(slide).over("arrived_at"))
            .agg(
                count_if("is_registration").alias("count"),
                F.min(unix_micros("arrived_at")).alias("earliest"),
            )
            .select(window_time("window").alias("time"), "count", "earliest")
        )
        extended_windows = Windows(self.baseline_seconds + length, slide)
        window_start = unix_seconds("window.start") + self.baseline_seconds
        in_window = unix_seconds("time") >= window_start
        counts_with_baseline = (
            panes.select("*", extended_windows.over("time"))
            .groupBy("window")
            .agg(
                F.sum(when(in_window, col("count")).otherwise(0)).alias(
                    "registrations"
                ),
                F.sum(when(in_window, 0).otherwise(col("count"))).alias("baseline"),
                F.min("earliest").alias("earliest"),
            )
            .withColumn("window_start", window_start)
            .select(
                "window_start",
                self.windows.end(),
                "registrations",
                "baseline",
                "earliest",
            )
        )
        return counts_with_baseline.writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _publish(self, closed_windows: DataFrame, batch_id: int) -> None:
        count = col("registrations")
        baseline = col("baseline")
        with cached(closed_windows):
            feed_start = self.alerts.note(batch_id - 1).get("feed_start")
            if feed_start is None:
                feed_start = closed_windows.agg(F.min("earliest")).first()[0]
            spikes = closed_windows.drop("earliest").filter(
                (
                    (col("window_start") - self.baseline_seconds) * MICROS
                    >= lit(feed_start)
                )
                & (count >= self.minimum)
                & (
                    count * self.baseline_seconds
                    > baseline * self.windows.length * self.factor
                )
            )
            is_new = self.alerts.write(
                batch_id, spikes, note={"feed_start": feed_start}
            )
        if is_new:
            self.announce("Registration spike", self.alerts, batch_id, "window_start")


@dataclass(kw_only=True)
class EventTimeRegistrations(StreamJob):
    """Count a topic's registrations by event time and write late records to a separate table.

    A record is late if it arrived more than ``allowed_delay_seconds`` after its event time. An
    event-time watermark would not work here: one record dated next year would make all others
    late. Window counts are therefore upserted into a table, where any record can still update
    them. The table is partitioned by day, and a micro-batch reads only the partitions it updates.
    Arrival time is the timestamp assigned by the topic, so job downtime never makes a record late.
    """

    allowed_delay_seconds: int = 35
    windows: Windows = Windows()

    @cached_property
    def counts(self) -> UpsertTable:
        schema = f"{WINDOW_COUNT_SCHEMA}, late_registrations bigint"
        day = floor(col("window_start") / DAY)
        return self.upsert_table(
            "counts", schema, ["window_start", "window_end"], part=day
        )

    @cached_property
    def late_records(self) -> BatchTable:
        return self.batch_table("late_records", f"{TOPIC_SCHEMA}, event_time timestamp")

    def writer(self, feed: Feed) -> DataStreamWriter:
        records = feed.timed_records(self.spark)
        registrations = parsing.filter_by_behavior(
            parsing.parse_timed_actions(records, self.on_error())
        )
        events = registrations.select(*records.columns, "event_time")
        return events.writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _publish(self, registrations: DataFrame, batch_id: int) -> None:
        delay_us = unix_micros("arrived_at") - unix_micros("event_time")
        is_late = delay_us > self.allowed_delay_seconds * MICROS
        measures = {
            "registrations": count_if(~is_late),
            "late_registrations": count_if(is_late),
        }
        with cached(registrations):
            self.late_records.write(batch_id, registrations.filter(is_late))
            deltas = (
                registrations.groupBy(self.windows.over("event_time"))
                .agg(*(count.alias(name) for name, count in measures.items()))
                .select(*window_bounds(), *measures)
            )
            self.counts.upsert(
                batch_id, self.counts.combined(deltas, dict.fromkeys(measures, add))
            )


@dataclass(kw_only=True)
class HitsAndRegistrations(StreamJob):
    """Count page hits, sign-up form hits and registrations over the same windows.

    The access and action feeds are unioned into one aggregation, which avoids stream-stream join
    state. A window closes once the watermarks of both feeds have passed it.
    """

    form_page: str = "signup.jsp"
    windows: Windows = Windows()
    partitions: int | None = COUNTER_PARTITIONS
    has_watermark = True

    def writer(self, access: Feed, actions: Feed) -> DataStreamWriter:
        hits = parsing.page_hits(access.watermarked(self.spark), self.on_error())
        tokens = parsing.tokenize_actions(
            actions.watermarked(self.spark), self.on_error()
        )
        page = col("page")
        counts = (
            hits.select("arrived_at", page)
            .unionByName(
                parsing.filter_by_token(tokens).select("arrived_at"),
                allowMissingColumns=True,
            )
            .groupBy(self.windows.over("arrived_at"))
            .agg(
                F.count(page).alias("hits"),
                count_if(page == self.form_page).alias("form_hits"),
                count_if(page.isNull()).alias("registrations"),
            )
            .select(*window_bounds(), "hits", "form_hits", "registrations")
            .withColumn("registrations_per_hit", try_divide("registrations", "hits"))
        )
        return self.append_to("counts", counts)

    def result(self) -> DataFrame:
        return self.appended(
            "counts",
            "window_start bigint, window_end bigint, hits bigint, form_hits bigint, "
            "registrations bigint, registrations_per_hit double",
        )


def socket_registration_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations from typed socket lines in 10-second windows with a 5-second slide."""
    return RegistrationWindows(spark).replay(Recording.of(data_dir, ACTION_SOCKET))


def socket_registration_windows_by_token(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count the socket's registrations per sliding window, matching only on the sixth token."""
    return RegistrationWindows(spark, typed=False).replay(
        Recording.of(data_dir, ACTION_SOCKET)
    )


def topic_registration_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations from typed topic records in 10-second windows with a 5-second slide."""
    return RegistrationWindows(spark).replay(Recording.of(data_dir, ACTION_TOPIC))


def topic_registration_windows_by_token(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count the topic's registrations per sliding window, matching only on the sixth token."""
    return RegistrationWindows(spark, typed=False).replay(
        Recording.of(data_dir, ACTION_TOPIC)
    )


def topic_registration_windows_incremental(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the topic's sliding-window counts, starting from the first registration."""
    job = RegistrationWindows(spark, typed=False, fill="after_first")
    return job.replay(Recording.of(data_dir, ACTION_TOPIC))


def live_registration_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's first three reports, 5 seconds apart, for the recorded socket and topic.

    The recordings arrive as a single backlog and the feeds then go idle, so the first report counts
    all their registrations and the third counts none.
    """
    tables = {"socket": ACTION_SOCKET, "topic": ACTION_TOPIC}
    feeds = [
        StreamFeed(Recording.of(data_dir, table).stream(spark))
        for table in tables.values()
    ]
    monitor = RegistrationMonitor(spark, sources=tuple(tables))
    return monitor.watch(*feeds, reports=3).select("report", "source", "registrations")


def stream_registration_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows with over three times the registration rate of the preceding five minutes."""
    return RegistrationSpikes(spark).replay(
        Recording.of(data_dir, ACTION_TOPIC), runs=2
    )


def stream_registrations_with_late_rows(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count registrations per event-time sliding window, separating those over 35 seconds late."""
    return EventTimeRegistrations(spark).replay(
        Recording.of(data_dir, ACTION_TOPIC), runs=2
    )


def stream_hits_and_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, sign-up form hits and registrations in 10-second windows every 5 seconds."""
    return HitsAndRegistrations(spark).replay(
        Recording.of(data_dir, ACCESS_TOPIC), Recording.of(data_dir, ACTION_TOPIC)
    )
