"""Detect topic outages, so that a gap in a partition is not mistaken for a count of zero."""

import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lead, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.clock import MICROS, MILLIS, floor_to
from footfall.operators.offsets import PARTITION_KEYS
from footfall.sinks.console import report
from footfall.sinks.tables import BatchTable
from footfall.sources.feeds import Feed
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACTION_TOPIC
from footfall.streaming.job import StreamJob, cached

SILENCE_SCHEMA = "topic string, partition_id bigint, from_ms bigint, until_ms bigint"
LAST_SEEN_SCHEMA = "topic string, partition_id bigint, heard bigint"


@dataclass(kw_only=True)
class PartitionSilences(StreamJob):
    """Report every gap longer than ``quiet_seconds`` in which a partition delivered no records.

    Record timestamps are used, so job downtime is not an outage and gaps within a backlog are
    detected. The state between micro-batches is only each partition's last arrival time. The
    feed's heartbeat ticks count as a partition with a null topic: once the job has been idle for
    ``quiet_seconds``, they advance the clock, so an outage of all partitions is reported too.
    """

    quiet_seconds: int = 30

    @cached_property
    def ended(self) -> BatchTable:
        return self.batch_table("ended", SILENCE_SCHEMA)

    def writer(self, feed: Feed) -> DataStreamWriter:
        arrival_us = unix_micros(feed.sent_at()).alias("heard")
        arrivals = feed.timed_records(self.spark).select(*PARTITION_KEYS, arrival_us)
        if not feed.bounded and (ticks := feed.ticks(self.spark)) is not None:
            arrivals = arrivals.unionByName(
                ticks.select(arrival_us), allowMissingColumns=True
            )
        return arrivals.writeStream.foreachBatch(self._publish)

    def ongoing(self, batch_id: int) -> DataFrame:
        """Return the gaps still open as of a micro-batch's latest arrival."""
        last_seen = self.ended.attachment(batch_id, LAST_SEEN_SCHEMA)
        if not self.ended.note(batch_id).get("is_idle"):
            last_seen = last_seen.filter(col("topic").isNotNull())
        latest_us = last_seen.agg(F.max("heard")).first()[0]
        return self._silences(last_seen, until=lit(latest_us).cast("long"))

    def result(self) -> DataFrame:
        ongoing = self.ongoing(self.ended.last_id()).withColumn("ongoing", lit(True))
        return self.ended.read().withColumn("ongoing", lit(False)).unionByName(ongoing)

    def _publish(self, arrivals: DataFrame, batch_id: int) -> None:
        arrival_us = col("heard")
        previous_state = self.ended.attachment(batch_id - 1, LAST_SEEN_SCHEMA)
        partition_window = Window.partitionBy(*PARTITION_KEYS)
        # A reportable gap cannot fit inside a slot, so aggregate to one row per slot before sorting.
        slots = (
            arrivals.unionByName(
                previous_state.withColumn("settled", arrival_us),
                allowMissingColumns=True,
            )
            .groupBy(*PARTITION_KEYS, floor_to(arrival_us, self.quiet_seconds * MICROS))
            .agg(
                F.min(arrival_us).alias("first"),
                F.max(arrival_us).alias("heard"),
                F.max("settled").alias("settled"),
                (count("topic") > count("settled")).alias("has_records"),
            )
            .withColumn("next", lead("first").over(partition_window.orderBy("first")))
            .withColumn("settled", F.max("settled").over(partition_window))
            # A late record older than the stored arrival time must not open a gap in the past.
            .filter(col("settled").isNull() | (arrival_us >= col("settled")))
        )
        with cached(slots):
            last_seen = slots.filter(col("next").isNull()).select(
                *PARTITION_KEYS, arrival_us
            )
            read_at = now = time.time()
            if slots.filter("has_records").isEmpty():
                read_at = self.ended.note(batch_id - 1).get("read_at", now)
            metadata = {
                "read_at": read_at,
                "is_idle": now - read_at > self.quiet_seconds,
            }
            self.ended.write(
                batch_id, self._silences(slots, col("next")), metadata, last_seen
            )
        self.announce(
            "Partitions that are back", self.ended, batch_id, *PARTITION_KEYS, "from_ms"
        )
        if self.echo:
            report(
                "Silent partitions",
                self.ongoing(batch_id).orderBy(*PARTITION_KEYS),
                self.echo_rows,
            )

    def _silences(self, arrivals: DataFrame, until: Column) -> DataFrame:
        exceeds_threshold = until - col("heard") > self.quiet_seconds * MICROS
        return arrivals.filter(col("topic").isNotNull() & exceeds_threshold).select(
            *PARTITION_KEYS,
            floor(col("heard") / MILLIS).alias("from_ms"),
            floor(until / MILLIS).alias("until_ms"),
        )


def stream_partition_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap of over 30 seconds without a record in a partition of the action topic."""
    return PartitionSilences(spark).replay(Recording.of(data_dir, ACTION_TOPIC))
