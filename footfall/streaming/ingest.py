"""Jobs that ingest topic records into tables with exactly-once semantics across restarts."""

from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    percentile_approx,
    struct,
    unix_micros,
    url_encode,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.clock import HOUR, MICROS, MINUTE, floor_to, interval_start
from footfall.operators import parsing
from footfall.operators.joins import union_all
from footfall.operators.offsets import PARTITION_KEYS, RECORD_KEYS
from footfall.sinks.tables import BatchTable
from footfall.sources.feeds import Feed
from footfall.sources.recordings import Recording
from footfall.sources.tables import (
    ACCESS_TOPIC,
    ACTION_TOPIC,
    RECORD_KEY_SCHEMA,
    TOPIC_SCHEMA,
)
from footfall.streaming.job import StreamJob, cached

ORIGIN_SCHEMA = f"{RECORD_KEY_SCHEMA}, arrived_at timestamp"
HIT_SCHEMA = f"{ORIGIN_SCHEMA}, request string, target string, page string"
ACTION_SCHEMA = (
    f"{ORIGIN_SCHEMA}, date string, timestamp bigint, userid string, pageid string, "
    "plate string, behavior string"
)
REJECTED_SCHEMA = f"{ORIGIN_SCHEMA}, reason string, line string"


@dataclass(kw_only=True)
class TopicArchive(StreamJob):
    """Archive every record unchanged, partitioned by topic and source timestamp hour."""

    def writer(self, feed: Feed) -> DataStreamWriter:
        # Keep the topic in the data files too, since not every string round-trips through a path.
        partition_cols = {
            "topic_name": url_encode("topic"),
            "hour_start": interval_start("arrived_at", HOUR),
        }
        records = feed.timed_records(self.spark).withColumns(partition_cols)
        return self.append_to("archive", records).partitionBy(*partition_cols)

    def records(self) -> DataFrame:
        return self.appended(
            "archive", f"{TOPIC_SCHEMA}, topic_name string, hour_start bigint"
        )

    def result(self) -> DataFrame:
        """Summarize the archive by topic partition and hour."""
        return (
            self.records()
            .groupBy(*PARTITION_KEYS, "hour_start")
            .agg(
                count("*").alias("records"),
                count_if(col("line").isNull()).alias("null_lines"),
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
                coalesce(F.sum(octet_length("line")), lit(0)).alias("line_bytes"),
            )
        )


@dataclass(kw_only=True)
class RoutingJob(StreamJob):
    """Base class for jobs that route each record to exactly one of several tables."""

    schemas: ClassVar[dict[str, str]]

    @abstractmethod
    def routes(self, records: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to write, keyed by table name."""

    @cached_property
    def tables(self) -> dict[str, BatchTable]:
        return {
            route: self.batch_table(route, schema)
            for route, schema in self.schemas.items()
        }

    def writer(self, feed: Feed) -> DataStreamWriter:
        return feed.timed_records(self.spark).writeStream.foreachBatch(self._store)

    def _store(self, records: DataFrame, batch_id: int) -> None:
        with cached(records):
            for route, df in self.routes(records).items():
                self.tables[route].write(batch_id, df)


@dataclass(kw_only=True)
class ActionQuarantine(RoutingJob):
    """Store valid records as typed actions and quarantine the rest with their reason and offset."""

    schemas = {"actions": ACTION_SCHEMA, "quarantine": REJECTED_SCHEMA}

    def routes(self, records: DataFrame) -> dict[str, DataFrame]:
        return {
            "actions": parsing.user_actions(records),
            "quarantine": parsing.get_rejected_rows(parsing.user_actions, records),
        }

    def result(self) -> DataFrame:
        return self.tables["quarantine"].read().drop("arrived_at")


@dataclass(kw_only=True)
class SharedTopicSplit(RoutingJob):
    """Split a mixed feed by line format. A line that matches both formats counts as an action."""

    schemas = {"action": ACTION_SCHEMA, "access": HIT_SCHEMA, "rejected": TOPIC_SCHEMA}

    def routes(self, records: DataFrame) -> dict[str, DataFrame]:
        non_actions = parsing.get_rejected_rows(parsing.user_actions, records).drop(
            "reason"
        )
        return {
            "action": parsing.user_actions(records),
            "access": parsing.page_hits(non_actions),
            "rejected": parsing.get_rejected_rows(parsing.page_hits, non_actions),
        }

    def result(self) -> DataFrame:
        """Count records per topic partition and output table."""
        stored = union_all(
            table.read().select(*PARTITION_KEYS, lit(route).alias("route"))
            for route, table in self.tables.items()
        )
        return stored.groupBy(*PARTITION_KEYS, "route").agg(count("*").alias("records"))


@dataclass(kw_only=True)
class ResendFilter(StreamJob):
    """Deduplicate a feed, dropping lines last seen at most ``within_seconds`` earlier.

    Uses source timestamps, so a backlog is deduplicated by send time. Each duplicate extends the
    period, which ``dropDuplicatesWithinWatermark`` does not support. Records are grouped into time
    buckets one period wide. Only a line's first record in a bucket can be new, so partial
    aggregation reduces a burst of duplicates to one row per task before the shuffle. Buckets from
    the last two periods are retained as state. Late records are always accepted; at worst, a
    duplicate that is more than one period late is kept.
    """

    within_seconds: int = MINUTE

    @cached_property
    def kept(self) -> BatchTable:
        return self.batch_table("kept", f"{RECORD_KEY_SCHEMA}, line string")

    @cached_property
    def seen(self) -> BatchTable:
        return self.batch_table("seen", "line string, first bigint, last bigint")

    def writer(self, feed: Feed) -> DataStreamWriter:
        records = feed.timed_records(self.spark).filter(col("line").isNotNull())
        df = records.select(
            *RECORD_KEYS, "line", unix_micros(feed.sent_at()).alias("instant")
        )
        return df.writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self.kept.read()

    def _publish(self, records: DataFrame, batch_id: int) -> None:
        period = self.within_seconds * MICROS
        buckets = records.groupBy("line", floor_to(col("instant"), period)).agg(
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
            F.min(struct("instant", *RECORD_KEYS)).alias("opener"),
        )
        # Batch ID -> latest timestamp, for earlier batches still needed for deduplication.
        recent_batches = dict(self.seen.note(batch_id - 1).get("recent", []))
        window = Window.partitionBy("line").orderBy("first", asc_nulls_first("opener"))
        last_seen = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with cached(buckets):
            deduplicated = (
                buckets.unionByName(
                    self.seen.read_batches(*recent_batches), allowMissingColumns=True
                )
                .withColumn(
                    "is_new", last_seen.isNull() | (col("first") - last_seen > period)
                )
                .filter(col("is_new") & col("opener").isNotNull())
            )
            self.kept.write(batch_id, deduplicated.select("opener.*", "line"))
            median_ts, max_ts = buckets.agg(
                percentile_approx("last", 0.5, 100), F.max("last")
            ).first()
            retained = list(recent_batches.items())
            if max_ts is not None:
                retained = [
                    entry for entry in retained if entry[1] >= median_ts - 2 * period
                ]
                retained.append((batch_id, max_ts))
            self.seen.write(batch_id, buckets, note={"recent": retained})
        self.seen.retire(before=min([batch_id - 1, *recent_batches]))


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both topics with a restart midway, and return a summary of the archive."""
    return TopicArchive(spark).replay(
        Recording.of(data_dir, ACCESS_TOPIC, ACTION_TOPIC), runs=2
    )


def action_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action topic records that fail to parse, with the rejection reason."""
    return ActionQuarantine(spark).replay(Recording.of(data_dir, ACTION_TOPIC), runs=2)


def stream_shared_topic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both topics as one feed, split it by line format, and count the records per route."""
    recording = Recording.of(data_dir, ACCESS_TOPIC, ACTION_TOPIC)
    return SharedTopicSplit(spark).replay(recording, runs=2)


def stream_action_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the action topic, dropping lines resent within a minute."""
    return ResendFilter(spark).replay(Recording.of(data_dir, ACTION_TOPIC), runs=2)
