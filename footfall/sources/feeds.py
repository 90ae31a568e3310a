"""Streaming sources (feeds) that provide ``line`` and ``arrived_at`` records plus heartbeat ticks.

Spark closes a window only when later rows advance the watermark, so it would emit nothing while a
source is idle. Ticks advance the watermark even when no records arrive.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    least,
    lit,
    make_valid_utf8,
    unix_seconds,
)

# Sentinel tick timestamp that marks the end of a feed (epoch seconds, far beyond the year 9999).
END_OF_FEED = 10**12
# Sentinel in Kafka's startingOffsets for the earliest offset of a partition.
EARLIEST_OFFSET = -2


class Feed(ABC):
    """Base class for streaming job inputs. Uses processing time by default."""

    # Whether a job should process the available data and then stop.
    bounded = False
    # Whether the source can replay from a checkpointed offset.
    resumable = True
    # Allowed lateness in seconds. If set, windows use source timestamps, not processing time.
    time_slack: int | None = None
    # Whether records with timestamps out of range for the watermark are already quarantined.
    screened = False

    @abstractmethod
    def timed_records(self, spark: SparkSession) -> DataFrame:
        """Return the record stream, with the source timestamp as ``arrived_at`` if available."""

    def records(self, spark: SparkSession) -> DataFrame:
        """Return the record stream, using processing time unless ``time_slack`` is set."""
        records = self.timed_records(spark)
        return with_arrival_time(records) if self.time_slack is None else records

    def sent_at(self) -> Column:
        """Return the source timestamp, capped at the micro-batch timestamp.

        The cap prevents producer clock skew from advancing a job's time into the future.
        """
        return least("arrived_at", current_timestamp())

    def starting_at(self, offsets: Mapping[tuple[str, int], int]) -> "Feed":
        """Return a feed starting at the given topic partition offsets, if the source can seek."""
        return self

    def disorder_seconds(self) -> int:
        """Return the watermark delay: how far ``arrived_at`` may lag earlier micro-batches."""
        return self.time_slack or 0

    def ticks(self, spark: SparkSession) -> DataFrame | None:
        """Return a heartbeat stream of ``arrived_at`` values that no later record will precede."""
        if self.time_slack is not None:
            return None
        reader = spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        return with_arrival_time(reader.load()).select("arrived_at")

    def with_ticks(
        self,
        spark: SparkSession,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Union records and ticks into one watermarked stream with an ``is_tick`` flag.

        ``prepare`` is applied only to the records, for transformations that need a ``line``.
        """
        records = self.records(spark)
        df = (prepare(records) if prepare else records).withColumn(
            "is_tick", lit(False)
        )
        ticks = self.ticks(spark)
        if ticks is not None:
            df = df.unionByName(
                ticks.withColumn("is_tick", lit(True)), allowMissingColumns=True
            )
        # observe() blocks predicate pushdown, so rows filtered out later still advance the watermark.
        return (
            df.withWatermark("arrived_at", f"{self.disorder_seconds()} seconds")
            .observe(
                f"feed-{uuid.uuid4().hex[:8]}",
                count_if(~col("is_tick")).alias("records"),
            )
            .filter(unix_seconds("arrived_at") != END_OF_FEED)
        )

    def watermarked(self, spark: SparkSession) -> DataFrame:
        """Return the records with an ``arrived_at`` watermark that advances even when idle."""
        return self.with_ticks(spark).filter(~col("is_tick")).drop("is_tick")


@dataclass
class TopicFeed(Feed):
    """Kafka feed that starts from the checkpoint, else the given offsets, else the earliest.

    Windowed jobs use processing time by default, so a backlog counts as arriving all at once and no
    record is ever late. With ``broker_time_slack``, ``arrived_at`` is the Kafka timestamp instead,
    only records advance the watermark, and windows wait that many seconds for lagging partitions.
    Jobs that depend on a record's send time always use the Kafka timestamp. ``options`` are passed
    to the ``connector``, which must be on Spark's classpath.

    Kafka requires a starting offset for every partition. A topic's partition count is inferred from
    the highest partition with an offset; set ``partition_counts`` for topics that have more.
    """

    brokers: str
    topics: Sequence[str] | str
    broker_time_slack: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    partition_counts: Mapping[str, int] = field(default_factory=dict)

    @property
    def time_slack(self) -> int | None:
        return self.broker_time_slack

    @property
    def topic_names(self) -> list[str]:
        return (
            self.topics.split(",")
            if isinstance(self.topics, str)
            else list(self.topics)
        )

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(self.topic_names),
            "startingOffsets": "earliest",
            **self.options,
        }

    def timed_records(self, spark: SparkSession) -> DataFrame:
        source = (
            spark.readStream.format(self.connector)
            .options(**self.reader_options())
            .load()
        )
        return decode_kafka_records(source)

    def starting_at(self, offsets: Mapping[tuple[str, int], int]) -> Feed:
        if not any(topic in self.topic_names for topic, _ in offsets):
            return self
        start_offsets = {}
        for topic in self.topic_names:
            inferred_counts = (
                partition + 1 for name, partition in offsets if name == topic
            )
            count = max([self.partition_counts.get(topic, 1), *inferred_counts])
            start_offsets[topic] = {
                n: offsets.get((topic, n), EARLIEST_OFFSET) for n in range(count)
            }
        return replace(
            self, options={"startingOffsets": json.dumps(start_offsets), **self.options}
        )


@dataclass
class SocketFeed(Feed):
    """Feed that reads lines from a TCP socket. Data sent while the job is down is lost."""

    host: str
    port: int
    resumable = False

    def timed_records(self, spark: SparkSession) -> DataFrame:
        source = (
            spark.readStream.format("socket")
            .options(host=self.host, port=self.port)
            .load()
        )
        return with_arrival_time(source.select(col("value").alias("line")))


@dataclass
class StreamFeed(Feed):
    """Feed that wraps any streaming DataFrame with a ``line`` column in place of a live source."""

    stream: DataFrame
    time_slack: int | None = None
    screened: bool = False

    def timed_records(self, spark: SparkSession) -> DataFrame:
        return (
            self.stream
            if "arrived_at" in self.stream.columns
            else with_arrival_time(self.stream)
        )


def with_arrival_time(df: DataFrame) -> DataFrame:
    """Set ``arrived_at`` to the micro-batch start time, which is stable across retries."""
    return df.withColumn("arrived_at", current_timestamp())


def decode_kafka_records(source: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic schema, decoding key and value as UTF-8."""
    return source.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("arrived_at"),
        make_valid_utf8(col("key").cast("string")).alias("record_key"),
        make_valid_utf8(col("value").cast("string")).alias("line"),
    )
