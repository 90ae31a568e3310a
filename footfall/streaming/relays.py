"""Relays: small queries that copy a feed into a journal, which the job reads instead of the feed.

A job's own query cannot resume a socket source or retain the records its watermark drops. An
upstream relay can do both.
"""

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.folders import create_scratch_folder
from footfall.functions.clock import MICROS, floor_to
from footfall.operators.offsets import PARTITION_KEYS
from footfall.operators.sequences import POSITION_BLOCK_SIZE
from footfall.sinks.tables import BatchTable
from footfall.sources.feeds import Feed, StreamFeed

log = logging.getLogger(__name__)


class Relay:
    """Write a non-replayable feed to a journal, reconnecting to the feed on every start."""

    def __init__(self, spark: SparkSession, feed: Feed, folder: str):
        self.spark, self.folder = spark, folder
        self.records = feed.records(spark)
        self.slack = feed.time_slack
        self.journal = BatchTable(
            spark, f"{folder}/journal", self.records.schema.toDDL()
        )
        self._first_id = self.journal.last_id() + 1
        self._written_at: dict[int, float] = {}

    def start(self) -> StreamingQuery:
        writer = self.records.writeStream.foreachBatch(self.pass_on)
        writer = writer.option("checkpointLocation", self.checkpoint())
        return writer.trigger(processingTime="1 second").start()

    def output(self) -> Feed:
        """Return the journal as a feed for the downstream job."""
        return StreamFeed(self.journal.stream(), self.slack, screened=True)

    def checkpoint(self) -> str:
        return create_scratch_folder(self.spark, "relay")

    def pass_on(self, records: DataFrame, batch_id: int) -> None:
        self._write(self._first_id + batch_id, records)

    def free(self, consumed_until: float) -> None:
        """Purge batches written before ``consumed_until``, which the job has already read."""
        consumed_ids = [
            batch_id
            for batch_id, ts in list(self._written_at.items())
            if ts < consumed_until
        ]
        for batch_id in consumed_ids:
            del self._written_at[batch_id]
        if consumed_ids:
            # Keep the latest two: a restart continues from their batch IDs and may replay the last.
            self.journal.retire(before=max(consumed_ids) - 1)

    def _write(self, batch_id: int, records: DataFrame, **metadata: int | None) -> None:
        self.journal.write(batch_id, records, metadata)
        self._written_at[batch_id] = time.time()


class ValidatingRelay(Relay):
    """Forward records whose timestamps are safe for watermarking and quarantine the rest.

    A topic record would close windows early if its timestamp is more than the feed's ``time_slack``
    ahead of the wall clock, or of both adjacent records in its partition. A record that lags
    earlier micro-batches by more than that tolerance is too late for its window.
    """

    def __init__(self, spark: SparkSession, feed: Feed, folder: str):
        super().__init__(spark, feed, folder)
        schema = f"{self.journal.schema}, reason string"
        self.set_aside = BatchTable(spark, f"{folder}/set_aside", schema)

    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def pass_on(self, records: DataFrame, batch_id: int) -> None:
        arrival = unix_micros("arrived_at")
        tolerance = self.slack * MICROS
        stream_time = lit(self.journal.note(batch_id - 1).get("clock")).cast("long")
        # Reuse the stored wall-clock time so that a retried batch is split the same way.
        now = self.set_aside.note(batch_id).get("now", round(time.time() * MICROS))
        offset = col("record_offset")
        offset_window = Window.partitionBy(
            *PARTITION_KEYS, floor_to(offset, POSITION_BLOCK_SIZE)
        ).orderBy(offset)
        prev_time = lag(arrival).over(offset_window)
        next_time = lead(arrival).over(offset_window)
        ref_time = least(
            lit(now),
            when(next_time.isNotNull(), greatest(prev_time, next_time, stream_time)),
        )
        reason = when(arrival > ref_time + tolerance, "future").when(
            arrival < stream_time - tolerance, "late"
        )
        classified = records.withColumn("reason", reason).persist()
        is_valid = col("reason").isNull()
        try:
            max_arrival = greatest(F.max(when(is_valid, arrival)), stream_time)
            rejected_count, max_arrival = classified.agg(
                count("reason"), max_arrival
            ).first()
            if rejected_count:
                log.warning(
                    "set %d records aside in %s",
                    rejected_count,
                    self.set_aside.folder.path,
                )
                self.set_aside.write(
                    batch_id, classified.filter(~is_valid), note={"now": now}
                )
            self._write(batch_id, classified.filter(is_valid), clock=max_arrival)
        finally:
            classified.unpersist()


class RelayedQuery(StreamingQuery):
    """Wrap a job's query and its relays, stopping them together and propagating relay failures."""

    def __init__(self, query: StreamingQuery, relays: list[Relay]):
        super().__init__(query._jsq)
        self._relays = {relay: relay.start() for relay in relays}

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for termination while monitoring the relays and purging consumed journal batches."""
        deadline = None if timeout is None else time.monotonic() + timeout
        try:
            while not super().awaitTermination(min(timeout or 1, 1)):
                self._tend_relays()
                if deadline is not None and time.monotonic() >= deadline:
                    return False
        except BaseException:
            self.stop()
            raise
        self.stop()
        return True

    def stop(self) -> None:
        for query in self._relays.values():
            query.stop()
        super().stop()

    def _tend_relays(self) -> None:
        # The first micro-batch may be a replay. Any later one has read all data available to it.
        is_caught_up = len(self._jsq.recentProgress()) > 1
        for relay, query in self._relays.items():
            if error := query.exception():
                raise error
            if is_caught_up:
                relay.free(
                    datetime.fromisoformat(self.lastProgress.timestamp).timestamp()
                )
