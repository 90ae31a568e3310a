"""Cumulative page hit counts since the start of a feed.

Totals are kept in Spark's state store, which is checkpointed with the source offsets. A micro-batch
processes only the totals it updated, regardless of how many pages have been seen.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.clock import MICROS, MILLIS, MINUTE, floor_to
from footfall.operators import offsets
from footfall.operators.offsets import PARTITION_KEYS
from footfall.operators.pages import (
    BATCH_SECONDS,
    top_pages_from_counts,
    count_page_hits,
)
from footfall.operators.parsing import page_hits
from footfall.operators.ranking import build_rank_order
from footfall.operators.sequences import chain_spans
from footfall.operators.sketches import frequent_items
from footfall.sinks.console import report
from footfall.sinks.tables import BatchTable, UpsertTable
from footfall.sources.feeds import Feed
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACCESS_LOG, ACCESS_TOPIC, LEDGER_SCHEMA
from footfall.streaming.job import StreamJob, cached

PAGE_COUNT_SCHEMA = "page string, hits bigint"
# Superseded rankings are retained for this many batches so that in-flight reads can finish.
RETAINED_RANKINGS = 10


@dataclass(kw_only=True)
class PageTotals(StreamJob):
    """Upsert each page's running hit total into a table. Idle pages never expire."""

    trigger_seconds: int = BATCH_SECONDS
    large_state = True

    @cached_property
    def totals(self) -> UpsertTable:
        return self.upsert_table("totals", PAGE_COUNT_SCHEMA, keys=["page"])

    def writer(self, feed: Feed) -> DataStreamWriter:
        totals = count_page_hits(page_hits(feed.records(self.spark), self.on_error()))
        return totals.writeStream.outputMode("update").foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_id, updates)


@dataclass(kw_only=True)
class Leaderboard(StreamJob):
    """Base class for jobs that publish the top ``k`` page totals after every micro-batch."""

    trigger_seconds: int = BATCH_SECONDS
    k: int = 2
    large_state = True
    measures = ("hits",)

    @cached_property
    def rankings(self) -> BatchTable:
        measures_ddl = ", ".join(f"{name} bigint" for name in self.measures)
        return self.batch_table("rankings", f"rank bigint, page string, {measures_ddl}")

    def result(self) -> DataFrame:
        return self.rankings.read_batches(self.rankings.last_id())

    def publish_leaders(self, updates: DataFrame, batch_id: int) -> None:
        """Merge the top ``k`` updated totals with the previous ranking and publish the result.

        Totals never decrease, so no other page can enter the top ``k``.
        """
        candidates = (
            top_pages_from_counts(updates.select("page", *self.measures), self.k)
            .unionByName(self.rankings.read_batches(batch_id - 1))
            .coalesce(1)
            .groupBy("page")
            .agg(*(F.max(name).alias(name) for name in self.measures))
        )
        self.rankings.write(batch_id, top_pages_from_counts(candidates, self.k))
        self.announce(f"Top {self.k} pages so far", self.rankings, batch_id, "rank")
        self.rankings.retire(before=batch_id - RETAINED_RANKINGS)


@dataclass(kw_only=True)
class RunningTopPages(Leaderboard):
    """Publish a topic's top pages after each micro-batch, then commit the processed offsets.

    ``earlier_commits`` is an existing offset ledger to resume from. It is read once, on the first
    start, and the feed begins at the offsets committed there by ``group``. Every batch commits an
    offset range for every known partition (empty if the partition was idle), so the latest batch
    of ``ledger`` contains all current offsets.
    """

    group: str = "running_top_pages"
    earlier_commits: DataFrame | None = None
    ledger_schema = LEDGER_SCHEMA

    @cached_property
    def ledger(self) -> BatchTable:
        return self.batch_table("ledger", self.ledger_schema)

    @cached_property
    def taken_over(self) -> BatchTable:
        schema = "topic string, partition_id bigint, until_offset bigint"
        return self.batch_table("taken_over", schema)

    def writer(self, feed: Feed) -> DataStreamWriter:
        if self.earlier_commits is not None and not self.taken_over.batch_ids():
            positions = offsets.get_committed_offsets(
                offsets.get_group_commits(self.earlier_commits, self.group)
            )
            self.taken_over.write(0, positions.toDF(*self.taken_over.columns))
        if self.taken_over.batch_ids():
            start_offsets = self.taken_over.read()
            positions = {
                (topic, partition): offset
                for topic, partition, offset in start_offsets.collect()
            }
            # A source that cannot seek also delivers records before the starting offsets.
            records = offsets.filter_unread(
                feed.starting_at(positions).records(self.spark), start_offsets
            )
        else:
            records = feed.records(self.spark)
        stream_writer = self.progress(records).writeStream.outputMode("update")
        return stream_writer.foreachBatch(self._publish_and_commit)

    def progress(self, records: DataFrame) -> DataFrame:
        """Compute page totals and partition offsets in one aggregation to keep them in sync."""
        return (
            page_hits(records, self.on_error("keep"))
            .groupingSets([["page"], PARTITION_KEYS], "page", *PARTITION_KEYS)
            .agg(
                count("*").alias("hits"),
                F.min("record_offset").alias("first_offset"),
                (F.max("record_offset") + 1).alias("next_offset"),
            )
        )

    def ranges(self, consumed_offsets: DataFrame, positions: DataFrame) -> DataFrame:
        """Build offset ranges to commit from ``progress`` and each partition's ``position``."""
        return consumed_offsets.join(positions, PARTITION_KEYS, "full").select(
            *PARTITION_KEYS,
            coalesce("position", "first_offset").alias("from_offset"),
            coalesce("next_offset", "position").alias("until_offset"),
        )

    def ledger_files(self, consumed_offsets: DataFrame) -> int:
        """Return the number of ledger files per batch. One range per partition fits in one file."""
        return 1

    def _publish_and_commit(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id:
            last_commits = self.ledger.read_batches(batch_id - 1).filter(
                col("batch_id") == batch_id - 1
            )
        else:
            last_commits = self.taken_over.read()
        positions = offsets.get_committed_offsets(last_commits).toDF(
            *PARTITION_KEYS, "position"
        )
        with cached(updates):
            self.publish_leaders(updates.filter(col("page").isNotNull()), batch_id)
            consumed_offsets = updates.filter(col("topic").isNotNull())
            commits = offsets.ranges_to_commits(
                self.ranges(consumed_offsets, positions), self.group, batch_id
            )
            # Coalescing would pull the sorts of all shuffle partitions into the write task.
            self.ledger.write_folding(
                batch_id, commits.repartition(self.ledger_files(consumed_offsets))
            )


@dataclass(kw_only=True)
class BackfilledTopPages(Leaderboard):
    """Publish the top pages across the access log lines in ``history`` and a live feed.

    The history is aggregated into a table before the stream starts. That table is read as a file
    source, which the checkpoint tracks, so a restart never double-counts it.
    """

    history: DataFrame
    k: int = 10
    measures = ("file_hits", "live_hits", "hits")

    def writer(self, feed: Feed) -> DataStreamWriter:
        history_table = self.batch_table("history", PAGE_COUNT_SCHEMA)
        if not history_table.batch_ids():
            history_table.write(
                0, count_page_hits(page_hits(self.history, self.on_error()))
            )
        zero, one = lit(0), lit(1)
        file_hits = history_table.stream().select(
            "page", col("hits").alias("file_hits"), zero.alias("live_hits")
        )
        live_hits = page_hits(feed.records(self.spark), self.on_error()).select(
            "page", zero.alias("file_hits"), one.alias("live_hits")
        )
        totals = (
            file_hits.unionByName(live_hits)
            .groupBy("page")
            .agg(
                F.sum("file_hits").alias("file_hits"),
                F.sum("live_hits").alias("live_hits"),
            )
            .withColumn("hits", col("file_hits") + col("live_hits"))
        )
        return totals.writeStream.outputMode("update").foreachBatch(
            self.publish_leaders
        )


@dataclass(kw_only=True)
class ExpiringPageTotals(StreamJob):
    """Maintain page totals that expire after ``idle_seconds`` without a hit.

    The output table is partitioned into time buckets (``slot``) one idle timeout wide. Each page's
    hits are sessionized, and a session is stored in the bucket of its last hit. A micro-batch
    therefore reads only adjacent buckets and writes the sessions it extends. Older buckets are
    dropped as whole partitions.
    """

    trigger_seconds: int = BATCH_SECONDS
    idle_seconds: int = 10 * MINUTE
    closes_windows = False
    has_watermark = True

    @cached_property
    def runs(self) -> UpsertTable:
        """Page sessions, with times in epoch microseconds. Only a page's latest row is current."""
        schema = "slot bigint, page string, hits bigint, first bigint, last bigint"
        return self.upsert_table("runs", schema, ["slot", "page"], part=col("slot"))

    def writer(self, feed: Feed) -> DataStreamWriter:
        # Keep heartbeat ticks and lines without a page, since they also advance the expiry cutoff.
        records = feed.with_ticks(
            self.spark, lambda lines: page_hits(lines, self.on_error("keep"))
        )
        hits = records.select("page", unix_micros("arrived_at").alias("instant"))
        return hits.writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        expiry_cutoff = self.runs.changes.note(self.runs.changes.last_id()).get(
            "alive_from"
        )
        return _get_latest_runs(
            self.runs.read().filter(col("last") >= lit(expiry_cutoff))
        ).select(
            "page",
            "hits",
            floor(col("first") / MILLIS).alias("first_ms"),
            floor(col("last") / MILLIS).alias("last_ms"),
        )

    def _publish(self, hits: DataFrame, batch_id: int) -> None:
        timeout_us = self.idle_seconds * MICROS
        bucket = col("slot")
        last_hit = col("last")
        spans = hits.groupBy(
            "page", floor_to(col("instant"), timeout_us).alias("slot")
        ).agg(
            count("*").alias("hits"),
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
        )
        with cached(spans):
            prev_cutoff = lit(
                self.runs.changes.note(batch_id - 1).get("alive_from", -(2**62))
            )
            expiry_cutoff = spans.agg(
                greatest(F.max(last_hit) - timeout_us, prev_cutoff)
            ).first()[0]
            buckets = spans.select(
                explode(array(bucket - timeout_us, bucket, bucket + timeout_us))
            )
            stored_sessions = _get_latest_runs(
                self.runs.read(spans.select("page"), parts=buckets)
            )
            all_spans = (
                spans.filter(col("page").isNotNull())
                .drop("slot")
                .unionByName(stored_sessions)
            )
            sessions = (
                chain_spans(all_spans, ["page"], "first", "last", timeout_us)
                .groupBy("page", col("session_start").alias("first"))
                .agg(F.sum("hits").alias("hits"), F.max(last_hit).alias("last"))
                .filter(last_hit >= expiry_cutoff)
                .withColumn("slot", floor_to(last_hit, timeout_us))
            )
            metadata = {"alive_from": expiry_cutoff}
            self.runs.upsert(
                batch_id,
                sessions,
                note=metadata,
                oldest_part=expiry_cutoff - 2 * timeout_us,
            )
        if self.echo:
            ranked_pages = self.result().orderBy(*build_rank_order("hits", "page"))
            report(
                f"Pages hit in the last {self.idle_seconds} seconds",
                ranked_pages,
                self.echo_rows,
            )


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    latest_run = F.max(struct("last", "first", "hits")).alias("run")
    return runs.groupBy("page").agg(latest_run).select("page", "run.*")


@dataclass(kw_only=True)
class HeavyHitterPages(StreamJob):
    """Track pages with at least ``share`` of all hits, using at most ``counters`` rows of state.

    Estimates never overcount, and undercount by less than total hits divided by ``counters``. Pages
    within that error bound of the threshold are also reported, so there are no false negatives.
    """

    trigger_seconds: int = BATCH_SECONDS
    share: float = 0.005
    counters: int = 1_000

    def __post_init__(self):
        if self.share * self.counters <= 1:
            raise ValueError("too few counters to find every page with this share")
        super().__post_init__()

    @cached_property
    def summaries(self) -> BatchTable:
        return self.batch_table("summaries", PAGE_COUNT_SCHEMA)

    def writer(self, feed: Feed) -> DataStreamWriter:
        hits = page_hits(feed.records(self.spark), self.on_error()).select("page")
        return hits.writeStream.foreachBatch(self._absorb)

    def result(self) -> DataFrame:
        batch_id = self.summaries.last_id()
        total = self._total_after(batch_id)
        return (
            self.summaries.read_batches(batch_id)
            .filter(col("hits") >= (self.share - 1 / self.counters) * total)
            .withColumnRenamed("hits", "estimated_hits")
            .withColumn("total_hits", lit(total).cast("long"))
        )

    def _absorb(self, hits: DataFrame, batch_id: int) -> None:
        with cached(count_page_hits(hits)) as counts:
            total = self._total_after(batch_id - 1) + (
                counts.agg(F.sum("hits")).first()[0] or 0
            )
            combined_counts = counts.unionByName(
                self.summaries.read_batches(batch_id - 1)
            )
            summary = frequent_items(combined_counts, "page", "hits", self.counters)
            self.summaries.write(batch_id, summary, note={"total_hits": total})
        self.summaries.retire(before=batch_id - 1)
        if self.echo:
            heavy_hitters = self.result().orderBy(
                *build_rank_order("estimated_hits", "page")
            )
            report("Heavy pages", heavy_hitters, self.echo_rows)

    def _total_after(self, batch_id: int) -> int:
        return self.summaries.note(batch_id).get("total_hits", 0)


def stream_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page totals for the whole access topic, restarting the query midway."""
    return PageTotals(spark).replay(Recording.of(data_dir, ACCESS_TOPIC), runs=2)


def topic_running_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published top two pages by cumulative hits in the access topic."""
    return RunningTopPages(spark).replay(Recording.of(data_dir, ACCESS_TOPIC), runs=2)


def backfill_then_live_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages after backfilling the access log and streaming the access topic."""
    job = BackfilledTopPages(spark, history=ACCESS_LOG.read(spark, data_dir))
    return job.replay(Recording.of(data_dir, ACCESS_TOPIC), runs=2)


def stream_page_totals_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the pages hit in the last ten minutes of the access topic."""
    return ExpiringPageTotals(spark).replay(Recording.of(data_dir, ACCESS_TOPIC))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hit counts for pages with at least 0.5% of the access topic's hits."""
    return HeavyHitterPages(spark).replay(Recording.of(data_dir, ACCESS_TOPIC), runs=2)
