"""Consumers of a stored topic: offset tracking, unread records, and resuming from commits."""

from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from footfall.folders import materialize, create_scratch_folder
from footfall.operators import offsets, pages
from footfall.operators.offsets import PARTITION_KEYS, CONSUMER_KEYS, RECORD_KEYS
from footfall.operators.parsing import page_hits
from footfall.sinks.tables import BatchTable, UpsertTable
from footfall.sources.tables import (
    ACCESS_TOPIC,
    LEDGER_SCHEMA,
    OFFSET_COMMITS,
    TOPIC_SCHEMA,
)

PAGE_TOTALS_GROUP = "page_totals"


class Consumer:
    """Delivers one group's unread records. ``folder`` holds the output and the offset ledger."""

    def __init__(self, spark: SparkSession, folder: str, group: str):
        self.group = group
        self.ledger = BatchTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)
        self.delivered = BatchTable(spark, f"{folder}/delivered", TOPIC_SCHEMA)

    def take_over(self, ledger: DataFrame) -> None:
        """Initialize from a copy of an existing ledger, unless this consumer already has one."""
        if not self.ledger.batch_ids():
            self.ledger.write(0, ledger)

    def deliver(self, records: DataFrame) -> DataFrame:
        """Write the unread records, then commit their offsets. Return the offset ranges read.

        The ranges are derived from the written output. If a run stops between the two steps, the
        next one finds that output and commits it instead of redelivering the records.
        """
        run_id = self.ledger.last_id() + 1
        commits = offsets.get_group_commits(self.ledger.read(), self.group)
        unread = offsets.filter_unread(records, commits)
        if not unread.isEmpty():
            self.delivered.write(run_id, unread)
        ranges = offsets.offset_ranges(self.delivered.read_batches(run_id))
        if run_id in self.delivered.batch_ids():
            batch_id = commits.agg(coalesce(F.max("batch_id") + 1, lit(0))).first()[0]
            self.ledger.write(
                run_id, offsets.ranges_to_commits(ranges, self.group, batch_id)
            )
        return ranges


class ResumableTotals:
    """A table of page totals that is committed atomically with its source offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, "page string, hits bigint", keys=["page"])

    def position(self) -> DataFrame:
        """Return the offset up to which the totals are complete for each partition."""
        schema = "topic string, partition_id bigint, until_offset bigint"
        return self.table.changes.attachment(self.table.changes.last_id(), schema)

    def catch_up(self, records: DataFrame) -> DataFrame:
        """Merge records past the stored offsets into the totals and return the added hits."""
        stored_offsets = self.position()
        # Compute hits per page and end offsets per partition in a single pass.
        aggregates = materialize(
            page_hits(offsets.filter_unread(records, stored_offsets), on_error="keep")
            .groupingSets([["page"], PARTITION_KEYS], "page", *PARTITION_KEYS)
            .agg(
                count("*").alias("hits"),
                (F.max("record_offset") + 1).alias("until_offset"),
            )
        )
        added_hits = aggregates.filter(col("page").isNotNull()).select("page", "hits")
        end_offsets = aggregates.filter(col("topic").isNotNull()).select(
            *stored_offsets.columns
        )
        if not end_offsets.isEmpty():
            self.table.upsert(
                self.table.changes.last_id() + 1,
                self.table.combined(added_hits, {"hits": add}),
                attachment=offsets.get_committed_offsets(
                    end_offsets.unionByName(stored_offsets)
                ).toDF(*stored_offsets.columns),
            )
        return added_hits


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range that each 2-second batch reads from each access topic partition."""
    records = pages.with_batch_start(ACCESS_TOPIC.read(spark, data_dir))
    return offsets.offset_ranges(records, per=["batch_start"])


def unread_records(
    spark: SparkSession, data_dir: str, group: str = PAGE_TOTALS_GROUP
) -> DataFrame:
    """Return the access topic records that a consumer group has not yet processed."""
    unread = offsets.filter_unread(
        ACCESS_TOPIC.read(spark, data_dir), _read_commits(spark, data_dir, group)
    )
    return unread.select(*RECORD_KEYS, "line")


def commit_offsets(
    spark: SparkSession, data_dir: str, group: str = PAGE_TOTALS_GROUP
) -> DataFrame:
    """Deliver and commit a group's unread records; return every group's old and new offsets."""
    prior_commits = OFFSET_COMMITS.read(spark, data_dir)
    consumer = Consumer(spark, create_scratch_folder(spark, "consumer"), group)
    consumer.take_over(prior_commits)
    ranges = consumer.deliver(ACCESS_TOPIC.read(spark, data_dir))

    old_offsets = offsets.get_committed_offsets(prior_commits, ["consumer_group"]).toDF(
        *CONSUMER_KEYS, "old_offset"
    )
    new_offsets = offsets.get_committed_offsets(
        consumer.ledger.read(), ["consumer_group"]
    ).toDF(*CONSUMER_KEYS, "new_offset")
    records_read = coalesce("records", lit(0)).alias("records_read")
    return (
        new_offsets.join(old_offsets, CONSUMER_KEYS, "left")
        .join(ranges.withColumn("consumer_group", lit(group)), CONSUMER_KEYS, "left")
        .select(*CONSUMER_KEYS, "old_offset", "new_offset", records_read)
    )


def resume_page_totals(
    spark: SparkSession, data_dir: str, group: str = PAGE_TOTALS_GROUP
) -> DataFrame:
    """Compute page totals from a group's committed records, then resume and merge in the rest."""
    records = ACCESS_TOPIC.read(spark, data_dir)
    totals = ResumableTotals(spark, create_scratch_folder(spark, "totals"))
    prior_hits = totals.catch_up(
        offsets.filter_already_read(records, _read_commits(spark, data_dir, group))
    )
    added_hits = totals.catch_up(records)
    return (
        totals.table.read()
        .join(prior_hits.toDF("page", "hits_before"), "page", "left")
        .join(added_hits.toDF("page", "hits_added"), "page", "left")
        .select("page", "hits_before", "hits_added", "hits")
        .fillna(0)
    )


def replay_committed_batches(
    spark: SparkSession, data_dir: str, group: str = PAGE_TOTALS_GROUP
) -> DataFrame:
    """Recompute the top two pages of every past batch from a group's committed offset ranges."""
    hits = page_hits(ACCESS_TOPIC.read(spark, data_dir)).select(*RECORD_KEYS, "page")
    batches = offsets.assign_committed_batches(
        hits, _read_commits(spark, data_dir, group)
    )
    return pages.top_pages(batches, per=["batch_id"])


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition, and whether it can resume from its offset."""
    return offsets.compute_consumer_lag(
        ACCESS_TOPIC.read(spark, data_dir), OFFSET_COMMITS.read(spark, data_dir)
    )


def offset_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that a consumer skipped or processed more than once."""
    return offsets.find_gaps_and_overlaps(OFFSET_COMMITS.read(spark, data_dir))


def _read_commits(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    return offsets.get_group_commits(OFFSET_COMMITS.read(spark, data_dir), group)
