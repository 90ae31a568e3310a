"""Consumer offset tracking for topics.

A ledger has one row for each half-open offset range that a consumer group committed. A group's
committed offset in a partition is its maximum ``until_offset`` for that partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    struct,
    when,
)

from footfall.folders import materialize
from footfall.operators.joins import broadcast_if_small, is_small, range_join
from footfall.operators.sequences import with_running_total, chain_spans

PARTITION_KEYS = ["topic", "partition_id"]
RECORD_KEYS = [*PARTITION_KEYS, "record_offset"]
CONSUMER_KEYS = ["consumer_group", *PARTITION_KEYS]


def offset_ranges(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the half-open offset range and record count of each partition."""
    return records.groupBy(*per, *PARTITION_KEYS).agg(
        F.min("record_offset").alias("from_offset"),
        (F.max("record_offset") + 1).alias("until_offset"),
        count("*").alias("records"),
    )


def ranges_to_commits(ranges: DataFrame, group: str, batch_id: int) -> DataFrame:
    """Convert offset ranges to ledger rows for the given consumer group and batch."""
    batch_cols = {"consumer_group": lit(group), "batch_id": lit(batch_id).cast("long")}
    return ranges.withColumns(batch_cols)


def get_group_commits(ledger: DataFrame, group: str) -> DataFrame:
    """Return the ledger rows of one consumer group."""
    return ledger.filter(col("consumer_group") == group)


def get_committed_offsets(ranges: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the ``committed_offset`` of each partition."""
    return ranges.groupBy(*per, *PARTITION_KEYS).agg(
        F.max("until_offset").alias("committed_offset")
    )


def filter_unread(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep batch or streaming records at or past one consumer group's committed offset."""
    return (
        _with_committed_offset(records, commits)
        .filter(_is_unread())
        .select(*records.columns)
    )


def filter_already_read(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep records before the committed offset; the complement of ``filter_unread``."""
    return (
        _with_committed_offset(records, commits)
        .filter(~_is_unread())
        .select(*records.columns)
    )


def assign_committed_batches(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each record once per ``batch_id`` in one consumer group's commits that covers it.

    Overlapping ranges within a batch are merged first, so the records need no deduplication.
    """
    batch_keys = [*PARTITION_KEYS, "batch_id"]
    ranges = materialize(
        chain_spans(
            _distinct_ranges(commits), batch_keys, "from_offset", "until_offset", gap=0
        )
        .groupBy(*batch_keys, col("session_start").alias("from_offset"))
        .agg(F.max("until_offset").alias("until_offset"))
    )
    matched = range_join(
        records, ranges, PARTITION_KEYS, "record_offset", "from_offset", "until_offset"
    )
    return matched.select("batch_id", *records.columns)


def compute_consumer_lag(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the lag of every consumer group in the ledger for every non-empty partition.

    Committed offsets split a partition into segments. Each record is counted once, in its segment,
    and a group's lag is the sum of the segment counts from its committed offset onward. Groups and
    partitions are cross-joined only after the records have been aggregated.
    """
    committed = materialize(get_committed_offsets(ledger, per=["consumer_group"]))
    bounds = committed.groupBy(*PARTITION_KEYS).agg(
        collect_set("committed_offset").alias("cuts")
    )
    record_offset = col("record_offset")
    segment_start = array_max(F.filter("cuts", lambda bound: bound <= record_offset))
    partitions = (
        records.join(
            broadcast(bounds) if is_small(committed) else bounds, PARTITION_KEYS, "left"
        )
        .withColumn("start", segment_start)
        .transform(offset_ranges, per=["start"])
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("until_offset").alias("until_offset"),
            collect_list(struct("start", "records")).alias("stretches"),
        )
    )
    groups = committed.select("consumer_group").distinct()
    group_partitions = partitions.crossJoin(broadcast_if_small(groups))

    committed_offset = col("committed_offset")
    end_offset = col("until_offset")
    state = (
        when(committed_offset.isNull(), "uncommitted")
        .when(committed_offset < col("from_offset"), "expired")
        .when(committed_offset > end_offset, "ahead")
        .when(committed_offset == end_offset, "caught_up")
        .otherwise("behind")
    )
    unread = F.filter(
        "stretches",
        lambda x: committed_offset.isNull() | (x["start"] >= committed_offset),
    )
    return group_partitions.join(committed, CONSUMER_KEYS, "left").select(
        *CONSUMER_KEYS,
        committed_offset,
        end_offset.alias("end_offset"),
        aggregate(unread["records"], lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "unread"
        ),
        state.alias("state"),
    )


def find_gaps_and_overlaps(ledger: DataFrame) -> DataFrame:
    """Find maximal offset ranges a group skipped (``gap``) or committed repeatedly (``overlap``).

    Coverage changes only at range boundaries. The deltas of adjacent ranges cancel out in the
    aggregation, so only a partition's gaps and overlaps need to be sorted.
    """
    boundaries = array(
        struct(col("from_offset").alias("offset"), lit(1).alias("change")),
        struct(col("until_offset").alias("offset"), lit(-1).alias("change")),
    )
    deltas = (
        _distinct_ranges(ledger)
        .select(*CONSUMER_KEYS, inline(boundaries))
        .groupBy(*CONSUMER_KEYS, "offset")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    coverage = col("running_total")
    transitions = (
        with_running_total(materialize(deltas), CONSUMER_KEYS, "offset", "change")
        .filter(
            _classify_coverage(coverage) != _classify_coverage(coverage - col("change"))
        )
        .select(
            *CONSUMER_KEYS,
            "offset",
            "change",
            _classify_coverage(coverage).alias("kind"),
        )
    )
    return (
        with_running_total(materialize(transitions), CONSUMER_KEYS, "offset", "change")
        .filter((col("kind") != "sound") & col("next_position").isNotNull())
        .withColumnsRenamed({"offset": "from_offset", "next_position": "until_offset"})
        .select(*CONSUMER_KEYS, "from_offset", "until_offset", "kind")
    )


def _with_committed_offset(records: DataFrame, commits: DataFrame) -> DataFrame:
    return records.join(
        broadcast_if_small(get_committed_offsets(commits)), PARTITION_KEYS, "left"
    )


def _is_unread() -> Column:
    committed_offset = col("committed_offset")
    return committed_offset.isNull() | (col("record_offset") >= committed_offset)


def _distinct_ranges(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("from_offset") < col("until_offset")).distinct()


def _classify_coverage(coverage: Column) -> Column:
    return when(coverage == 0, "gap").when(coverage == 1, "sound").otherwise("overlap")
