"""Resume a consumer group's page counting using only its offset ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from footfall.operators.offsets import PARTITION_KEYS, RECORD_KEYS, offset_ranges
from footfall.operators.pages import with_batch_start, count_page_hits
from footfall.operators.parsing import page_hits
from footfall.plans.consumers import PAGE_TOTALS_GROUP
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACCESS_TOPIC, LEDGER_SCHEMA, OFFSET_COMMITS
from footfall.streaming.page_totals import RunningTopPages

RANGES_PER_FILE = 1_000_000


@dataclass(kw_only=True)
class ConsumerTakeover(RunningTopPages):
    """Resume page counting from a group's committed offsets and extend its ledger every batch.

    The new ledger has an offset range and record count for each partition and 2-second arrival
    batch. Each range starts where the previous one ended, and the first at the committed offset,
    so the old and new ledgers together have no gaps or overlaps.
    """

    group: str = PAGE_TOTALS_GROUP
    ledger_schema = f"{LEDGER_SCHEMA}, batch_start bigint, records bigint"

    def progress(self, records: DataFrame) -> DataFrame:
        """Union the updated totals with a stateless projection of the record offsets."""
        offsets = with_batch_start(records).select(*RECORD_KEYS, "batch_start")
        totals = count_page_hits(page_hits(records, self.on_error()))
        return totals.unionByName(offsets, allowMissingColumns=True)

    def ranges(self, records: DataFrame, positions: DataFrame) -> DataFrame:
        batch_window = Window.partitionBy(*PARTITION_KEYS).orderBy("batch_start")
        start = coalesce(
            "position", F.min("from_offset").over(Window.partitionBy(*PARTITION_KEYS))
        )
        max_end = F.max("until_offset")
        previous_end = max_end.over(
            batch_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            offset_ranges(records, per=["batch_start"])
            .join(positions, PARTITION_KEYS, "full")
            .select(
                *PARTITION_KEYS,
                greatest(start, previous_end).alias("from_offset"),
                greatest(start, max_end.over(batch_window)).alias("until_offset"),
                "batch_start",
                coalesce("records", lit(0)).alias("records"),
            )
        )

    def ledger_files(self, records: DataFrame) -> int:
        """Return the number of ledger files to write, given at most one range per record."""
        return 1 + records.count() // RANGES_PER_FILE

    def result(self) -> DataFrame:
        """Return the new ledger. A partition with no records to read has one empty range."""
        was_read = count("batch_start").over(Window.partitionBy(*PARTITION_KEYS)) > 0
        return (
            self.ledger.read()
            .distinct()
            .groupBy(*PARTITION_KEYS, "batch_start")
            .agg(
                F.min("from_offset").alias("from_offset"),
                F.max("until_offset").alias("until_offset"),
                F.sum("records").alias("records"),
            )
            .withColumn("was_read", was_read)
            .filter(col("batch_start").isNotNull() | ~col("was_read"))
            .drop("was_read")
        )


def stream_consumer_takeover(
    spark: SparkSession, data_dir: str, group: str = PAGE_TOTALS_GROUP
) -> DataFrame:
    """Resume a group's page counting at its committed offsets and return the new ledger."""
    job = ConsumerTakeover(
        spark, group=group, earlier_commits=OFFSET_COMMITS.read(spark, data_dir)
    )
    return job.replay(Recording.of(data_dir, ACCESS_TOPIC))
