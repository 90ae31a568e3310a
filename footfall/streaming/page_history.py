"""Long-term page count history, kept small by compacting old batches into coarser rollups."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.clock import HOUR, MINUTE, floor_to, interval_start
from footfall.operators.joins import union_all
from footfall.operators.pages import BATCH_SECONDS
from footfall.operators.parsing import page_hits
from footfall.sinks.tables import BatchTable
from footfall.sources.feeds import Feed
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACCESS_TOPIC
from footfall.streaming.job import StreamJob, cached

PERIOD_SCHEMA = "period_start bigint, period_seconds int, page string, hits bigint"
# Level -> (its period length, the period length it is rolled up into), in seconds.
ROLLUP_LEVELS = {
    "hours": (HOUR, None),
    "minutes": (MINUTE, HOUR),
    "batches": (BATCH_SECONDS, MINUTE),
}


@dataclass(kw_only=True)
class PageCountHistory(StreamJob):
    """Store page counts per 2-second batch, and roll them up into minutes and hours as they age.

    A minute or hour is rolled up once its end is ``fold_after_seconds`` behind the latest record.
    Compaction reads only eligible counts, cleans up their files, and never rewrites an hour.

    Storing and compacting are numbered steps. A step commits with its last write, whose metadata
    lists the active directories, so an interrupted or retried step never loses or duplicates
    counts.
    """

    trigger_seconds: int = BATCH_SECONDS
    fold_after_seconds: int = 10 * MINUTE

    @cached_property
    def levels(self) -> dict[str, BatchTable]:
        return {
            level: self.batch_table(level, PERIOD_SCHEMA) for level in ROLLUP_LEVELS
        }

    def writer(self, feed: Feed) -> DataStreamWriter:
        hits = page_hits(feed.records(self.spark), self.on_error("keep"))
        return hits.select("arrived_at", "page").writeStream.foreachBatch(
            self._store_and_fold
        )

    def result(self) -> DataFrame:
        last_step = self.levels["batches"].last_id()
        active_steps = {
            **self._note(last_step)["unfolded"],
            "hours": [
                step for step in self.levels["hours"].batch_ids() if step <= last_step
            ],
        }
        stored = union_all(
            self._read(level, steps) for level, steps in active_steps.items()
        )
        return stored.groupBy(*stored.columns[:-1]).agg(F.sum("hits").alias("hits"))

    def _store_and_fold(self, hits: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        if self.levels["batches"].last_id() < step:
            self._store(hits, step)
        if self.levels["batches"].last_id() == step:
            self._fold(step + 1)
        last_step = self.levels["batches"].last_id()
        for level, steps in self._note(last_step)["unfolded"].items():
            table = self.levels[level]
            table.retire_batches(set(table.batch_ids()) - {last_step, *map(int, steps)})

    def _store(self, hits: DataFrame, step: int) -> None:
        batches = self.levels["batches"]
        metadata = self._note(batches.last_id())
        counts = hits.groupBy(
            interval_start("arrived_at", BATCH_SECONDS).alias("period_start"), "page"
        ).agg(
            count("*").alias("hits"),
            F.max(interval_start("arrived_at", 1)).alias("newest"),
        )
        with cached(counts):
            min_start, metadata["newest"] = counts.agg(
                F.min("period_start"),
                greatest(F.max("newest"), lit(metadata["newest"])),
            ).first()
            if min_start is not None:
                metadata["unfolded"]["batches"][step] = min_start
            valid_counts = counts.filter(col("page").isNotNull())
            batches.write(
                step,
                valid_counts.withColumn("period_seconds", lit(BATCH_SECONDS)),
                metadata,
            )

    def _fold(self, step: int) -> None:
        metadata = self._note(step - 1)

        def get_cutoff(seconds: int) -> int:
            return (metadata["newest"] - self.fold_after_seconds) // seconds * seconds

        eligible = {
            level: [
                n
                for n, min_start in steps.items()
                if min_start < get_cutoff(ROLLUP_LEVELS[level][1])
            ]
            for level, steps in metadata["unfolded"].items()
        }
        if not any(eligible.values()):
            return
        counts = union_all(map(self._read, eligible, eligible.values()))
        start = col("period_start")
        min_start = min(
            metadata["unfolded"][level].pop(n)
            for level in eligible
            for n in eligible[level]
        )
        for level, (seconds, rollup_seconds) in ROLLUP_LEVELS.items():
            df = (
                counts
                if rollup_seconds is None
                else counts.filter(start >= get_cutoff(rollup_seconds))
            )
            if level != "batches":
                if min_start >= get_cutoff(seconds):
                    continue
                df = _roll_up_counts(df.filter(start < get_cutoff(seconds)), seconds)
            if rollup_seconds is not None:
                metadata["unfolded"][level][step] = get_cutoff(rollup_seconds)
            self.levels[level].write(step, df, metadata if level == "batches" else None)

    def _note(self, step: int) -> dict:
        """Return step metadata: the latest timestamp and each uncompacted batch's earliest period."""
        default = {"newest": None, "unfolded": {"minutes": {}, "batches": {}}}
        return self.levels["batches"].note(step) or default

    def _read(self, level: str, steps) -> DataFrame:
        return self.levels[level].read_batches(*map(int, steps))


def _roll_up_counts(counts: DataFrame, seconds: int) -> DataFrame:
    start = floor_to(col("period_start"), seconds).alias("period_start")
    totals = counts.groupBy(start, "page").agg(F.sum("hits").alias("hits"))
    return totals.withColumn("period_seconds", lit(seconds))


def page_counts_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access topic's page counts by hour, minute or batch, depending on their age."""
    return PageCountHistory(spark).replay(Recording.of(data_dir, ACCESS_TOPIC), runs=2)
