"""Page hit counts per arrival-time window. No state carries over between windows."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.clock import Windows, window_bounds
from footfall.operators.pages import BATCH_SECONDS, top_pages_from_counts
from footfall.operators.parsing import page_hits
from footfall.sinks.tables import BatchTable
from footfall.sources.feeds import Feed
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACCESS_TOPIC
from footfall.streaming.job import StreamJob


@dataclass(kw_only=True)
class WindowPageCounts(StreamJob):
    """Append each window's per-page hit counts to a table once the window has closed."""

    trigger_seconds: int = BATCH_SECONDS
    windows: Windows = Windows.tumbling(BATCH_SECONDS)
    large_state = True
    has_watermark = True

    def counts(self, feed: Feed) -> DataFrame:
        return (
            page_hits(feed.watermarked(self.spark), self.on_error())
            .groupBy(self.windows.over("arrived_at"), "page")
            .agg(count("*").alias("hits"))
            .select(*window_bounds(), "page", "hits")
        )

    def writer(self, feed: Feed) -> DataStreamWriter:
        return self.append_to("counts", self.counts(feed))

    def result(self) -> DataFrame:
        schema = "window_start bigint, window_end bigint, page string, hits bigint"
        return self.appended("counts", schema)


@dataclass(kw_only=True)
class WindowTopPages(WindowPageCounts):
    """Publish each window's top ``k`` pages by hits once the window has closed.

    Counts for open windows are checkpointed, so a mid-window restart does not affect rankings.
    """

    k: int = 2

    @cached_property
    def rankings(self) -> BatchTable:
        schema = "window_start bigint, window_end bigint, rank bigint, page string, hits bigint"
        return self.batch_table("rankings", schema)

    def writer(self, feed: Feed) -> DataStreamWriter:
        return self.counts(feed).writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self.rankings.read()

    def _publish(self, closed_windows: DataFrame, batch_id: int) -> None:
        self.rankings.write(
            batch_id,
            top_pages_from_counts(
                closed_windows, self.k, ["window_start", "window_end"]
            ),
        )
        caption = f"Top {self.k} pages in {self.windows.length} seconds"
        self.announce(caption, self.rankings, batch_id, "window_start", "rank")


def batch_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per page in each 2-second batch of the access topic."""
    return _windows_to_batches(
        WindowPageCounts(spark).replay(Recording.of(data_dir, ACCESS_TOPIC))
    )


def topic_batch_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two pages in each 2-second batch of the access topic."""
    return _windows_to_batches(
        WindowTopPages(spark).replay(Recording.of(data_dir, ACCESS_TOPIC))
    )


def topic_batch_top_pages_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages in each 3-second batch, restarting the query midway."""
    job = WindowTopPages(spark, k=10, trigger_seconds=3, windows=Windows.tumbling(3))
    return _windows_to_batches(job.replay(Recording.of(data_dir, ACCESS_TOPIC), runs=2))


def stream_sliding_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two pages in 10-second windows sliding every 5 seconds."""
    job = WindowTopPages(spark, trigger_seconds=5, windows=Windows(10, 5))
    return job.replay(Recording.of(data_dir, ACCESS_TOPIC))


def _windows_to_batches(tumbling_windows: DataFrame) -> DataFrame:
    return tumbling_windows.withColumnRenamed("window_start", "batch_start").drop(
        "window_end"
    )
