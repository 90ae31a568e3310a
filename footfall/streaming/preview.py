"""Ad-hoc feed reports that apply a batch transformation to each micro-batch and print it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from footfall.operators.pages import BATCH_SECONDS, top_pages
from footfall.operators.parsing import page_hits
from footfall.sinks.console import report
from footfall.sources.feeds import Feed
from footfall.streaming.job import StreamJob


def print_each_batch(
    stream: DataFrame,
    caption: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    num_rows: int = 10,
) -> DataStreamWriter:
    """Return a writer that transforms each micro-batch and prints the first ``num_rows`` rows.

    ``transform`` may aggregate and sort. It sees one micro-batch, so no state carries over.
    """

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        report(f"{caption}, batch {batch_id}", transform(batch_df), num_rows)

    return stream.writeStream.foreachBatch(print_batch)


@dataclass(kw_only=True)
class TopPagesPreview(StreamJob):
    """Print the top ``k`` pages of each micro-batch immediately, without persisting them."""

    trigger_seconds: int = BATCH_SECONDS
    k: int = 2

    def writer(self, feed: Feed) -> DataStreamWriter:
        hits = page_hits(feed.records(self.spark), self.on_error()).select("page")
        return print_each_batch(
            hits,
            f"Top {self.k} pages",
            lambda batch_df: top_pages(batch_df, self.k),
            self.k,
        )
