"""A feed that tests populate manually, one batch of records at a time."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq

from footfall.folders import Location
from footfall.sources.recordings import RecordedFeed, Recording
from footfall.sources.tables import TOPIC_SCHEMA
from tests.support import make_arrow_table


class Inbox(RecordedFeed):
    def __init__(self, spark, folder: Path):
        self.files = folder / "records"
        self.files.mkdir(parents=True)
        super().__init__(
            Recording((str(self.files),)), Location(spark, str(folder / "clock"))
        )

    def deliver(self, rows) -> "Inbox":
        pq.write_table(
            make_arrow_table(rows, TOPIC_SCHEMA), self.files / f"{uuid.uuid4()}.parquet"
        )
        return self


def run(job, *feeds):
    """Run a job until it has consumed all available input, then return the job."""
    job.start(*feeds).awaitTermination()
    return job


def delete_last_commit(job) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(job.path("checkpoint")) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
