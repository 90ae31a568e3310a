"""A fake Kafka connector that serves the single-partition topic ``web`` from a file."""

import json
from datetime import timedelta
from pathlib import Path

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from footfall.sources.feeds import TopicFeed
from tests.support import at

# A sentinel record that makes the connector fail if it is fetched.
UNREADABLE = "unreadable"


class FileTopic:
    def __init__(self, spark, file: Path):
        self.file, self.arrivals = file, []
        spark.dataSource.register(_make_connector(at(0), UNREADABLE))

    def send(self, *arrivals) -> None:
        """Append records to the topic, given as (seconds after T0, line) pairs."""
        self.arrivals += arrivals
        self.file.write_text(json.dumps(self.arrivals))

    def feed(self, **settings) -> TopicFeed:
        source_config = {
            "options": {"file": str(self.file)},
            "connector": "FileBackedKafka",
        }
        return TopicFeed("broker.example:9092", "web", **source_config, **settings)


def _make_connector(base_time, unreadable_line):
    """Build the data source from local classes, so Spark workers need not import this module."""

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert options["subscribe"] == "web"
            self.file = Path(options["file"])
            self.start = options["startingOffsets"]

        def initialOffset(self):
            return {
                "next": (
                    0
                    if self.start == "earliest"
                    else json.loads(self.start)["web"]["0"]
                )
            }

        def read(self, start):
            end = {"next": len(json.loads(self.file.read_text()))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            rows = []
            records = json.loads(self.file.read_text())[start["next"] : end["next"]]
            for offset, (seconds, line) in enumerate(records, start["next"]):
                assert line != unreadable_line
                sent_at = base_time + timedelta(seconds=seconds)
                rows.append((None, line and line.encode(), "web", 0, offset, sent_at))
            return iter(rows)

    class FileBackedKafka(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp"
            )

        def simpleStreamReader(self, schema):
            return Reader(self.options)

    return FileBackedKafka
