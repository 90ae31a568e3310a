import gzip
import json
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import is_valid_utf8

from footfall.sources.feeds import SocketFeed, TopicFeed, decode_kafka_records
from footfall.sources.tables import TOPIC_SCHEMA
from footfall.sources.text import read_daily_logs, read_lines
from tests.support import at, make_df, collect_sorted_rows


def test_topic_feed_subscribes_from_the_earliest_offset():
    feed = TopicFeed(
        "broker.example:9092", ["a", "b"], options={"maxOffsetsPerTrigger": "9"}
    )
    assert feed.reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }


def test_topic_feed_starts_at_given_offsets_and_defaults_to_earliest():
    feed = TopicFeed("broker.example:9092", "a,b", partition_counts={"a": 3})
    options = feed.starting_at({("a", 1): 7, ("retired", 0): 9}).reader_options()
    assert json.loads(options["startingOffsets"]) == {
        "a": {"0": -2, "1": 7, "2": -2},
        "b": {"0": -2},
    }
    assert feed.starting_at({("retired", 0): 9}) == feed


def test_broker_time_disables_wall_clock_ticks(spark):
    feed = TopicFeed("broker.example:9092", "a", broker_time_slack=30)
    assert (feed.ticks(spark), feed.disorder_seconds()) == (None, 30)


def test_kafka_records_are_decoded_to_topic_schema(spark):
    kafka_df = make_df(
        spark,
        [
            (b"k", "é".encode() + b"\xff", "t", 3, 2**40, at(0)),
            (None, None, "t", 4, 0, at(0)),
        ],
        "key binary, value binary, topic string, partition int32, offset bigint, "
        "timestamp timestamp",
    )
    decoded_df = decode_kafka_records(kafka_df)
    assert decoded_df.dtypes == make_df(spark, [], TOPIC_SCHEMA).dtypes
    assert collect_sorted_rows(
        decoded_df.filter(is_valid_utf8("line")).drop("arrived_at")
    ) == [("t", 3, 2**40, "k", "é�")]
    assert decoded_df.filter("line IS NULL").count() == 1


def test_socket_feed_streams_timestamped_lines(spark):
    lines = SocketFeed("feed.example", 9999).watermarked(spark)
    assert lines.isStreaming
    assert dict(lines.dtypes) == {"line": "string", "arrived_at": "timestamp"}


def test_read_daily_logs_parses_date_and_server_from_path(spark, tmp_path):
    for server in ("web01", "web02"):
        (tmp_path / server).mkdir()
    (tmp_path / "web01/2025-02-05.log").write_bytes(b"first\r\n\nlast")
    (tmp_path / "web02/access.2025-02-06.txt.gz").write_bytes(
        gzip.compress(b"packed\n")
    )

    lines = (
        read_daily_logs(spark, str(tmp_path))
        .orderBy("server_name", "line_id")
        .collect()
    )
    assert [row[1:] for row in lines] == [
        *(("web01", date(2025, 2, 5), line) for line in ("first", "", "last")),
        ("web02", date(2025, 2, 6), "packed"),
    ]
    assert (
        len({row.line_id for row in lines}) == read_lines(spark, str(tmp_path)).count()
    )


def test_read_daily_logs_requires_date_in_filename(spark, tmp_path):
    (tmp_path / "access.log").write_text("line\n")
    with pytest.raises(SparkRuntimeException, match="no date in the name"):
        read_daily_logs(spark, str(tmp_path)).collect()
