import gzip
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, substring_index

from footfall.llm import queries, queries_sql
from footfall.llm.warc_reader import read_archives, resolve_payloads
from footfall.llm.warc_writer import write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    assert_equals_sql,
    generate_text,
    write_table,
)
from tests.support import make_df, collect_sorted_rows


def make_warc_record(block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\nContent-Length: {len(block)}"
    return b"%s\r\n\r\n%s\r\n\r\n" % (header.encode(), block)


def test_round_trip_matches_sql(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(200_000, 1),
        make_warc_record(b"inner").decode(),
        *["<p>hot</p>"] * 300,
    ]
    urls = [
        None,
        "",
        "http://a.example/\r\nWARC-Type: forged",
        "http://a.example/" + "é" * 99_999,
    ]
    rows = [(i - 5, urls[i % 4], html) for i, html in enumerate(payloads)]
    data_dir = write_table(tmp_path, "pages", rows, PAGE_SCHEMA)
    result = queries.archive_round_trip(spark, data_dir)
    assert_equals_sql(result, data_dir, "pages", queries_sql.ARCHIVE_ROUND_TRIP)


def test_ignores_magic_bytes_inside_payloads(spark, tmp_path):
    # Adversarial payloads: nested archives, a record sharing its parent's end, and a bad length.
    blocks = [
        make_warc_record(b"inner") * 12,
        gzip.compress(make_warc_record(b"inner")) * 12,
        make_warc_record(b"rejoins the chain")[:-4],
        b"WARC/1.1\r\nContent-Length: 99999999999999999999999\r\n\r\n",
        b"",
    ]
    raw_records = [make_warc_record(block) for block in blocks]
    files = {
        "a b.warc": raw_records,
        "c.warc.gz": [gzip.compress(record, 0) for record in raw_records],
        "e.warc": [],
    }
    expected = []
    for filename, records in files.items():
        (tmp_path / filename).write_bytes(b"".join(records))
        *offsets, _ = accumulate(map(len, records), initial=0)
        expected += [
            (filename, offset, "two lines", block)
            for offset, block in zip(offsets, blocks)
        ]
    records_df = read_archives(spark, str(tmp_path), range_bytes=150)
    filename = substring_index("path", "/", -1)
    assert (
        collect_sorted_rows(records_df, filename, "offset", "headers.note", "payload")
        == expected
    )


def test_truncated_file_raises_or_returns_complete_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole")
        + make_warc_record(make_warc_record(b"inner") * 2)[:-20]
    )
    with pytest.raises(ValueError, match="cut.warc"):
        read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path), on_error="drop"), "payload"
    ) == [(b"whole",)]


def test_small_payloads_edge_case_keys_and_file_rollover(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        *((page_id, "u", "abé") for page_id in (None, 3, 3, 10, 10)),
    ]
    pages_df = make_df(spark, rows, PAGE_SCHEMA).withColumn("payload", lit(0))
    write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=4, compress=False, file_bytes=1
    )
    resolved_df = resolve_payloads(read_archives(spark, str(tmp_path)))
    assert len(list(tmp_path.rglob("*.warc"))) == len(rows)
    assert collect_sorted_rows(resolved_df.drop("payload_digest")) == [
        (None, "revisit", "10", 4),
        ("1", "response", None, 2),
        *[("10", "response", None, 4)] * 2,
        ("2", "response", None, 2),
        *[("3", "revisit", "10", 4)] * 2,
    ]


def test_empty_input(spark, tmp_path):
    data_dir = write_table(tmp_path, "pages", [], PAGE_SCHEMA)
    assert queries.archive_round_trip(spark, data_dir).collect() == []
