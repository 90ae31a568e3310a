"""Write web pages as WARC 1.1 archives, deduplicating identical payloads."""

import gzip
import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    lit,
    lpad,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
)

from footfall.folders import Draft, Location
from footfall.llm.scratch import store
from footfall.llm.text import let
from footfall.llm.workers import resolve_file_system, prepare_workers
from footfall.operators.joins import skew_join

FILE_BYTES = 2**30
KEY_HEADER = "WARC-Page-ID"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Standard WARC profile for revisits whose payload digest matches an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
    captured_at: datetime | None = None,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per row to new files in ``folder``, which all executors must have access to.

    The payload is the full HTML in UTF-8, or empty if it is null. Among identical payloads of at
    least ``min_revisit_bytes``, the row with the largest key becomes a ``response`` and the others
    become ``revisit`` records that refer to it. Rows tied on that key are all responses, and null
    keys sort lowest. The key is stored in the ``WARC-Page-ID`` header. A null URL is written as
    ``about:blank``, and line breaks in URLs are percent-encoded. Other columns are ignored, and
    empty input produces no files.

    With ``compress``, each record is a separate gzip member. Files roll over once they reach
    ``file_bytes``. Only files from task attempts that Spark has accepted are moved into the folder,
    so a task that runs twice does not duplicate records.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder = Location(spark, folder).qualified()
    pages = pages.select(
        struct(col(key_col).alias("value")).alias("key"),
        coalesce(url_col, lit("about:blank")).alias("url"),
        coalesce(html_col, lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    dedup_candidates = store(
        pages.filter(F.length("payload") >= min_revisit_bytes).select("key", "content")
    )
    originals = store(
        dedup_candidates.groupBy("content")
        .agg(F.max("key").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    revisits = store(
        skew_join(dedup_candidates, originals, ["content"], weight="copies")
        .filter(col("key") != col("original"))
        .distinct()
    )
    records = pages.join(revisits, ["key", "content"], "left").select(
        _serialize_record(captured_at or datetime.now(UTC))
    )

    with Draft(Location(spark, folder)) as staging:
        staging_dir = staging.path

        def write(batches):
            return _write_files(batches, staging_dir, compress, file_bytes)

        def publish(batches):
            return _publish_files(batches, staging_dir, folder)

        store(
            store(records.mapInArrow(write, "name string")).mapInArrow(
                publish, "name string"
            )
        )


def base32_sha1(content: Column) -> Column:
    """Return the SHA-1 of ``content`` in uppercase base32, the format used for WARC digests."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return concat(*(lpad(group, 8, "0") for group in groups))

    return translate(let(sha1(content), hex_to_base32), CONV_DIGITS, BASE32_DIGITS)


def _record_id(key: Column) -> Column:
    """Derive a UUIDv8 from the key and payload, so a revisit can compute its response's ID."""

    def hex_to_uuid(digest: Column) -> Column:
        spans = (1, 8), (9, 4), (13, 3), (16, 3), (19, 12)
        parts = (substring(digest, start, length) for start, length in spans)
        return format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *parts)

    return let(sha2(concat("content", to_json(key).cast("binary")), 256), hex_to_uuid)


def _serialize_record(captured_at: datetime) -> Column:
    payload = col("payload")
    is_revisit = col("original").isNotNull()
    http_head = format_string(HTTP_HEAD, F.length(payload))
    body = when(is_revisit, lit(b"")).otherwise(payload)
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("key")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _escape_newlines(col("url")),
        KEY_HEADER: _escape_newlines(col("key.value").cast("string")),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(payload)),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_head) + F.length(body)).cast("string"),
    }
    # Headers with null values are omitted.
    lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    head = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_head)
    return concat(head.cast("binary"), body, lit(b"\r\n\r\n")).alias("record")


def _escape_newlines(value: Column) -> Column:
    return replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, compress: bool, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_file_system(folder)
    records = (record for batch in batches for record in batch["record"].to_pylist())
    for first_record in records:
        name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc{'.gz' * compress}"
        with file_system.open_output_stream(
            f"{root}/{name}", None, buffer_size=2**20
        ) as file:
            for record in itertools.chain([first_record], records):
                file.write(gzip.compress(record, 6, mtime=0) if compress else record)
                if file.tell() >= file_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _publish_files(
    batches: Iterable[pa.RecordBatch], staging_dir: str, output_dir: str
) -> Iterator[pa.RecordBatch]:
    (file_system, source), (_, target) = resolve_file_system(
        staging_dir
    ), resolve_file_system(output_dir)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if not file_system.get_file_info(f"{target}/{name}").is_file:
                file_system.move(f"{source}/{name}", f"{target}/{name}")
        yield batch
