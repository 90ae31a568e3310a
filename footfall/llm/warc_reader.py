"""Read WARC archives in parallel byte ranges, validating boundaries against the record chain.

A task cannot tell from its range alone whether magic bytes really start a record: a payload may
contain them, or even a whole archive. Tasks therefore only emit candidates, each with the offset
at which the next record would start. The valid records are those reachable from the file's first
byte. They are found by pointer jumping, first within each range and then across ranges.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    md5,
    sequence,
    struct,
    when,
)

from footfall.llm.scratch import store
from footfall.llm.warc_writer import KEY_HEADER, base32_sha1
from footfall.llm.workers import resolve_file_system, prepare_workers
from footfall.operators.joins import skew_join

RANGE_BYTES = 4 * 2**20
TASK_BYTES = 128 * 2**20
BATCH_BYTES = 4 * 2**20
READ_BYTES = 4096

PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAGIC_BYTES = 10
HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):[ \t]*(.*)\r\n")
RECORD_END = b"\r\n\r\n"

RECORD_SCHEMA = "path string, offset long, headers map<string, string>, http_head binary, payload binary"
RECORD_TYPES = (
    pa.string(),
    pa.int64(),
    pa.map_(pa.string(), pa.string()),
    pa.binary(),
    pa.binary(),
)


def read_archives(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    on_error: str = "fail",
) -> DataFrame:
    """Read records from the ``.warc`` and ``.warc.gz`` files at ``path`` (folder, file or glob).

    Returns ``path``, ``offset``, ``headers`` keyed by lowercase name, ``http_head`` (null unless
    the record contains an HTTP message) and ``payload``. Compressed files must have one gzip member
    per record. Records may span multiple ranges. Empty files and folders produce no records.

    A record chain that ends before the end of its file means the file is truncated or corrupt. This
    raises an error; with ``on_error="drop"`` the records before that point are returned instead.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError('on_error must be "fail" or "drop"')
    prepare_workers(spark)
    listing = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    files = store(listing.select("path", "length").filter(col("length") > 0))
    total_bytes, max_file_bytes = (
        size or 1 for size in files.agg(F.sum("length"), F.max("length")).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )

    range_starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    candidates = store(
        files.select("path", "length", explode(range_starts).alias("start"))
        .withColumn("end", least(col("start") + range_bytes, "length"))
        .repartition(num_partitions)
        .mapInArrow(_find_candidates, "path string, offset long, exit long")
    )
    entry_points = _filter_reachable_candidates(
        candidates, hops=(max_file_bytes - 1) // range_bytes
    )
    if on_error == "fail":
        end_offsets = entry_points.select("path", col("exit").alias("length"))
        if corrupt_file := files.join(end_offsets, ["path", "length"], "anti").first():
            raise ValueError(
                f"the chain of records breaks off in {corrupt_file['path']}"
            )
    return entry_points.repartition(num_partitions).mapInArrow(
        _read_records, RECORD_SCHEMA
    )


def resolve_payloads(records: DataFrame) -> DataFrame:
    """Resolve each response and revisit record to the size and digest of its full payload.

    Returns ``key`` (the text of the ``WARC-Page-ID`` header), ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest``. Size and digest are computed from the response payload
    as read. The last three columns are null for a revisit whose response is not in ``records``.
    """
    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    payload_metadata = struct(
        headers[KEY_HEADER.lower()].alias("key"),
        length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(col("payload")).alias("payload_digest"),
    )
    original_id = when(is_response, headers["warc-record-id"]).otherwise(
        headers["warc-refers-to"]
    )
    captures = store(
        records.filter(headers["warc-type"].isin("response", "revisit")).select(
            headers[KEY_HEADER.lower()].alias("key"),
            headers["warc-type"].alias("record_type"),
            md5(coalesce(original_id, lit(""))).alias("original"),
            when(is_response, payload_metadata).alias("own"),
        )
    )
    originals = store(
        captures.groupBy("original").agg(
            F.max("own").alias("full"), count("*").alias("uses")
        )
    )
    return skew_join(captures, originals, ["original"], weight="uses").select(
        "key",
        "record_type",
        when(col("own").isNull(), col("full.key")).alias("refers_to"),
        "full.payload_bytes",
        "full.payload_digest",
    )


def _filter_reachable_candidates(candidates: DataFrame, hops: int) -> DataFrame:
    """Keep the candidates where a file's record chain enters a range, using pointer doubling."""
    offset_key = ["path", "offset"]
    jump_key = ["path", "jump"]
    is_first = col("offset") == 0
    exits = candidates.select("path", "exit").distinct()
    entry_candidates = candidates.join(exits.toDF(*offset_key), offset_key, "semi")
    nodes = store(
        entry_candidates.union(candidates.filter(is_first)).withColumns(
            {"jump": col("exit"), "reached": is_first}
        )
    )
    for _ in range(hops.bit_length()):
        reached_targets = (
            nodes.filter("reached")
            .select(*jump_key, "reached")
            .toDF(*offset_key, "landed")
        )
        next_jumps = nodes.select(*offset_key, "jump").toDF(*jump_key, "onward")
        nodes = store(
            nodes.join(reached_targets, offset_key, "left")
            .join(next_jumps, jump_key, "left")
            .select(
                *offset_key,
                "exit",
                col("onward").alias("jump"),
                coalesce("landed", "reached").alias("reached"),
            )
        )
    return nodes.filter("reached").select(*offset_key, "exit")


def _find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidate offsets, each with the ``exit`` where its chain ends or leaves the range."""
    for path, file_size, start, end in _iter_rows(batches):
        is_gzip = path.endswith(".gz")
        with _open(path) as file:
            file.seek(start)
            content = file.read(end - start + MAGIC_BYTES)
            matches = (GZIP_MAGIC if is_gzip else PLAIN_MAGIC).finditer(content)
            offsets = [
                start + match.start()
                for match in matches
                if start + match.start() < end
            ]
            links = [
                (offset, _find_record_end(file, offset, file_size, is_gzip))
                for offset in offsets
            ]
        if links := [link for link in links if link[1]]:
            offsets, exits = np.array(links).T
            while True:
                next_indices = offsets.searchsorted(exits).clip(max=len(offsets) - 1)
                if not (has_next := offsets[next_indices] == exits).any():
                    break
                exits = np.where(has_next, exits[next_indices], exits)
            yield pa.record_batch(
                {"path": [path] * len(links), "offset": offsets, "exit": exits}
            )


def _find_record_end(
    file: BinaryIO, offset: int, file_size: int, is_gzip: bool
) -> int | None:
    """Return the end of the record at ``offset`` (None if invalid) without buffering its block."""
    file.seek(offset)
    try:
        if is_gzip:
            prefix = b""
            for chunk in _decompress_gzip_member(file):
                prefix += chunk[: MAGIC_BYTES - len(prefix)]
            return file.tell() if PLAIN_MAGIC.match(prefix) else None
        _, block_bytes = _read_headers(file)
        file.seek(min(file.tell() + block_bytes, file_size))
        return file.tell() if file.read(len(RECORD_END)) == RECORD_END else None
    except (ValueError, zlib.error):
        return None


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, start, end in _iter_rows(batches):
        with _open(path) as file:
            file.seek(start)
            rows, buffered_bytes = [], 0
            while (offset := file.tell()) < end:
                rows.append((path, offset, *_read_record(file, path.endswith(".gz"))))
                buffered_bytes += len(rows[-1][-1])
                if buffered_bytes >= BATCH_BYTES or file.tell() >= end:
                    columns = list(map(pa.array, zip(*rows), RECORD_TYPES))
                    yield pa.record_batch(
                        columns,
                        names=["path", "offset", "headers", "http_head", "payload"],
                    )
                    rows, buffered_bytes = [], 0


def _read_record(
    file: BinaryIO, is_gzip: bool
) -> tuple[dict[str, str], bytes | None, bytes]:
    source = io.BytesIO(b"".join(_decompress_gzip_member(file))) if is_gzip else file
    headers, block_bytes = _read_headers(source)
    block = source.read(block_bytes)
    if source.read(-1 if is_gzip else len(RECORD_END)).strip():
        raise ValueError("a gzip member must hold exactly one record")
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    http_head, _, payload = block.partition(RECORD_END)
    return headers, http_head, payload


def _read_headers(source: BinaryIO) -> tuple[dict[str, str], int]:
    """Parse a record's headers and block length. Repeated headers are joined with commas."""
    if not PLAIN_MAGIC.match(source.read(MAGIC_BYTES)):
        raise ValueError("not a WARC record")
    headers, name = {}, None
    while (line := source.readline()) != b"\r\n":
        if field := HEADER_FIELD_PATTERN.fullmatch(line):
            name = field[1].decode().lower()
            value = field[2].strip().decode(errors="replace")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        elif name and line.startswith((b" ", b"\t")):
            headers[name] += f" {line.strip().decode(errors='replace')}"
        else:
            raise ValueError("not a WARC header field")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a WARC record needs a Content-Length")
    return headers, int(headers["content-length"])


def _decompress_gzip_member(file: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the file positioned just after it."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        if not (compressed := file.read(READ_BYTES)):
            raise ValueError("the gzip member is cut off")
        yield decompressor.decompress(compressed)
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterable]:
    return (row.values() for batch in batches for row in batch.to_pylist())


def _open(path: str) -> BinaryIO:
    file_system, file_path = resolve_file_system(path)
    return io.BufferedReader(file_system.open_input_file(file_path), 2**18)
