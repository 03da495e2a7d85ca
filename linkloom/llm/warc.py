"""Write web pages to WARC archives and read them back, recovering valid records from corrupt files.

I/O uses Spark's built-in writer and reader, so any file system works and task retries leave no
partially written archives.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.llm.frames import unpack_rows
from linkloom.llm.raw_files import iter_raw_streams, read_raw
from linkloom.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    format_record,
    gzip_member,
    recover_records,
    format_sha1_digest,
)
from linkloom.operators.joins import skew_aware_join
from linkloom.scratch import materialize

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 32 << 20
QUARANTINED = "quarantined"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Target size of the rows or batches that transfer records between Python and the JVM.
_CHUNK_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Each record is a gzip member. Each file is an archive of up to roughly ``file_bytes``, although Spark names it
    like a text file. Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    page_id is stored as a response and the rest as revisit records. The id goes in the ``WARC-Page-ID`` field.

    Null html is written as an empty payload, and a missing url as ``about:blank``. Rows with a null id are always
    responses. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select("page_id", col("url").cast("binary"), payload.alias("payload"))
    # Compare payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    rows = rows.withColumn("key", unhex(sha2("payload", 256)))
    eligible = rows.where(
        f"octet_length(payload) >= {min_revisit_bytes} AND page_id IS NOT NULL"
    )
    eligible = materialize(eligible.drop("payload"))
    originals = eligible.groupBy("key").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates = skew_aware_join(
        eligible.drop("url"), originals.where("n > 1").drop("n"), "key"
    ).where("page_id < original.page_id")
    # Include page_id in the join key to avoid skew from heavily duplicated pages.
    rows_to_write = skew_aware_join(
        rows, duplicates.distinct(), ["page_id", "key"], "left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks = rows_to_write.mapInArrow(
        partial(_iter_archive_chunks, date=date, level=level), "chunk binary"
    )
    writer = chunks.select(col("chunk").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, file_bytes // _CHUNK_BYTES)).text(
        output_dir, "none", lineSep="\0"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the archive or directory of archives at ``path``, compressed or uncompressed.

    Each row has the ``file``, the ``offset`` and ``length`` within it, ``record_type``, ``record_id``,
    ``refers_to``, ``url``, all header ``fields`` keyed by lowercase name, and the ``payload``. Corruption never
    fails the read: byte ranges that fail validation (see ``recover_records``) become rows of type 'quarantined',
    with the reason in ``damage``. Empty files produce no rows.

    Each file, whatever its size, is streamed by a single task that buffers one record or gzip member at a time.
    An incorrect content length makes the task read ahead by that many bytes.
    """
    return read_raw(spark, path).mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def get_quarantined_ranges(records: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges skipped by ``read_warc``, with the reason for each."""
    return records.where(col("record_type") == QUARANTINED).select(
        "file", "offset", "length", "damage"
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each record refers to, or null if there is none.

    ``records`` is evaluated twice, so materialize it first.
    """
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("target")
    )
    targets = responses.agg(first(struct(*columns)).alias("original"))
    # Fall back to the record's own id, since null join keys would all land in one partition.
    rows = records.select(
        coalesce("refers_to", "record_id").alias("target"), struct("*").alias("row")
    )
    result = struct(
        when(col("row.refers_to").isNotNull(), col("original")).alias("original")
    )
    return unpack_rows(
        skew_aware_join(rows, targets, "target", "left").withColumn("result", result)
    )


def _record_id_and_url(
    page_id: int | None, url: bytes | None, key: bytes
) -> tuple[str, str]:
    """Return a deterministic record id, which revisits can recompute, and the URL percent-encoded for a header."""
    uri = quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {key.hex()}').urn}>",
        uri,
    )


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    record_id, uri = _record_id_and_url(page["page_id"], page["url"], page["key"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["WARC-Page-ID"] = page["page_id"]
    if original:
        fields["WARC-Refers-To"], fields["WARC-Refers-To-Target-URI"] = (
            _record_id_and_url(**original, key=page["key"])
        )
        fields |= {"WARC-Refers-To-Date": date, "WARC-Profile": _REVISIT_PROFILE}
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(fields, http_header.encode() + (b"" if original else payload))


def _chunk_by_size[Item](
    items: Iterator[Item], size_of: Callable[[Item], int]
) -> Iterator[list[Item]]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _iter_archive_chunks(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of gzip members, omitting each chunk's final NUL byte, which the text writer restores as ``lineSep``.

    That byte is the high byte of the last member's size. If it is nonzero (16 MiB or more), an empty member is appended.
    """
    pages = (
        page
        for batch in batches
        for sub_batch in pa.table(batch).to_batches(256)
        for page in sub_batch.to_pylist()
    )
    for members in _chunk_by_size(
        (gzip_member(_format_page_record(page, date), level) for page in pages), len
    ):
        if members[-1][-1]:
            members.append(gzip_member(b"", level))
        yield pa.record_batch({"chunk": [b"".join(members)[:-1]]})


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in iter_raw_streams(batches):
        rows = (_record_to_row(path, item) for item in recover_records(content))
        for chunk in _chunk_by_size(
            rows, lambda row: max(row["length"], len(row.get("payload", b"")))
        ):
            yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


def _record_to_row(path: str, item: WarcRecord | CorruptRange) -> dict:
    location = {"file": path, "offset": item.start, "length": item.end - item.start}
    if isinstance(item, CorruptRange):
        return location | {"record_type": QUARANTINED, "damage": item.reason}
    return location | {
        "record_type": item.fields["warc-type"],
        "record_id": item.fields["warc-record-id"],
        "refers_to": item.fields.get("warc-refers-to"),
        "url": item.fields.get("warc-target-uri"),
        "fields": item.fields,
        "payload": item.payload(),
    }
