"""Tests for lossless WARC round trips and record recovery from synthetically corrupted archives."""

import gzip
import hashlib
import random
from itertools import islice

import pyarrow.parquet as pq
import pytest

from linkloom.llm import queries
from linkloom.llm.warc import (
    resolve_revisits,
    get_quarantined_ranges,
    read_warc,
    write_warc,
)
from linkloom.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    format_record,
    gzip_member,
    recover_records,
)
from tests.llm.corpus import generate_prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [generate_prose(seed, 80).encode() for seed in range(5)]
UNCOMPRESSED_RECORDS = [
    format_record({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{i}>"}, block)
    for i, block in enumerate(BLOCKS)
]
GZIPPED_RECORDS = [gzip_member(record, 6) for record in UNCOMPRESSED_RECORDS]


def reference_report(pages) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    last_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    return [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if last_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]


def test_round_trip_reports_all_pages_and_revisits(spark, sample_dir, tmp_path):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    bodies = [
        "é" * 500,
        "x" * 999,
        None,
        "",
        pages[0][2],
        f"\r\n\r\n{UNCOMPRESSED_RECORDS[0].decode()}\0",
    ] * 3 + ["y" * (17 << 20)]
    urls = [None, "http://a.test/é x\r\nWARC-Type: x"]
    pages += [(10_000 + i, urls[i % 2], html) for i, html in enumerate(bodies)]
    with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert sorted(
        map(tuple, queries.warc_round_trip(spark, str(tmp_path)).collect())
    ) == reference_report(pages)


def test_writes_standard_gzip_files_of_bounded_size(spark, tmp_path):
    rng = random.Random(0)
    pages = [
        (page_id, "http://a.test/", rng.randbytes(100_000).hex())
        for page_id in range(30)
    ]
    write_warc(
        spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1),
        f"{tmp_path}/out",
        file_bytes=1 << 20,
    )
    file_contents = [path.read_bytes() for path in tmp_path.glob("out/part-*")]
    assert max(map(len, file_contents)) < 1.2 * (1 << 20)
    records = [
        record
        for data in file_contents
        for record in recover_records(gzip.decompress(data))
    ]
    assert sorted(record.payload().decode() for record in records) == sorted(
        html for _, _, html in pages
    )


def test_handles_null_ids_and_duplicate_rows(spark, tmp_path):
    html = generate_prose(0, 300)
    pages = [
        (None, None, html),
        *[(1, "http://a.test/", html)] * 2,
        *[(2, "http://b.test/", html)] * 2,
    ]
    write_warc(spark.createDataFrame(pages, PAGE_SCHEMA), f"{tmp_path}/out")
    rows = (
        resolve_revisits(read_warc(spark, f"{tmp_path}/out"), ["url"])
        .orderBy("url")
        .collect()
    )
    assert [
        (row.url, row.record_type, row.original and row.original.url) for row in rows
    ] == [
        ("about:blank", "response", None),
        *[("http://a.test/", "revisit", "http://b.test/")] * 2,
        *[("http://b.test/", "response", None)] * 2,
    ]


def test_empty_table_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []


def test_quarantines_corrupt_ranges_and_continues_reading(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            [
                GZIPPED_RECORDS[0],
                GZIPPED_RECORDS[1][:90],
                GZIPPED_RECORDS[2],
                b"junk",
                UNCOMPRESSED_RECORDS[3],
            ]
        )
    )
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path))
    assert [row.payload for row in records_df.orderBy("offset").collect()] == [
        BLOCKS[0],
        None,
        BLOCKS[2],
        None,
        BLOCKS[3],
    ]
    corrupt_ranges = get_quarantined_ranges(records_df).orderBy("offset").collect()
    assert [(row.offset, row.length) for row in corrupt_ranges] == [
        (len(GZIPPED_RECORDS[0]), 90),
        (len(GZIPPED_RECORDS[0] + GZIPPED_RECORDS[2]) + 90, 4),
    ]
    assert (
        corrupt_ranges[0].damage.endswith("gzip member")
        and corrupt_ranges[1].damage == "no version line"
    )


@pytest.mark.parametrize(
    "records", [UNCOMPRESSED_RECORDS, GZIPPED_RECORDS], ids=["plain", "gzip"]
)
def test_truncated_record_does_not_affect_other_records(records):
    record_start = len(records[0])
    for truncated_length in range(1, len(records[1])):
        recovered = list(
            recover_records(
                b"".join([records[0], records[1][:truncated_length], *records[2:]])
            )
        )
        assert [item.block for item in recovered if isinstance(item, WarcRecord)] == [
            BLOCKS[0],
            *BLOCKS[2:],
        ]
        assert [item[:2] for item in recovered if isinstance(item, CorruptRange)] == [
            (record_start, record_start + truncated_length)
        ]


@pytest.mark.parametrize(
    "records", [UNCOMPRESSED_RECORDS, GZIPPED_RECORDS], ids=["plain", "gzip"]
)
def test_corrupt_byte_never_yields_invalid_blocks_or_unreported_ranges(records):
    for offset in range(len(records[0]), len(records[0] + records[1])):
        data = bytearray(b"".join(records))
        data[offset] ^= 0x15
        recovered = list(recover_records(bytes(data)))
        assert [item.block for item in recovered if isinstance(item, WarcRecord)] in (
            BLOCKS,
            [BLOCKS[0], *BLOCKS[2:]],
        )
        assert [0, *(item.end for item in recovered)] == [
            *(item.start for item in recovered),
            len(data),
        ]


def test_reads_multiple_records_from_one_gzip_member():
    data = gzip.compress(UNCOMPRESSED_RECORDS[0] + b"junk" + UNCOMPRESSED_RECORDS[1])
    assert [item[-1] for item in recover_records(data)] == [
        BLOCKS[0],
        "no version line",
        BLOCKS[1],
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_recovery_is_independent_of_chunk_size(size):
    parts = [
        GZIPPED_RECORDS[0],
        b"junk" * 9,
        UNCOMPRESSED_RECORDS[1],
        UNCOMPRESSED_RECORDS[2][:60],
        GZIPPED_RECORDS[2],
        GZIPPED_RECORDS[3][:70],
        UNCOMPRESSED_RECORDS[4],
        UNCOMPRESSED_RECORDS[0][:-9],
    ]
    data = b"".join(parts)
    recovered = list(
        recover_records(
            data[offset : offset + size] for offset in range(0, len(data), size)
        )
    )
    assert recovered == list(recover_records(data))
    assert [item.block for item in recovered if isinstance(item, WarcRecord)] == [
        *BLOCKS[:3],
        BLOCKS[4],
    ]


def test_recovery_consumes_input_lazily():
    chunks = iter([UNCOMPRESSED_RECORDS[0], b"junk", GZIPPED_RECORDS[1]] * 1000)
    assert [item[-1] for item in islice(recover_records(chunks), 3)] == [
        BLOCKS[0],
        "no version line",
        BLOCKS[1],
    ]
    assert len(list(chunks)) > 2900
