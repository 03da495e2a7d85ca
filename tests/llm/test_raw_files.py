"""Tests that Spark reads raw files byte for byte (except a leading UTF-8 BOM), regardless of name or content."""

import gzip
import random
from urllib.parse import unquote

import pyarrow as pa

from linkloom.llm.raw_files import iter_raw_streams, read_raw


def test_preserves_files_spanning_multiple_splits_and_batches(
    spark, settings, tmp_path
):
    random_bytes = bytes(random.Random(0).choices(b"\r\n\0\xff\xc3a", k=50_000))
    files = {
        "a.warc.gz": gzip.compress(random_bytes),
        "b.warc": random_bytes + b"\r\n",
        "c [1].warc": b"\r\n\r\n" + random_bytes + b"\r",
        "d.bz2": random_bytes,
        "e.GZ": b"\r\n",
        "f.gzip": random_bytes,
        "warc": random_bytes,
        "marked.warc": b"\xef\xbb\xbfline\r\n",
    }
    for name, content in (files | {"empty.warc": b""}).items():
        (tmp_path / name).write_bytes(content)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )

    def reassemble_files(batches):
        for file_uri, chunks in iter_raw_streams(batches):
            yield pa.record_batch(
                {
                    "name": [unquote(file_uri.rpartition("/")[2])],
                    "content": [b"".join(chunks)],
                }
            )

    actual = (
        read_raw(spark, str(tmp_path))
        .mapInArrow(reassemble_files, "name string, content binary")
        .collect()
    )
    assert sorted(actual) == sorted((files | {"marked.warc": b"line\r\n"}).items())


def test_empty_directory(spark, tmp_path):
    assert read_raw(spark, str(tmp_path)).collect() == []
