"""End-to-end CLI tests on small sets of synthetic pages and documents."""

import pytest

from linkloom.llm.cli import main
from linkloom.llm.queries import RANK_FILE, TOKENIZER_FILE
from linkloom.llm.segments import TOKEN_ID, vocabulary_path
from tests.llm.corpus import make_documents_df, generate_prose


def run_cli(*args) -> None:
    assert main(list(map(str, args))) == 0


def test_pages_round_trip_through_warc(spark, tmp_path):
    pages = [
        (page_id, f"http://a.test/{page_id}", generate_prose(page_id, 30))
        for page_id in range(3)
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages"
    )
    run_cli("archive", tmp_path / "pages", tmp_path / "warc")
    run_cli("salvage", tmp_path / "warc", tmp_path / "records")
    records = spark.read.parquet(f"{tmp_path}/records/record_type=response").collect()
    assert sorted((record.url, record.payload.decode()) for record in records) == [
        page[1:] for page in pages
    ]


def test_chained_jobs_read_upstream_output(spark, tmp_path):
    texts = [generate_prose(1, 40), "A fresh end."]
    make_documents_df(spark, [texts[0], " ".join(texts)], 1).write.parquet(
        f"{tmp_path}/documents"
    )
    run_cli("dedup-passages", tmp_path / "documents", tmp_path / "cut")
    run_cli(
        "encode", tmp_path / "cut", vocabulary_path(RANK_FILE), tmp_path / "encoded"
    )
    run_cli(
        "decode", tmp_path / "encoded", vocabulary_path(RANK_FILE), tmp_path / "decoded"
    )
    run_cli(
        "pack",
        tmp_path / "cut",
        vocabulary_path(TOKENIZER_FILE),
        tmp_path / "sequences",
    )
    encoded, decoded, (sequence,) = (
        sorted(spark.read.parquet(f"{tmp_path}/{name}").collect())
        for name in ("encoded", "decoded", "sequences")
    )
    assert [row.decoded.decode() for row in decoded] == texts
    assert sequence.ids == b"".join(
        row.ids + (2).to_bytes(TOKEN_ID.itemsize, "little") for row in encoded
    )


def test_usage_error_lists_missing_path_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["score-toxicity", "documents"])
    assert "labels, output" in capsys.readouterr().err
