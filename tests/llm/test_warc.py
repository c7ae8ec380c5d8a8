"""Test WARC reading and writing with synthetic pages and archives, some intentionally corrupted."""

import gzip
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnotnull, lit

from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, run_sql
from tests.support import assert_same_rows
from tillhouse.llm import warc
from tillhouse.llm.corpus import SCHEMAS
from tillhouse.llm.statements import ARCHIVED_PAGES_SQL
from tillhouse.llm.warc_files import Record, rewrite_as_members
from tillhouse.sources.literals import create_literal_df

BLOCK = b"\xff\r\n\r\nWARC/1.0\r\n"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n  line\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: a:b\r\nContent-Length: 15\r\n\r\n%b\r\n\r\n"
    % BLOCK,
]


def pages(spark, rows):
    return create_literal_df(spark, rows, SCHEMAS["pages"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def read_uri_bytes(uri: str) -> bytes:
    return Path(unquote(urlparse(uri).path)).read_bytes()


def make_archives_df(spark, tmp_path, *contents: bytes):
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.warc.gz").write_bytes(content)
    return create_literal_df(
        spark, [(path.as_uri(),) for path in tmp_path.glob("*.gz")], "archive string"
    )


def round_trip(pages_df, tmp_path, **options):
    archives_df = warc.write_pages(pages_df, str(tmp_path / "streams"), **options)
    return warc.read_records(
        warc.read_index(warc.normalise(archives_df, str(tmp_path / "seek able é")))
    )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path, no_broadcasts
):
    bodies = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", "é" * 500, "x" * 999] * 3
    urls = [None, "http://example.org/é", "http://example.org/\r\nWARC-Type: forged"]
    pages_df = pages(
        spark, [(i - 5, urls[i % 3], body) for i, body in enumerate(bodies)]
    )
    records_df = round_trip(pages_df, tmp_path, archive_bytes=3000)
    assert len(list((tmp_path / "streams").iterdir())) > 4
    assert_same_rows(
        warc.describe_pages(records_df), run_sql(ARCHIVED_PAGES_SQL, pages=pages_df)
    )
    for fields, payload in records_df.collect():
        body = bodies[int(fields["page-id"]) + 5] or ""
        assert payload == (body.encode() if fields["warc-type"] == "response" else b"")


def test_normalise_writes_each_record_unchanged_as_gzip_member_at_indexed_offset(
    spark, tmp_path
):
    archives_df = make_archives_df(
        spark,
        tmp_path,
        gzip.compress(b"".join(THIRD_PARTY_RECORDS * 2))
        + gzip.compress(THIRD_PARTY_RECORDS[0]),
    )
    index_df = warc.read_index(warc.normalise(archives_df, str(tmp_path / "out")))
    entries = index_df.orderBy("offset").collect()
    content = read_uri_bytes(entries[0].archive)
    assert [
        gzip.decompress(content[row.offset :][: row.length]) for row in entries
    ] == [*THIRD_PARTY_RECORDS * 2, THIRD_PARTY_RECORDS[0]]
    assert sum(row.length for row in entries) == len(content)
    assert_same_rows(
        warc.read_records(index_df.where("url = 'a:b'")).select("payload"),
        [(BLOCK,)] * 2,
    )
    assert (
        warc.read_records(index_df.where("offset = 0")).first().fields["x-note"]
        == "folded line"
    )


def test_corrupt_archive_fails_job_unless_salvage_is_enabled(spark, tmp_path):
    valid_warc = b"".join(THIRD_PARTY_RECORDS)
    archives_df = make_archives_df(
        spark,
        tmp_path,
        *map(gzip.compress, [valid_warc, valid_warc[:-9], valid_warc + b"junk", b""]),
        b"not gzip",
    )
    result_df = warc.normalise(
        archives_df, str(tmp_path / "salvaged"), salvage=True
    ).select("records", isnotnull("damage"))
    assert_same_rows(
        result_df, [(2, False), (1, True), (2, True), (0, False), (0, True)]
    )
    with pytest.raises(PySparkException, match="is damaged"):
        warc.normalise(archives_df, str(tmp_path / "strict"))


@pytest.mark.parametrize("length", [10**15, 10**30])
def test_oversized_content_length_is_reported_and_preceding_large_record_is_preserved(
    tmp_path, length
):
    source_path, target_path, index_path = (
        tmp_path / name for name in ("source", "target", "index")
    )
    large_record = Record.of({}, b"abc" * 900_000).to_bytes()
    source_path.write_bytes(
        gzip.compress(
            large_record + b"WARC/1.0\r\nContent-Length: %d\r\n\r\nshort" % length
        )
    )
    record_count, error = rewrite_as_members(
        source_path.as_uri(), target_path.as_uri(), index_path.as_uri(), level=1
    )
    assert (
        record_count == 1
        and "length" in error
        and gzip.decompress(target_path.read_bytes()) == large_record
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "u", "ab"), (None, "u", "c")] * 2, [(1, 2)])]
)
def test_round_trip_handles_empty_input_and_null_or_duplicate_ids(
    spark, tmp_path, rows, expected
):
    result_df = warc.describe_pages(round_trip(pages(spark, rows), tmp_path))
    assert_same_rows(result_df.select("page_id", "payload_bytes"), expected)
