"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from quotemarket.llm import warc
from quotemarket.llm.tables import SCHEMAS
from tests.llm.support import table
from tests.support import records, collect_tuples

CAPTURED_AT = datetime(2025, 7, 1, 12, tzinfo=UTC)
WARC_LIKE_PAYLOAD = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def members(data: bytes) -> list[bytes]:
    decompressed_members = []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed_members


def record(block: bytes, record_type: str = "resource", extra: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def round_trip(spark, output_dir, rows, **options):
    pages_df = table(spark, rows, SCHEMAS["pages"]).withColumns(
        dict.fromkeys(["payload", "cell", "original"], lit(1))
    )
    warc.normalise_archives(
        warc.write_archives(pages_df, f"{output_dir}/a b", CAPTURED_AT, **options),
        f"{output_dir}/c d",
    )
    return warc.fetch_records(warc.read_index(spark, f"{output_dir}/c d"))


def test_edge_case_pages_round_trip_with_payloads_and_revisits(
    spark, as_if_large, tmp_path
):
    large_html = "<p>😀</p>" * 300_000
    rows = [
        (1, "http://a.example/", "same"),
        (9, "http://b.example/", "same"),
        (9, "http://b.example/", "same"),
        (None, None, "same"),
        (2, "", None),
        (3, "http://c.example/é x\r\nWARC-Type: revisit", ""),
        (4, "http://d.example/", WARC_LIKE_PAYLOAD),
        (0, "http://e.example/", large_html),
        (-5, "http://e.example/", large_html),
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if page_id == original_id
            else ("revisit", original_id, None)
        )
        expected.append((page_id, *record_fields, len(payload), digest, True))
    result_df = round_trip(spark, tmp_path, rows)
    assert sorted(collect_tuples(result_df.drop("url")), key=repr) == sorted(
        expected, key=repr
    )
    urls = dict(result_df.select("page_id", "url").collect())
    assert (
        urls[2] == urls[None] == "about:blank"
        and urls[3] == "http://c.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    )


def test_normalise_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    rows = [
        (page_id, f"http://example.org/{page_id}", "x" * (page_id % 10))
        for page_id in range(60)
    ]
    result_df = round_trip(spark, tmp_path, rows, least_revisit_bytes=5)
    assert dict(result_df.select("page_id", "refers_to").collect()) == {
        page_id: 50 + page_id % 10 if page_id < 50 and page_id % 10 >= 5 else None
        for page_id in range(60)
    }
    streams = [
        members(path.read_bytes()) for path in tmp_path.glob("a b/archives/*.gz")
    ]
    seekable_archives = [
        members(path.read_bytes()) for path in tmp_path.glob("c d/archives/*.gz")
    ]
    assert (
        len(streams) > 4
        and {len(stream) for stream in streams} == {1}
        and sum(map(len, seekable_archives)) == 60
    )
    assert sorted(map(b"".join, streams)) == sorted(map(b"".join, seekable_archives))
    text = b"".join(stream[0] for stream in streams).decode()
    assert set(re.findall("WARC-Refers-To: (.*)", text)) < set(
        re.findall("response\r\nWARC-Record-ID: (.*)", text)
    )


def test_third_party_archives_are_indexed_and_read_by_offset(spark, tmp_path):
    blob = random.Random(1).randbytes(3_000_000)
    bad_digest_header = "WARC-Payload-Digest: sha1:AAAA\r\n"
    folded_header = "WARC-Target-URI: http://example.org/a\r\n\tb\r\n"
    raw_records = [
        record(b"", "warcinfo"),
        record(blob, extra=folded_header),
        record(b"changed", "metadata", bad_digest_header),
    ]
    archive = b"\r\n".join(raw_records)
    (tmp_path / "in" / "deeper").mkdir(parents=True)
    (tmp_path / "in" / "x.warc").write_bytes(archive)
    (tmp_path / "in" / "x.warc.gz").write_bytes(gzip.compress(archive))
    (tmp_path / "in" / "deeper" / "x.warc.gz").write_bytes(
        gzip.compress(archive[:99]) + gzip.compress(archive[99:])
    )
    (tmp_path / "in" / "no records.warc.gz").write_bytes(gzip.compress(b""))
    archives_df = warc.list_archives(spark, f"{tmp_path}/in")
    manifest_df = warc.normalise_archives(
        archives_df.union(archives_df), f"{tmp_path}/out"
    )
    assert sorted(row["records"] for row in records(manifest_df)) == [0, 3, 3, 3]
    assert sorted(
        members(path.read_bytes()) for path in tmp_path.glob("out/archives/*.gz")
    ) == [[], *[raw_records] * 3]

    index_df = warc.read_index(spark, f"{tmp_path}/out")
    fetched_rows = records(
        warc.fetch_records(index_df.where("url = 'http://example.org/a b'"))
    )
    assert [(row["payload"], row["intact"]) for row in fetched_rows] == [
        (blob, True)
    ] * 3
    assert {
        row["intact"]
        for row in records(
            warc.fetch_records(index_df.where("record_type = 'metadata'"))
        )
    } == {False}


def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    valid_record = record(b"good")
    large_record = record(random.Random(2).randbytes(500_000))
    corrupt_archives = [
        gzip.compress(valid_record + large_record)[:-1000],
        gzip.compress(valid_record + valid_record[:-6]),
        gzip.compress(valid_record + b"<html>\r\n"),
        gzip.compress(valid_record + valid_record[:20]),
        gzip.compress(valid_record + valid_record.replace(b"Length", b"Size")),
    ]
    (tmp_path / "in").mkdir()
    for i, data in enumerate(corrupt_archives):
        (tmp_path / "in" / f"{i}.warc.gz").write_bytes(data)
    archives_df = warc.list_archives(spark, f"{tmp_path}/in")
    with pytest.raises(Exception, match="is damaged after 1 records"):
        warc.normalise_archives(archives_df, f"{tmp_path}/refused")
    assert not list(tmp_path.glob("refused/archives/*.gz"))
    manifest_rows = records(
        warc.normalise_archives(archives_df, f"{tmp_path}/out", salvage=True)
    )
    assert [(row["records"], bool(row["damage"])) for row in manifest_rows] == [
        (1, True)
    ] * 5
    assert (
        collect_tuples(
            warc.fetch_records(warc.read_index(spark, f"{tmp_path}/out")).select(
                "payload"
            )
        )
        == [(b"good",)] * 5
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert records(round_trip(spark, tmp_path, [])) == []
