"""Tests for WARC archives: lossless round trips, gzip member offsets and corrupt input."""

import base64
import gzip
import hashlib
import json
import random
import zlib

from seriesforge.llm import jobs, jobs_sql, warc
from seriesforge.session import create_local_df
from tests.llm.support import query_corpus, with_conflicting_columns
from tests.support import assert_same_rows, dataset_path

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id, block):
    """Build a synthetic third-party WARC record with a folded header."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nNote: a\r\n b"
    return (
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def round_trip(spark, pages_df, output_dir):
    warc.write_archives(pages_df, f"{output_dir}/streams")
    summary_df = warc.normalise_archives(
        spark, f"{output_dir}/streams", f"{output_dir}/indexed"
    )
    assert summary_df.filter("damage IS NOT NULL").isEmpty()
    return warc.extract_archived_pages(
        warc.read_records(warc.read_index(spark, f"{output_dir}/indexed"))
    )


def test_round_trip_preserves_edge_cases_and_stores_large_duplicates_as_revisits(
    spark, tmp_path, as_if_huge
):
    # One payload mimics a record boundary, and one URL attempts header injection.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0😀\r"
    htmls = [
        None,
        "",
        fake_boundary,
        "x" * 999,
        "x" * 999,
        "long " * 1_000_000,
        *["é" * 500] * 300,
    ]
    urls = [
        None,
        "",
        "http://a.example/\r\nWARC-Type: revisit",
        *["http://b.example/ü"] * 303,
    ]
    page_rows = [
        *zip(range(-1, 305), urls, htmls, strict=True),
        (2, "again", "x" * 999),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [*page_rows, (None, None, "é" * 500)], PAGE_SCHEMA)
    )

    rows = round_trip(spark, pages_df.repartition(3), tmp_path / "with blank").collect()
    assert sorted(row.page_id for row in rows if row.page_id is not None) == sorted(
        page_id for page_id, *_ in page_rows
    )
    for row in rows:
        payload = (htmls[-1 if row.page_id is None else row.page_id + 1] or "").encode()
        is_revisit = row.page_id in range(5, 304)
        expected = ("revisit", 304, None) if is_revisit else ("response", None, payload)
        assert (row.record_type, row.refers_to, row.payload) == expected
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(
        spark, create_local_df(spark, [], PAGE_SCHEMA), tmp_path
    ).isEmpty()


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [random.Random(size).randbytes(size) for size in (0, 10, 3_000_000, 500)]
    records = [make_warc_record(i, block) for i, block in enumerate(blocks)]
    source = tmp_path / "source"
    target = tmp_path / "target"
    archives_by_format = {
        "stream": gzip.compress(b"".join(records)),
        "members": b"".join(map(gzip.compress, records)),
        "plain": b"".join(records),
    }
    for name, data in archives_by_format.items():
        (source / name).mkdir(parents=True)
        (source / name / "crawl.warc.gz").write_bytes(data)

    for _ in range(2):
        summary_df = warc.normalise_archives(spark, str(source), str(target))
    assert summary_df.select("records", "damage").collect() == [(4, None)] * 3
    assert len(list(target.iterdir())) == 6
    for sidecar in target.glob("*.idx"):
        archive = sidecar.with_suffix("").read_bytes()
        assert gzip.decompress(archive) == b"".join(records)
        entries = map(json.loads, sidecar.read_text().splitlines())
        members = (archive[entry["offset"] :][: entry["length"]] for entry in entries)
        assert [zlib.decompress(member, wbits=31) for member in members] == records

    filtered_index_df = warc.read_index(spark, str(target)).filter(
        "record_id = '<urn:x:3>'"
    )
    fetched = warc.read_records(filtered_index_df).collect()
    assert [(row.block, row.headers["note"]) for row in fetched] == [
        (blocks[3], "a b")
    ] * 3


def test_recovers_records_preceding_corruption(spark, tmp_path):
    # These archives are corrupted on purpose.
    valid_record = make_warc_record(0, b"sound")
    large_record = make_warc_record(1, random.Random(0).randbytes(200_000))
    corrupt_archives = {
        "cut": gzip.compress(valid_record + large_record)[:-1_000],
        "short": valid_record + large_record[:-100],
        "noise": valid_record + b"no record",
        "unsized": valid_record + b"WARC/1.0\r\nContent-Length: many\r\n\r\n",
    }
    (tmp_path / "source").mkdir()
    for name, data in corrupt_archives.items():
        (tmp_path / "source" / name).write_bytes(data)
    summary = warc.normalise_archives(
        spark, f"{tmp_path}/source", f"{tmp_path}/target"
    ).collect()
    assert [(row.records, bool(row.damage)) for row in summary] == [(1, True)] * 4
    fetched = warc.read_records(warc.read_index(spark, f"{tmp_path}/target")).collect()
    assert [row.block for row in fetched] == [b"sound"] * 4


def test_job_matches_reference_sql(spark):
    data_dir = dataset_path("sf0.01")
    expected = query_corpus(data_dir, jobs_sql.ARCHIVED_RECORDS)
    assert_same_rows(jobs.archive_round_trip(spark, data_dir), expected)


def test_normalises_third_party_revisit_digests_to_hex(spark):
    digests = [hashlib.sha1(bytes([i])).digest() for i in range(30)] + [bytes(20)]
    expected = {
        f"sha1:{base64.b32encode(digest).decode()}": digest.hex() for digest in digests
    }
    expected |= {f"SHA1:{digests[0].hex().upper()}": digests[0].hex()}
    expected |= {f"md5:{'a' * 32}": None, "sha1:short": None, "": None}
    records = [
        ({"warc-type": "revisit", "warc-payload-digest": text}, b"")
        for text in expected
    ]
    records_df = create_local_df(
        spark, records, "headers map<string, string>, block binary"
    )
    actual = [
        page.payload_digest
        for page in warc.extract_archived_pages(records_df).collect()
    ]
    assert actual == list(expected.values())
