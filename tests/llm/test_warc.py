"""Tests for WARC round trips and for reporting and recovering from corrupt records."""

import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql.functions import col

from sillon.llm import jobs, jobs_sql, warc_records
from sillon.llm.warc import parse_page_id, read_warc, write_warc
from sillon.llm.warc_records import read_records
from tests.compare import assert_matches_sql
from tests.llm.samples import make_documents_df, make_edge_case_rows

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"


def hand_made(block, *lines, length=None):
    header_lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        f"Content-Length: {length or len(block)}",
        *lines,
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("least", [0, 20])
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, least):
    rows = [(page_id, None, html) for page_id, html in make_edge_case_rows()]
    rows += [
        (900 - n, f"http://example.org/{n}", "<p>The most common page</p>")
        for n in range(300)
    ]
    # Synthetic header injection: both the URL and the page body imitate WARC headers.
    rows += [
        (
            60,
            "http://example.org/é \r\nWARC-Type: revisit",
            hand_made(b"inner").decode(),
        )
    ]
    output_dir = tmp_path / "my pages"
    write_warc(make_documents_df(spark, rows, PAGES_SCHEMA), str(output_dir), least)

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            (
                i
                for i, _, other in rows
                if (other or "") == (html or "") and i is not None
            ),
            default=None,
        )
        is_revisit = page_id not in (None, first_id) and len(payload) >= least
        expected[
            (
                (page_id, "revisit", first_id, b"", None)
                if is_revisit
                else (page_id, "response", None, payload, None)
            )
        ] += 1
    headers = col("headers")
    record_id, refers_to_id = (
        parse_page_id(headers[name]) for name in ("warc-record-id", "warc-refers-to")
    )
    actual_df = read_warc(spark, str(output_dir)).select(
        record_id, headers["warc-type"], refers_to_id, "payload", "problem"
    )
    assert Counter(map(tuple, actual_df.collect())) == expected
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in output_dir.glob("*.gz")
    )


@pytest.mark.parametrize("read_bytes", [3, warc_records.READ_BYTES])
def test_reader_reports_corrupt_records_and_continues(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    # Synthetic records with deliberate corruption.
    payload = random.Random(0).randbytes(200_000)
    valid_member = gzip.compress(
        hand_made(
            payload, f"WARC-Block-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"
        )
    )
    members = [
        (valid_member, None),
        (valid_member[:5000] + b"\xff\xff" + valid_member[5002:], "bad_gzip"),
        (
            gzip.compress(hand_made(b"abc", "WARC-Block-Digest: sha1:AAAA")),
            "bad_block_digest",
        ),
        (
            gzip.compress(hand_made(b"abc", "warc-payload-digest:\r\n sha1:AAAA")),
            "bad_payload_digest",
        ),
        (gzip.compress(hand_made(b"abc", length=2)), "bad_framing"),
        (gzip.compress(b"no record"), "bad_framing"),
        (valid_member, None),
        (gzip.compress(hand_made(b"abc", length="9" * 5000)), "bad_framing"),
        (gzip.compress(hand_made(b"abc", length=10**17)), "bad_framing"),
        (valid_member[:-3], "bad_gzip"),
    ]
    records = list(read_records(io.BytesIO(b"".join(member for member, _ in members))))
    assert [record["problem"] for record in records] == [error for _, error in members]
    assert records[6]["payload"] == payload
    assert records[6]["offset"] == sum(len(member) for member, _ in members[:6])


def test_records_in_one_gzip_member_are_split_by_content_length():
    records = read_records(
        io.BytesIO(gzip.compress(hand_made(b"a\r\n\r\nb") + hand_made(b"")))
    )
    assert [record["payload"] for record in records] == [b"a\r\n\r\nb", b""]


def test_single_member_archive_is_streamed_with_bounded_memory():
    rng = random.Random(0)
    archive = io.BytesIO(
        gzip.compress(
            b"".join(hand_made(rng.randbytes(10_000)) for _ in range(1000)), 1
        )
    )
    tracemalloc.start()
    sizes = Counter(len(record["payload"]) for record in read_records(archive))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == {10_000: 1000} and peak < 500_000


def test_truncated_gzip_member_yields_its_complete_records():
    blocks = [random.Random(seed).randbytes(50_000) for seed in range(3)]
    *complete, truncated = read_records(
        io.BytesIO(gzip.compress(b"".join(map(hand_made, blocks)))[:-1000])
    )
    assert [record["payload"] for record in complete] == blocks[:2] and truncated[
        "problem"
    ] == "bad_gzip"


def test_empty_table(spark, tmp_path):
    write_warc(make_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.page_archive(spark, medium_dir), medium_dir, jobs_sql.PAGE_ARCHIVE
    )
