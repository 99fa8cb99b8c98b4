"""Tests that archives follow the WARC format, deduplicate payloads and round-trip every page."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from playmart.llm.warc import (
    merge_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import PAGES, generate_text, with_clashing_columns

# All pages are synthetic. EMBEDDED_WARC_HEADER mimics a record boundary inside a payload.
LARGE, SMALL = "é" * 500, "é" * 499 + "x"
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"


def create_pages_df(spark, rows):
    return create_df(spark, PAGES, (dict(zip(PAGES.names, row)) for row in rows))


def parse_warc_records(archive_dir: Path) -> list[tuple[dict, bytes]]:
    """Parse each record's headers and content block, independently of the reader under test."""
    records = []
    for path in archive_dir.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header_bytes, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header_bytes.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            length = int(headers["Content-Length"])
            assert (
                version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
            )
            records.append((headers, remaining[:length]))
            remaining = remaining[length + 4 :]
    return records


def test_pages_round_trip_and_large_duplicates_refer_to_last_copy(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    long_text = generate_text(random.Random(13), 400_000)
    payloads = [LARGE] * 300 + [
        SMALL,
        SMALL,
        None,
        "",
        EMBEDDED_WARC_HEADER,
        EMBEDDED_WARC_HEADER * 40,
        long_text,
        long_text,
        long_text + ".",
    ]
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(payloads)]
    write_archives(
        with_clashing_columns(create_pages_df(spark, rows[::-1])), str(tmp_path)
    )

    last_id_by_html = {
        html: n for n, html in enumerate(payloads) if len((html or "").encode()) >= 1000
    }
    expected = []
    for n, url, html in rows:
        type_and_ref = (
            ("revisit", last_id_by_html[html])
            if last_id_by_html.get(html, n) != n
            else ("response", None)
        )
        payload = (html or "").encode()
        expected.append(
            (n, url, payload, hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    columns = (
        "page_id",
        "url",
        "payload",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert (
        collect_sorted_rows(
            resolve_revisits(read_archives(spark, str(tmp_path))), *columns
        )
        == expected
    )


def test_revisit_references_response_and_omits_payload(spark, tmp_path):
    rows = [(1, "http://example.org/a", LARGE), (2, "http://example.org/b", LARGE)]
    write_archives(
        create_pages_df(spark, rows),
        str(tmp_path),
        written_at=datetime(2021, 3, 4, tzinfo=UTC),
    )
    records = {
        record[0]["WARC-Type"]: record for record in parse_warc_records(tmp_path)
    }
    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert (
        response_block == revisit_block + LARGE.encode()
        and revisit_block.startswith(b"HTTP/1.1 200 OK\r\n")
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.org/b"
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    assert revisit["WARC-Date"] == "2021-03-04T00:00:00Z"


def test_handles_edge_case_ids_and_urls_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None, None, LARGE),
        (1, "a b\r\nPage-ID: 9", LARGE),
        (2, "", "x"),
        (2, "u", "y"),
    ]
    write_archives(create_pages_df(spark, rows * 2), str(tmp_path))
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(records_df, "page_id", "url", "refers_to") == [
        (None, "about:blank", 1),
        (1, "a%20b%0D%0APage-ID:%209", None),
        (2, "about:blank", None),
        (2, "u", None),
    ]


def test_revisit_without_response_stays_unresolved(spark, tmp_path):
    write_archives(
        create_pages_df(spark, [(1, "a", LARGE), (2, "b", LARGE)]), str(tmp_path)
    )
    orphan_df = resolve_revisits(
        read_archives(spark, str(tmp_path)).filter("page_id = 1")
    )
    assert collect_sorted_rows(orphan_df, "record_type", "refers_to", "payload") == [
        ("revisit", None, None)
    ]


def test_merges_archives_written_by_external_tools(spark, tmp_path):
    def build_record(record_type: str, url: str, payload: bytes) -> bytes:
        block = b"HTTP/1.1 200 OK\r\n\r\n" + (
            payload if record_type == "response" else b""
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        header_lines = [
            "WARC/1.0",
            f"warc-type: {record_type}",
            f"WARC-Target-URI: {url}",
        ]
        header_lines += [
            f"WARC-Payload-Digest: sha1:{digest}",
            f"content-length: {len(block)}",
            "",
            "",
        ]
        return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"

    internal_dir, external_dir, merged_dir = (
        tmp_path / name for name in ("ours", "their +%20", "merged")
    )
    write_archives(create_pages_df(spark, [(1, "a", LARGE)]), str(internal_dir))
    crawl = [
        ("request", "b", b""),
        ("response", "b", LARGE.encode()),
        ("response", "c", b"\xff"),
    ]
    crawl += [("revisit", "d", LARGE.encode()), ("revisit", "e", b"in no archive")]
    external_dir.mkdir()
    (external_dir / "crawl.warc").write_bytes(
        b"".join(build_record(*values) for values in crawl)
    )

    orphans_df = merge_archives(
        spark, [str(internal_dir), str(external_dir)], str(merged_dir)
    )
    assert collect_sorted_rows(orphans_df, "url") == [("e",)]
    assert collect_sorted_rows(
        read_archives(spark, str(merged_dir)), "url", "record_type", "payload"
    ) == [
        ("a", "response", LARGE.encode()),
        ("b", "revisit", None),
        ("c", "response", b"\xff"),
        ("d", "revisit", None),
    ]


@pytest.mark.parametrize("name", ["cut.warc", "cut.warc.gz"])
def test_truncated_archive_raises(spark, tmp_path, name):
    content = b"WARC/1.1\r\nContent-Length: 1000\r\n\r\n" + LARGE.encode()
    (tmp_path / name).write_bytes(
        (gzip.compress(content) if name.endswith(".gz") else content)[:-20]
    )
    with pytest.raises(PythonException, match="(?i)truncated"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
