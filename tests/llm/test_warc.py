"""Test lossless WARC round trips and recovery. All pages and file corruption are synthetic."""

import gzip
import hashlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tests.support import assert_rows, settings, read_table_rows
from tillsift.llm import queries, warc
from tillsift.llm.warc_records import (
    CorruptRange,
    Record,
    serialize_record,
    recover_records,
)
from tillsift.operators.staging import create_small_dataframe


def record(number, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:n:{number}>",
        "WARC-Date": "2025",
    }
    return serialize_record(
        headers, generate_text(30, number).encode() if block is None else block
    )


def member(content):
    return gzip.compress(content, mtime=0)


def read_salvaged_entries(*parts):
    return list(recover_records(pa.BufferReader(b"".join(parts))))


def corrupt_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]


def pages(spark, rows):
    df = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit(0) for name in ("content", "original", "n", "_salt")}
    )


def sha1(html):
    return hashlib.sha1((html or "").encode()).hexdigest()


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (corrupt_byte(member(record(1)), 60), "corrupt_member"),
        (corrupt_byte(member(record(1)), len(member(record(1))) - 6), "corrupt_member"),
        (corrupt_byte(record(1), 200), "bad_digest"),
        (record(1)[:-40], "bad_length"),
        (record(1).replace(b"Length: ", b"Length: -"), "bad_length"),
        (record(1).replace(b"Length: ", b"Length: 99999"), "truncated_record"),
        (record(1).replace(b"WARC-Date: ", b"no colon "), "bad_header"),
        (record(1).replace(b"WARC-Type", b"Other-Type"), "bad_header"),
        (
            b"\0" * 9_000 + b"WARC/1.0\r\nfalse start\n\x1f\x8b\x08\xff",
            "no_version_line",
        ),
    ],
    ids=range(9),
)
def test_reports_exact_corrupt_range_and_recovers_later_records(damaged, fault):
    first, *remaining = member(record(0)), record(2), member(record(3))
    record_0, corrupt_range, record_2, record_3 = read_salvaged_entries(
        first, damaged, *remaining
    )
    assert corrupt_range == CorruptRange(len(first), len(damaged), fault)
    assert [x.block.decode() for x in (record_0, record_2, record_3)] == [
        generate_text(30, n) for n in (0, 2, 3)
    ]


@pytest.mark.parametrize("pack", [bytes, member])
@examples(deadline=None, database=None, max_examples=300)
@given(
    start=st.integers(0, 1_000),
    n_lost=st.integers(0, 500),
    noise=st.binary(max_size=30),
)
def test_entries_cover_file_contiguously_and_include_all_intact_records(
    pack, start, n_lost, noise
):
    original = b"".join(pack(record(number)) for number in range(6))
    corrupt = original[:start] + noise + original[start + n_lost :]
    entries = read_salvaged_entries(corrupt)
    assert [x.offset for x in entries] + [len(corrupt)] == [0] + [
        x.offset + x.length for x in entries
    ]
    written = read_salvaged_entries(original)
    intact = {
        x.block
        for x in written
        if x.offset + x.length <= start or x.offset >= start + n_lost
    }
    recovered = {x.block for x in entries if isinstance(x, Record)}
    assert intact <= recovered <= {x.block for x in written}


def test_archive_nested_in_payload_is_not_parsed_as_records():
    inner = record(1) + member(record(2))
    assert [entry.block for entry in read_salvaged_entries(record(0, inner))] == [inner]


def test_recovers_records_within_gzip_member_and_reports_truncated_member():
    entries = read_salvaged_entries(
        member(record(0) + b"junk" + record(1)), member(record(2))[:-9]
    )
    assert [getattr(x, "fault", None) for x in entries] == [
        None,
        "no_version_line",
        None,
        "truncated_member",
    ]


@pytest.mark.usefixtures("either_plan")
def test_deduplicates_large_payloads(spark, tmp_path):
    large = "é" * 500
    small = "é" * 499 + "e"
    tied = "t" * 2_000
    expected = [(n, large, "revisit", "90") for n in (None, *range(80))]
    expected += [(90, large, "response", None)]
    expected += [
        (n, html, "response", None) for n in (91, 92) for html in (small, None, "")
    ]
    expected += [(94, tied, "response", None)] * 2 + [(93, tied, "revisit", "94")] * 2
    rows = [(n, f"https://example.org/{n}", html) for n, html, *_ in expected]
    warc.write_archives(pages(spark, rows), f"{tmp_path}/out", records_per_file=20)
    index_df = warc.build_page_index(warc.read_archives(spark, f"{tmp_path}/out"))
    assert_rows(
        index_df.select(F.col("page_id").cast("long"), *index_df.columns[1:5]),
        [
            (n, len((html or "").encode()), sha1(html), *metadata)
            for n, html, *metadata in expected
        ],
    )


def test_archives_are_valid_gzip_and_round_trip_all_payloads(spark, tmp_path):
    rows = [
        (
            1,
            "https://example.org/a b\r\nWARC-Type: forged",
            "<p>\r\n\r\nWARC/1.1\r\n\0🙂</p>",
        ),
        (2, None, "x" * (2**24 + 5)),
        (3, "https://example.org/" + "한" * 9_000, "last"),
    ]
    warc.write_archives(pages(spark, rows).coalesce(1), f"{tmp_path}/out")
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).count(b"\r\nWARC-Type: ") == 3
    urls = [
        "https://example.org/a%20b%0D%0AWARC-Type:%20forged",
        "about:blank",
        rows[2][1],
    ]
    entries_df = warc.read_archives(spark, f"{tmp_path}/out").select(
        "url", "payload", "fault"
    )
    assert_rows(
        entries_df, [(url, html.encode(), None) for url, (*_, html) in zip(urls, rows)]
    )


@pytest.mark.parametrize("range_bytes", [311, 1_000, 10**6])
def test_byte_range_reads_match_whole_file_read(spark, tmp_path, range_bytes):
    valid = member(record(0))
    nested = record(1, record(2) + member(record(3)) * 3 + record(4))
    content = b"".join(
        [valid, b"noise" * 200, nested, member(b""), valid * 3, record(5)[:-9]]
    )
    (tmp_path / "a crawl.warc.gz").write_bytes(content)
    (tmp_path / "empty.warc").touch()
    with settings(spark, {warc.ARCHIVE_BYTES.setting: str(range_bytes)}):
        entries_df = warc.read_archives(spark, str(tmp_path))
    assert_rows(
        entries_df.select("offset", "length"),
        [(x.offset, x.length) for x in read_salvaged_entries(content)],
    )
    corrupt_ranges = [
        (1_000, "no_version_line"),
        (len(record(5)) - 9, "truncated_record"),
    ]
    assert_rows(
        warc.get_corrupt_ranges(entries_df).select("length", "fault"), corrupt_ranges
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(pages(spark, []), f"{tmp_path}/out")
    assert (
        warc.build_page_index(warc.read_archives(spark, f"{tmp_path}/out")).collect()
        == []
    )


def test_query_round_trips_all_pages(spark, data_dir):
    expected = [
        (row["page_id"], len(row["html"].encode()), sha1(row["html"]), "response", None)
        for row in read_table_rows(data_dir, "pages")
    ]
    assert_rows(queries.archive_round_trip(spark, data_dir), expected)
