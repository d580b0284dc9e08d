"""A WARC writer that deduplicates payloads, and a reader that tolerates corrupt files."""

import gzip
import hashlib
import logging
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
import regex
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsift.limits import ConfigLimit
from tillsift.llm import warc_records
from tillsift.llm.batches import SLICE_SIZE, apply_sliced, map_batches, text_of
from tillsift.llm.warc_records import CorruptRange, Record
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import stage
from tillsift.sources import storage

log = logging.getLogger(__name__)

# Spark reads archives up to this size whole. Larger archives are split into byte ranges of this
# size, which tasks stream through Arrow.
ARCHIVE_BYTES = ConfigLimit("spark.tillsift.archiveBytes", 64 * 1024**2)

MIN_REVISIT_BYTES = 1_000
RECORDS_PER_FILE = 4_000

# The revisit profile for duplicate payloads, and this library's custom page id header.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "Tillsift-Page-ID"

_COMPRESSION_LEVEL = 4
_ENTRY_FIELDS = {
    "archive": "string",
    "offset": "long",
    "length": "long",
    "fault": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "page_id": "string",
    "url": "string",
    "date": "string",
    "payload_digest": "string",
    "payload": "binary",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
    date: datetime | None = None,
) -> None:
    """Write a record for each row (page_id, url, html) to `.warc.gz` files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record and the rest become revisit records. Rows tied for that id are all
    responses, and null ids sort lowest. A null html is written as an empty payload, and a null url
    as `about:blank`.

    Each record is a gzip member. Files are written through Spark's commit protocol, so task retries
    leave no duplicates on any storage backend.
    """
    spark = pages.sparkSession
    df = pages.select("page_id", "url", text_of("html").alias("html"))
    is_large = F.octet_length("html") >= min_revisit_bytes
    df = df.withColumn("content", F.unhex(F.sha2("html", 256)))
    groups = df.where(is_large).groupBy("content")
    originals = groups.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    df = lookup_join(df, stage(originals.where("n > 1").drop("n")), ["content"], "left")

    ref_id = F.nullif(F.col("original.page_id"), F.col("page_id")).cast("string")
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    columns = (
        "html",
        F.col("page_id").cast("string"),
        "url",
        ref_id,
        text_of("original.url"),
    )
    members = apply_sliced(partial(_members, timestamp), "binary", *columns)
    # The text writer passes bytes through unchanged and appends the line separator to each row.
    writer = df.select(members.cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    for name in storage.list_names(spark, output_dir):
        if name.endswith(".txt"):
            storage.rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _members(date: str, *columns: pa.Array) -> list[bytes]:
    """Return each page's gzip member without its trailing zero byte.

    A member ends with its uncompressed size, whose last byte is zero below 16 MiB. Larger members
    are followed by an empty member to supply that zero byte.
    """
    members = []
    for page in zip(*(column.to_pylist() for column in columns)):
        member = gzip.compress(_build_record(date, *page), _COMPRESSION_LEVEL, mtime=0)
        members.append(
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
        )
    return members


def _build_record(
    date: str,
    html: str,
    page_id: str | None,
    url: str | None,
    ref_id: str | None,
    ref_url: str,
) -> bytes:
    payload = html.encode()
    digest = warc_records.compute_labelled_digest(payload)

    def escape_uri(uri: str | None) -> str:
        return regex.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), uri or "about:blank"
        )

    def make_record_id(page: str | None, uri: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{escape_uri(uri)} {page} {digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[_PAGE_ID_HEADER] = quote(page_id)
    http_prefix = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers = f"{http_prefix}Content-Length: {len(payload)}\r\n\r\n".encode()
    if ref_id is None:
        return warc_records.serialize_record(headers, http_headers + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(ref_id, ref_url),
        "WARC-Refers-To-Target-URI": escape_uri(ref_url),
        "WARC-Refers-To-Date": date,
    }
    return warc_records.serialize_record(headers, http_headers)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives at `path`, returning one row per valid record or corrupt range.

    Every row has an `archive`, and an `offset` and `length` in bytes. Corrupt ranges add only a
    `fault` and are also logged. Records have `record_type`, `record_id`, `refers_to`, `page_id`,
    `url`, `date` and a `payload` without HTTP headers. `payload_digest` is the payload's hex SHA-1
    or, for a revisit, the declared digest. Empty files and directories produce no rows.
    """
    files = spark.read.format("binaryFile").load(path)
    split_bytes = ARCHIVE_BYTES.of(spark)
    small = files.where(F.col("length") <= split_bytes)
    splits = small.selectExpr("path", "0L AS start", "length AS stop", "content")
    if not (
        large := files.where(F.col("length") > split_bytes).drop("content")
    ).isEmpty():
        splits = splits.unionByName(
            _split_archives(large, split_bytes), allowMissingColumns=True
        )
    return map_batches(
        splits, _read_entries, ", ".join(map(" ".join, _ENTRY_FIELDS.items()))
    )


def get_corrupt_ranges(entries: DataFrame) -> DataFrame:
    """Return the unreadable byte ranges and the check that each one failed."""
    return entries.where("fault IS NOT NULL").select(
        "archive", "offset", "length", "fault"
    )


def build_page_index(entries: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with revisits resolved and payloads dropped.

    A revisit takes `payload_bytes` from the response it references, and that response's page id as
    `refers_to`. Both are null if the response is missing.
    """
    pages = entries.where(F.col("record_type").isin("response", "revisit"))
    with_size = pages.withColumn("size", F.octet_length("payload").cast("long"))
    records = stage(with_size.drop("fault", "payload")).frame
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = stage(
        responses.agg(F.max(F.struct("page_id", "size")).alias("original"))
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = lookup_join(records.where(is_revisit), originals, ["refers_to"], "left")
    return revisits.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        F.when(is_revisit, F.col("original.size"))
        .otherwise(F.col("size"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
        "archive",
        "offset",
        "length",
    )


def _split_archives(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split archives into ranges (path, start, stop) aligned with a sequential read's boundaries.

    A task cannot detect that it starts mid-record, because a payload may itself contain an archive.
    A first pass therefore finds where each range's entries end, and each range then starts at the
    maximum end offset of the preceding ranges.
    """

    def find_end_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with _open_archive(row["path"]) as file:
                entries = warc_records.recover_records(file, row["start"], row["stop"])
                row["reach"] = max(
                    (entry.offset + entry.length for entry in entries), default=0
                )
            yield {name: [value] for name, value in row.items()}

    starts = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    n_ranges = starts.count()
    ranges = starts.withColumn("stop", F.col("start") + split_bytes).repartition(
        n_ranges
    )
    bounds = map_batches(
        ranges, find_end_offsets, "path string, start long, stop long, reach long"
    )
    window = (
        Window.partitionBy("path")
        .orderBy("stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(F.max("reach").over(window), F.lit(0)).alias("start")
    return (
        bounds.select("path", start, "stop").where("start < stop").repartition(n_ranges)
    )


def _read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    columns = {name: [] for name in _ENTRY_FIELDS}
    n_bytes = 0
    for batch in batches:
        ranges = zip(*(batch[name].to_pylist() for name in ("path", "start", "stop")))
        for (path, start, stop), content in zip(ranges, batch["content"]):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_archive(path)
            ) as file:
                for entry in warc_records.recover_records(file, start, stop):
                    row = _entry_to_row(path, entry)
                    for name, column in columns.items():
                        column.append(row.get(name))
                    n_bytes += entry.length + len(row.get("payload", b""))
                    if n_bytes >= SLICE_SIZE:
                        yield columns
                        columns, n_bytes = {name: [] for name in _ENTRY_FIELDS}, 0
    yield columns


def _open_archive(path: str) -> pa.NativeFile:
    file_system, name = FileSystem.from_uri(
        regex.sub("^s3a:", "s3:", quote(path, safe=":/@"))
    )
    return file_system.open_input_file(name)


def _entry_to_row(archive: str, entry: Record | CorruptRange) -> dict:
    location = {"archive": archive, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, CorruptRange):
        log.warning(
            "%s: %d bytes at %d: %s", archive, entry.length, entry.offset, entry.fault
        )
        return location | {"fault": entry.fault}
    get_header = entry.headers.get
    payload = entry.block
    if get_header("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    if get_header("warc-type") == "revisit":
        digest = warc_records.parse_digest(get_header("warc-payload-digest", ""))
        digest = digest[1].hex() if digest and digest[0] == "sha1" else None
    else:
        digest = hashlib.sha1(payload).hexdigest()
    page_id = get_header(_PAGE_ID_HEADER.lower())
    return location | {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "page_id": page_id and unquote(page_id),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload_digest": digest,
        "payload": payload,
    }
