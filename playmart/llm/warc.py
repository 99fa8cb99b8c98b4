"""Read and write web archives (WARC 1.1), deduplicating payloads with revisit records.

Only headers are shuffled by payload digest. Pages are shuffled by record id, which avoids skew even
when most pages share a payload. Each record is a separate gzip member, as other tools expect.
"""

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.task_files import (
    get_attempt_file_name,
    commit_manifest,
    create,
    has_manifest,
    open_stream,
    read_manifest,
    repartition_by_file,
)
from playmart.llm.task_memory import map_batches
from playmart.operators.joins import skew_join
from playmart.operators.keyed import first_per_key, union_all
from playmart.storage.files import Folder
from playmart.storage.scratch import materialize, work_tables

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?is)WARC/.*?\nContent-Length:[ \t]*([0-9]+)")

# Base32 alphabets: the one other tools use for digests, and the one Spark's `conv` expects.
_BASE32_DIGITS = (
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_uppercase[:22],
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    written_at: datetime | None = None,
) -> DataFrame:
    """Write `pages` (page_id, url, html) as `.warc.gz` files, and return their manifest.

    Among pages sharing a payload of at least `min_revisit_bytes`, the highest `page_id` is written
    as a response and the rest as revisit records. Smaller payloads are always responses. All
    headers are regenerated, dated `written_at` (default: now), with the id in the `Page-ID` field.

    The payload is the full html, UTF-8 encoded if it is a string and empty if null. Null ids sort
    lowest, and ties are broken deterministically. A null or empty url is written as `about:blank`,
    and whitespace in urls is percent-encoded. Duplicate rows produce one record. Other columns
    are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    date = (
        (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _build_records(pages)
    with work_tables(spark) as store:
        headers = store(records.drop("payload"))
        revisits = store(
            _find_revisits(headers.filter(F.col("size") >= min_revisit_bytes))
        )
        deduplicated = first_per_key(records, ["record_id"], ["record_id"])
        joined = deduplicated.join(revisits, "record_id", "left")
        write = partial(_write_archive, Folder(spark, path).uri)
        files = map_batches(
            joined.select(_serialize_record(date)), write, "name string, records long"
        )
        return commit_manifest(files, path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a folder's manifest, or all `.warc` and `.warc.gz` files if it has none.

    The columns are file, record_id, record_type, page_id, url, payload_digest (hex SHA-1) and
    payload. Only response records have a payload. A corrupt or truncated file raises an error.
    """
    if has_manifest(spark, path):
        files = read_manifest(spark, path)
    else:
        read_options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.{warc,warc.gz}",
        }
        binary_files = spark.read.load(path, "binaryFile", **read_options)
        files = binary_files.select(F.col("_metadata.file_path").alias("uri"))
    raw = map_batches(
        repartition_by_file(files),
        _read_files,
        "file string, head binary, payload binary",
    )
    payload = F.when(_extract_header_field("WARC-Type") == "response", F.col("payload"))
    return raw.select(
        "file",
        _extract_header_field("WARC-Record-ID").alias("record_id"),
        _extract_header_field("WARC-Type").alias("record_type"),
        _extract_header_field("Page-ID").try_cast("long").alias("page_id"),
        _extract_header_field("WARC-Target-URI").alias("url"),
        F.coalesce(
            _digest_to_hex(_extract_header_field("WARC-Payload-Digest")),
            F.sha1(payload),
        ).alias("payload_digest"),
        payload.alias("payload"),
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return responses, plus revisits with `columns` filled from the response with the same digest.

    `refers_to` is that response's page id, or the highest if several match. Revisits with no
    matching response in `records` get nulls. Other record types are dropped.
    """
    responses = records.filter("record_type = 'response'")
    deduplicated = first_per_key(
        responses, ["payload_digest"], [F.desc("page_id"), "record_id"]
    )
    originals = deduplicated.select(
        "payload_digest", F.col("page_id").alias("refers_to"), *columns
    )
    revisits = records.filter("record_type = 'revisit'").drop(*columns)
    resolved = skew_join(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def merge_archives(
    spark: SparkSession,
    sources: Sequence[str],
    path: str,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Merge several archive folders into `path`, deduplicating payloads across all of them.

    Revisits are resolved against responses from any source. Return the unresolved revisits.
    """
    with work_tables(spark) as store:
        records = store(union_all(read_archives(spark, source) for source in sources))
        pages = resolve_revisits(records).withColumnRenamed("payload", "html")
        write_archives(pages.dropna(subset="html"), path, min_revisit_bytes)
        orphans = pages.filter("html IS NULL").select("file", "record_id", "url")
        return materialize(orphans, "orphans")


def _extract_header_field(name: str) -> Column:
    """Extract a header field from the `head` column by case-insensitive name; null if absent."""
    value = F.regexp_extract(
        F.col("head").cast("string"), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def _digest_to_hex(digest: Column) -> Column:
    """Normalize a hex or Base32 digest such as `sha1:VALUE` to unprefixed lowercase hex."""
    value = F.substring_index(digest, ":", -1)
    digits = F.translate(F.upper(value), *_BASE32_DIGITS)
    hex_chunks = (
        F.conv(F.substring(digits, start, 8), 32, 16) for start in (1, 9, 17, 25)
    )
    converted = F.concat(*(F.lpad(chunk, 10, "0") for chunk in hex_chunks))
    return F.lower(F.when(F.length(value) == 32, converted).otherwise(value))


def _build_records(pages: DataFrame) -> DataFrame:
    """Build each page's payload and header values, and hash them into a UUID record id."""
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit(_PLACEHOLDER_URL))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    df = df.withColumns({"size": F.length("payload"), "digest": F.sha1("payload")})
    record_hash = F.md5(F.concat_ws(" ", "digest", "url", "page_id"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    record_id = F.regexp_replace(
        record_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return df.withColumn("record_id", record_id)


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return (record_id, original) for records whose payload is stored in another record."""
    original = F.max(F.struct("page_id", "record_id", "url")).alias("original")
    duplicate_digests = (
        headers.groupBy("digest")
        .agg(original, F.count("*").alias("count"))
        .filter("count > 1")
    )
    duplicates = skew_join(headers, duplicate_digests, ["digest"])
    revisits = duplicates.filter("record_id != original.record_id")
    return revisits.select("record_id", "original").distinct()


def _serialize_record(date: str) -> Column:
    """Serialize a WARC record. A revisit's content block has HTTP headers but no payload."""
    is_revisit = F.isnotnull("original")
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Truncated": F.when(is_revisit, "length"),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers) + F.length(body),
    }
    return F.concat(
        _serialize_headers("WARC/1.1", fields), http_headers, body, F.lit(_BLANK_LINE)
    ).alias("record")


def _serialize_headers(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block to bytes, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END)).cast(
        "binary"
    )


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"{get_attempt_file_name()}.warc.gz"
    count = 0
    with create(f"{folder}/{name}") as archive:
        for batch in chain([first_batch], batches):
            count += len(batch)
            for record in batch["record"]:
                archive.write(
                    zlib.compress(record.as_buffer(), _GZIP_LEVEL, _GZIP_WBITS)
                )
    yield pa.record_batch({"name": [name], "records": [count]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        for header, block in _iter_raw_records(uri):
            rows.append(
                {
                    "file": uri,
                    "head": header,
                    "payload": block.partition(_BLANK_LINE)[2],
                }
            )
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_raw_records(uri: str) -> Iterator[tuple[bytes, bytes]]:
    with open_stream(uri) as archive:
        # Blank lines separate records and terminate header blocks.
        for first_line in filter(bytes.strip, archive):
            header = b"".join([first_line, *takewhile(bytes.strip, archive)])
            length_match = _CONTENT_LENGTH_PATTERN.match(header)
            if not length_match or len(
                block := archive.read(int(length_match[1]))
            ) < int(length_match[1]):
                raise ValueError(f"{uri} has a damaged or truncated record.")
            yield header, block
