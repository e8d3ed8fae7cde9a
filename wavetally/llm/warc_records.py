"""Column expressions for WARC 1.1 records (ISO 28500), and WARC file I/O.

A record consists of a *head* (the WARC header plus any HTTP header), a payload and two trailing
CRLFs.
"""

import gzip
import io
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.llm.frames import let

CRLF = "\r\n"
RECORD_END = 2 * CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"
_BATCH_BYTES = 4 * 1024 * 1024


def sha1_base32(payload: Column) -> Column:
    """Return the conventional WARC payload digest (Base32 SHA-1), without the ``sha1:`` prefix."""

    def hex_to_base32(digest: Column) -> Column:
        # Every ten hex digits convert to eight base-32 digits.
        groups = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        padded = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(padded, _CONV_DIGITS, _BASE32_DIGITS)

    return let(F.sha1(payload), hex_to_base32)


def record_id(name: Column) -> Column:
    """Return a name-based UUID (version 3) formatted as a record id."""
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header ending in a blank line, omitting null fields and percent-encoding CR/LF."""
    lines = []
    for name, value in fields.items():
        escaped = F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D"))
        lines.append(
            F.concat(F.lit(f"{name}: "), F.replace(escaped, F.lit("\n"), F.lit("%0A")))
        )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF))


def header_field(head: Column, name: str) -> Column:
    """Extract a WARC header field from a head or a full record, or null if it is missing."""
    header = F.substring_index(head.cast("string"), RECORD_END, 1)
    value = F.regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def head_length(record: Column) -> Column:
    """Return the byte offset of the payload in a full record."""
    is_http = header_field(record, "Content-Type").ilike("application/http%")
    record_text = F.decode(
        F.substring(record, 1, F.length(record) - len(RECORD_END)), "ISO-8859-1"
    )

    def find_payload_offset(text: Column) -> Column:
        warc_end, http_end = (
            F.length(F.substring_index(text, RECORD_END, count)) for count in (1, 2)
        )
        return F.least(
            F.when(is_http, http_end).otherwise(warc_end) + len(RECORD_END),
            F.length(text),
        )

    return let(record_text, find_payload_offset)


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write each ``record`` to gzipped WARC files in a new directory, using Spark's file names."""
    body = F.substring("record", 1, F.length("record") - len(RECORD_END)).cast("string")
    writer = records.select(body).write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="gzip", lineSep=RECORD_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` verbatim from plain or gzipped WARC files, failing on malformed ones.

    Each task holds one raw file in memory at a time and decompresses it record by record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _parse_records(content.as_py()):
                records.append(record)
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
        if records:
            yield pa.record_batch({"record": records})

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse_files, "record binary")


def _parse_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*([0-9]+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"No WARC header: {header[:80]!r}")
        body = stream.read(expected_bytes := int(length_match[1]) + len(RECORD_END))
        if len(body) < expected_bytes or not body.endswith(RECORD_END.encode()):
            raise ValueError(f"A record doesn't end where it should: {header[:200]!r}")
        yield header + body
