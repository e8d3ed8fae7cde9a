"""Read CSV files of any size as numbered records.

Spark's ``multiLine`` option would read every file in a single task. Here only small, uncompressed
files are parsed whole, by one task each; the rest are read line by line, in input splits. Both
code paths produce the same records.
"""

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.csv_dialect import (
    BYTEWISE,
    ends_inside_quotes,
    line_end,
    split_records,
)
from wavetally.session import session_settings
from wavetally.sources.large_csv import cut_into_records
from wavetally.storage.files import listing_settings
from wavetally.storage.scratch import materialize

SMALL_FILE_BYTES = 8 * 1024 * 1024

# File extensions that Spark's text reader treats as compressed.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
# Opening a file costs about as much as cleaning this many bytes. Spark's much higher default would
# pack all the largest files of a load into the same few tasks.
_BALANCED_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    universal_newlines: bool = False,
    **file_columns: Column,
) -> DataFrame:
    """Read all records from files, directories or globs as ``path``, ``line_no`` and ``line``.

    ``line_no`` is the 1-based record number within a file, including blank records. ``line`` is the
    raw text, which may be invalid UTF-8, without its line terminator or the file's byte order mark.
    Outside quotes, LF ends a record; with ``universal_newlines``, so do CRLF and CR, in any mix.
    If a quote is still open at the end of a file, each line from the start of that record onward is
    returned as a separate row and flagged as ``unclosed``.

    ``file_columns`` adds columns derived from ``path``, evaluated only once per small file.
    """

    def scan_files(file_format: str, **options: str) -> DataFrame:
        with session_settings(spark, listing_settings(spark)):
            return spark.read.load(
                list(paths), file_format, recursiveFileLookup=True, **options
            )

    # Spark pushes these filters down to the file listing, so no file is opened by both readers.
    is_large = F.col("_metadata.file_size") > SMALL_FILE_BYTES
    use_line_reader = is_large | F.col("_metadata.file_name").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    files_df = scan_files("binaryFile")
    records_df = _split_whole_files(
        files_df.filter(~use_line_reader), universal_newlines, file_columns
    )
    if files_df.filter(use_line_reader).isEmpty():
        return records_df
    text_df = scan_files("text", lineSep="\n").filter(use_line_reader)
    return records_df.unionByName(
        cut_into_records(text_df, universal_newlines).withColumns(file_columns)
    )


def materialize_scan(df: DataFrame) -> DataFrame:
    """Materialize a scan of many files so that downstream steps don't parse them again."""
    with session_settings(df.sparkSession, _BALANCED_SCAN_SETTINGS):
        return materialize(df)


def _split_whole_files(
    files_df: DataFrame, universal_newlines: bool, file_columns: dict[str, Column]
) -> DataFrame:
    content, bom = F.col("content"), codecs.BOM_UTF8
    has_bom = F.substring(content, 1, len(bom)) == F.lit(bom)
    content = F.when(has_bom, F.substr(content, F.lit(len(bom) + 1))).otherwise(content)
    is_utf8 = F.is_valid_utf8(F.col("content").cast("string")).alias("is_utf8")
    contents_df = files_df.select(
        F.col("_metadata.file_path").alias("path"), is_utf8, "content"
    )

    text = F.when(F.col("is_utf8"), content.cast("string")).otherwise(
        F.decode(content, BYTEWISE)
    )
    split_df = contents_df.withColumns(
        {**file_columns, "records": split_records(text, universal_newlines)}
    )
    passthrough_columns = ["path", "is_utf8", *file_columns]
    counted_df = split_df.select(
        *passthrough_columns, "records", F.size("records").alias("count")
    )
    records_df = counted_df.select(
        *passthrough_columns, "count", F.posexplode("records").alias("index", "record")
    )

    record = F.col("record")
    is_last = F.col("index") + 1 == F.col("count")
    flagged_df = records_df.withColumn(
        "unclosed", is_last & ends_inside_quotes(record, False)
    )
    newline_pattern = line_end(universal_newlines)
    physical_lines = F.split(
        F.regexp_replace(record, rf"{newline_pattern}\z", ""), newline_pattern
    )
    output_lines = F.when(F.col("unclosed"), physical_lines).otherwise(F.array(record))
    lines_df = flagged_df.select(
        *passthrough_columns,
        "index",
        "unclosed",
        F.posexplode(output_lines).alias("step", "line"),
    )

    line_no = (F.col("index") + F.col("step") + 1).cast("bigint").alias("line_no")
    raw_line = F.encode("line", BYTEWISE).cast("string")
    line = F.when(F.col("is_utf8"), F.col("line")).otherwise(raw_line).alias("line")
    return lines_df.select("path", line_no, line, "unclosed", *file_columns)
