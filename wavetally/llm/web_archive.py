"""A content-addressed archive of WARC records.

``payloads`` stores deduplicated payloads keyed by SHA-256, and ``heads`` stores the exact bytes
that precede the payload in each record. Records are reconstructed by joining the two. Payloads are
bucketed by digest, so the join moves only the heads and the payloads shared by multiple records.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.llm.frames import LOW_DISK_WRITE_CONF, written
from wavetally.llm.warc_records import (
    RECORD_END,
    REVISIT_PROFILE,
    head_length,
    header_block,
    record_id,
    sha1_base32,
)
from wavetally.operators.joins import join_many_to_one
from wavetally.session import session_settings, shuffle_partitions
from wavetally.storage.files import HadoopFileSystem

# Custom header fields that link records to their source rows.
PAGE_ID = "X-Page-Id"
REFERS_TO_PAGE_ID = "X-Refers-To-Page-Id"


class WebArchive:
    """A write-once archive in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self._folder = self._files.qualified(folder)

    def write_pages(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> None:
        """Archive a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
        largest id becomes a ``response`` record and the rest become ``revisit`` records. Null ids
        sort first. Rows tied for the largest id, such as duplicate rows, all become responses;
        their payload is still stored once.

        Null HTML becomes an empty payload, long pages are not truncated, and a null URL becomes
        ``about:blank``. Empty input produces an empty archive. Other columns are ignored.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        captures = written(
            pages.select(
                "page_id",
                F.coalesce("url", F.lit("about:blank")).alias("url"),
                _address(payload).alias("sha256"),
                sha1_base32(payload).alias("sha1"),
                F.length(payload).alias("bytes"),
            )
        )
        originals = (
            captures.filter(F.col("bytes") >= min_revisit_bytes)
            .groupBy("sha256")
            .agg(
                F.count("*").alias("copies"),
                F.max(F.struct("page_id", "url")).alias("original"),
            )
            .filter("copies > 1")
        )
        captures = join_many_to_one(captures, originals, ["sha256"], "page_id", "left")
        is_revisit = F.col("original").isNotNull() & ~F.equal_null(
            "page_id", "original.page_id"
        )
        head = _build_page_header(is_revisit, captured_at or datetime.now(UTC))
        heads = captures.select(
            head.alias("head"), "sha256", (~is_revisit).alias("has_payload")
        )
        self._write(heads, pages.select(payload.alias("payload")))

    def write_records(self, records: DataFrame) -> None:
        """Archive each complete, non-null WARC ``record`` unchanged, regardless of its type."""
        rows = records.filter("record is not null").select(
            "record", head_length(F.col("record")).alias("cut")
        )
        payload_length = F.length("record") - F.col("cut") - len(RECORD_END)
        split_records = rows.select(
            F.substring("record", 1, F.col("cut")).alias("head"),
            F.substring("record", F.col("cut") + 1, payload_length).alias("payload"),
        )
        digest = _address(F.col("payload")).alias("sha256")
        heads = written(
            split_records.select("head", digest, F.lit(True).alias("has_payload"))
        )
        self._write(heads, split_records.select("payload"))

    def read(self) -> DataFrame:
        """Return each original ``record`` with its ``head`` and ``payload``.

        Revisit records created by ``write_pages`` are returned with the payload they refer to.
        A missing payload or a digest mismatch raises an error.
        """
        num_buckets = json.loads(self._files.read_text(f"{self._folder}/archive.json"))[
            "buckets"
        ]
        with self._table_name() as table:
            self._spark.sql(
                f"""CREATE TABLE {table} (sha256 binary, shared boolean, payload binary)
                USING parquet CLUSTERED BY (sha256) INTO {num_buckets} BUCKETS LOCATION {{folder}}""",
                folder=f"{self._folder}/payloads",
            )
            payloads = self._spark.table(table)
        schema = "head binary, sha256 binary, has_payload boolean, shared boolean"
        heads = self._spark.read.schema(schema).parquet(f"{self._folder}/heads")

        def filter_by_shared(df: DataFrame, is_shared: bool) -> DataFrame:
            return df.filter(F.col("shared") == is_shared).drop("shared")

        unique_rows = filter_by_shared(heads, False).join(
            filter_by_shared(payloads, False), "sha256", "left"
        )
        shared_heads = filter_by_shared(heads, True)
        shared_payloads = filter_by_shared(payloads, True)
        shared_rows = join_many_to_one(
            shared_heads, shared_payloads, ["sha256"], "head", "left"
        )
        payload = _validate_payload(
            F.col("payload"), _address(F.col("payload")) == F.col("sha256"), "Lost"
        )
        rows = unique_rows.unionByName(shared_rows).withColumn("payload", payload)
        body = F.when(F.col("has_payload"), F.col("payload")).otherwise(F.lit(b""))
        record = F.concat("head", body, F.lit(RECORD_END.encode()))
        return rows.select(record.alias("record"), "head", "payload")

    def _write(self, heads: DataFrame, payloads: DataFrame) -> None:
        if self._files.count(self._folder, "*"):
            raise FileExistsError(f"An archive needs an empty folder: {self._folder}")
        min_payload = F.min("payload")
        max_payload = F.max("payload")
        distinct_payloads = payloads.groupBy(
            _address(F.col("payload")).alias("sha256")
        ).agg(
            (F.count("*") > 1).alias("shared"),
            _validate_payload(
                min_payload, min_payload == max_payload, "Colliding"
            ).alias("payload"),
        )
        # Use one bucket per shuffle partition of the aggregation to avoid another shuffle on write.
        num_buckets = shuffle_partitions(self._spark)
        with session_settings(
            self._spark, LOW_DISK_WRITE_CONF
        ), self._table_name() as table:
            writer = distinct_payloads.write.bucketBy(num_buckets, "sha256").sortBy(
                "sha256"
            )
            writer.saveAsTable(table, "parquet", path=f"{self._folder}/payloads")
            shared_digests = (
                self._spark.table(table).filter("shared").select("sha256", "shared")
            )
            flagged_heads = join_many_to_one(
                heads, shared_digests, ["sha256"], "head", "left"
            )
            flagged_heads.fillna({"shared": False}).write.parquet(
                f"{self._folder}/heads"
            )
        # Write the manifest last so that a partially written archive can't be read.
        self._files.create_text(
            f"{self._folder}/archive.json", json.dumps({"buckets": num_buckets})
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. Dropping an external table leaves its
        files in place.
        """
        name = f"wavetally_payloads_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _validate_payload(payload: Column, is_valid: Column, error_prefix: str) -> Column:
    message = F.concat(
        F.lit(f"{error_prefix} payload under the digest "), F.hex("sha256")
    )
    return F.when(is_valid, payload).otherwise(F.raise_error(message))


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    def build_record_id(page_id_col: str, url_col: str) -> Column:
        return record_id(
            F.concat_ws(" ", F.lit(date), F.hex("sha256"), page_id_col, url_col)
        )

    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    http_header = header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("bytes"),
        },
    )
    revisit_fields = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id("original.page_id", "original.url"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.lit(date),
        REFERS_TO_PAGE_ID: F.col("original.page_id"),
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id", "url"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        PAGE_ID: F.col("page_id"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("bytes")),
    }
    return F.concat(header_block("WARC/1.1", fields), http_header).cast("binary")
