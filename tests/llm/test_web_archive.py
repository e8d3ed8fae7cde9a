"""Records round-trip through the archive byte for byte. The pages built here are synthetic."""

import base64
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import sort_rows, with_conflicting_columns
from tests.llm.test_main_text import create_pages_df
from wavetally.llm import jobs, web_archive
from wavetally.llm.warc_records import header_field, read_warc_files, write_warc_files
from wavetally.llm.web_archive import WebArchive

WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nX-Refers-To-Page-Id: 1\r\n\r\n"
)
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "http://a.example/é", ""),
    (3, "http://a.example/\r\nX-Page-Id: 99", WARC_LIKE_PAYLOAD),
    (None, "http://a.example/", WARC_LIKE_PAYLOAD),
    (None, None, "no id"),
    (4, "http://a.example/4", "twice"),
    (4, "http://a.example/4", "twice"),
    (-5, "http://a.example/5", "long " * 500_000),
    *((n, f"http://a.example/{n}", "copy") for n in range(9, 70)),
]


def brute_force_archive_records(rows):
    for page_id, _, source in rows:
        payload = (source or "").encode()
        matching_ids = [
            i
            for i, _, other in rows
            if (other or "") == (source or "") and i is not None
        ]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        max_id = max(matching_ids, default=None)
        type_and_ref = ("response", None) if page_id == max_id else ("revisit", max_id)
        yield page_id, len(payload), digest, *type_and_ref


def collect_records(df):
    return sorted(bytes(row.record) for row in df.select("record").collect())


def test_sample_pages(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    ]
    result = jobs.archive_round_trip(spark, data_dir).collect()
    assert sort_rows(result) == sort_rows(brute_force_archive_records(rows))


def test_deduplicates_payloads_of_edge_case_rows(spark, tmp_path, as_if_large):
    with_conflicting_columns(create_pages_df(spark, EDGE_CASE_PAGES)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = jobs.archive_round_trip(spark, str(tmp_path), f"{tmp_path}/it's here")
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_archive_records(EDGE_CASE_PAGES)
    )
    assert spark.read.parquet(f"{tmp_path}/it's here/payloads").count() == 6
    assert spark.catalog.listTables(pattern="wavetally*") == []


def test_round_trip_through_warc_files(spark, tmp_path):
    source, target = (
        WebArchive(spark, f"{tmp_path}/{name}") for name in ("first", "second")
    )
    source.write_pages(create_pages_df(spark, EDGE_CASE_PAGES))
    external_record = b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length: 3\r\n\r\n\xff\x00\xc3\r\n\r\n"
    records_df = (
        source.read()
        .select("record")
        .union(spark.createDataFrame([(external_record,)], "r binary"))
    )
    write_warc_files(records_df, f"{tmp_path}/files")
    target.write_records(read_warc_files(spark, f"{tmp_path}/files"))
    assert collect_records(target.read()) == collect_records(records_df)
    assert (
        target.read().filter(F.col("payload") == WARC_LIKE_PAYLOAD.encode()).count()
        == 1
    )


def test_revisits_reference_their_response_and_skip_small_payloads(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "v", "abcd")]
    archive.write_pages(create_pages_df(spark, rows), min_revisit_bytes=4)
    header_names = ["X-Page-Id", "WARC-Type", "WARC-Record-ID", "WARC-Refers-To"]
    fields = (header_field(F.col("head"), name) for name in header_names)
    headers = sorted(archive.read().select(*fields).collect())
    assert [row[1] for row in headers] == [
        "response",
        "response",
        "revisit",
        "response",
    ]
    assert [row[3] for row in headers] == [None, None, headers[3][2], None]
    with pytest.raises(FileExistsError):
        archive.write_pages(create_pages_df(spark, rows))


def test_corrupt_payload_raises(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write_pages(create_pages_df(spark, [(1, "u", "sound")]))
    [path] = tmp_path.glob("payloads/part-*")
    pq.write_table(
        pq.read_table(path).set_column(2, "payload", pa.array([b"spoilt"])), path
    )
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(PySparkException, match="Lost payload"):
        archive.read().collect()


def test_digest_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        web_archive, "_address", lambda payload: F.substring(payload, 1, 1)
    )
    with pytest.raises(PySparkException, match="Colliding payload"):
        WebArchive(spark, str(tmp_path)).write_pages(
            create_pages_df(spark, [(1, "u", "ab"), (2, "u", "ac")])
        )


def test_empty_table(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write_pages(create_pages_df(spark, []))
    assert archive.read().collect() == []
