"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wavetally.schema import MODEL_TABLES, RAW_FIELDS
from wavetally.sources.tables import (
    CATALOG_LINES,
    CATALOG_RECORDS,
    PLACE_LOOKUPS,
    table_path,
)

FOLDER_TABLES = (*MODEL_TABLES, CATALOG_LINES, CATALOG_RECORDS, PLACE_LOOKUPS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def create_arrow_table(table, rows):
    """Create an Arrow table from dicts, filling missing columns with null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def create_raw_records_df(spark, *records):
    """Create a DataFrame of raw records. By default, record_id counts from 1 and file_id is 1."""
    rows = (
        {"record_id": n, "file_id": 1} | record
        for n, record in enumerate(records, start=1)
    )
    return create_df(spark, CATALOG_RECORDS, rows)


def build_csv_line(**fields):
    """Build a catalog CSV line from the given fields, unescaped, leaving all others empty."""
    return ",".join(str(fields.get(name, "")) for name in RAW_FIELDS)


def write_catalog(path, *lines):
    """Write a catalog file with a preamble followed by the given lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in ("title", "header", *lines)), encoding="utf-8"
    )


def write_data_folder(folder, **rows_by_table):
    """Write every table to ``folder`` as Parquet; unspecified tables are empty."""
    for table in FOLDER_TABLES:
        arrow_table = create_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, table_path(str(folder), table))
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def sort_rows(rows):
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is not None, _round_if_float(v)) for v in row],
    )


def run_duckdb_query(data_dir, sql):
    """Run DuckDB SQL over a data folder."""
    connection = duckdb.connect()
    for table in FOLDER_TABLES:
        path = Path(table_path(data_dir, table))
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(sql)


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that schema and rows match the DuckDB result, ignoring row order and rounding error."""
    expected = run_duckdb_query(data_dir, sql)
    expected_types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    actual, expected = (Counter(map(tuple, rows)) for rows in (actual, expected))
    extra = sort_rows((actual - expected).elements())
    missing = sort_rows((expected - actual).elements())
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def _round_if_float(value):
    return float(f"{value:.6g}") if isinstance(value, float) else value


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
