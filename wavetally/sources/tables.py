"""The Parquet tables in a data directory, each at ``<data_dir>/<name>.parquet``.

Schemas are declared explicitly to avoid schema inference and to support streaming reads.
"""

from pyspark.sql import DataFrame, SparkSession

from wavetally.schema import DAMAGE, EVENT, LOCATION, RAW_FIELDS, TSUNAMI, Table, to_ddl

# Raw CSV files as received, one row per CSV record.
CATALOG_LINES = Table(
    "catalog_lines", {"file_id": "bigint", "line_no": "bigint", "line": "string"}
)
# Records already parsed into raw fields; record_id gives the arrival order.
CATALOG_RECORDS = Table(
    "catalog_records",
    {"record_id": "bigint", "file_id": "bigint", "reported_at": "timestamp_ntz"}
    | dict.fromkeys(RAW_FIELDS, "string"),
)
# Lookup requests for known places; a retry produces an exact duplicate row.
PLACE_LOOKUPS = Table(
    "place_lookups", {"lookup_id": "bigint", "country": "string", "location": "string"}
)

# Dataset names of the model tables that previous loads wrote to a data directory.
_STORED_NAMES = {
    EVENT.name: "stored_events",
    TSUNAMI.name: "stored_tsunamis",
    DAMAGE.name: "stored_damages",
    LOCATION.name: "stored_locations",
}


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{_STORED_NAMES.get(table.name, table.name)}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(to_ddl(table.columns)).parquet(table_path(data_dir, table))
