"""Schemas for a catalog record and the tables it is split into.

    Event(id) <-- event_id -- Tsunami(id) <-- tsunami_id -- Damage(id)        Location(id)

Foreign keys aren't enforced, so every job must handle orphans and parents with multiple children.
"""

from dataclasses import dataclass, field

MAX_LABEL_LENGTH = 250

# The fields of a catalog record, in file order.
RAW_FIELDS = (
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "validity_number",
    "cause_code",
    "earthquake_magnitude",
    "deposits_num",
    "country",
    "location",
    "latitude",
    "longitude",
    "max_water_height",
    "runups_num",
    "iida_magnitude",
    "intensity",
    "total_deaths",
    "total_missing",
    "total_missing_desc",
    "total_injuries",
    "total_damage",
    "total_damage_desc",
    "total_houses_destroyed",
    "total_houses_damaged",
)

# The record fields stored in each table, with their data types.
EVENT_COLUMNS = {
    "year": "int",
    "month": "int",
    "day": "int",
    "hour": "int",
    "minute": "int",
    "second": "int",
    "cause_code": "string",
    "latitude": "double",
    "longitude": "double",
    "country": "string",
    "location": "string",
}
TSUNAMI_COLUMNS = {
    "iida_magnitude": "double",
    "earthquake_magnitude": "double",
    "intensity": "double",
    "runups_num": "int",
    "deposits_num": "int",
    "max_water_height": "double",
}
DAMAGE_COLUMNS = {
    "total_deaths": "int",
    "total_missing": "int",
    "total_missing_desc": "string",
    "total_injuries": "int",
    "total_damage": "double",
    "total_damage_desc": "string",
    "total_houses_destroyed": "int",
    "total_houses_damaged": "int",
}
CLEAN_COLUMNS = EVENT_COLUMNS | TSUNAMI_COLUMNS | DAMAGE_COLUMNS

# The natural key of an event. It excludes the hour, which loads leave empty by default.
EVENT_KEY = [name for name in EVENT_COLUMNS if name != "hour"]
PLACE = ["country", "location"]
# Text columns: labels are normalised and limited in length, descriptions are neither.
LABELS = ("cause_code", "country", "location")
DESCRIPTIONS = ("total_missing_desc", "total_damage_desc")

# Row lineage: the source file, and the line number or record id.
LINEAGE_COLUMNS = {"file_id": "string", "position": "bigint"}


@dataclass(frozen=True)
class Table:
    """A table's name and schema. Metadata columns (``bookkeeping``) are only read on request."""

    name: str
    columns: dict[str, str]
    bookkeeping: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The first column, which is the primary key if the table has one."""
        return next(iter(self.columns))

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | self.bookkeeping


EVENT = Table("Event", {"id": "bigint", **EVENT_COLUMNS}, LINEAGE_COLUMNS)
TSUNAMI = Table(
    "Tsunami",
    {"id": "bigint", **TSUNAMI_COLUMNS, "event_id": "bigint"},
    LINEAGE_COLUMNS,
)
DAMAGE = Table(
    "Damage",
    {"id": "bigint", **DAMAGE_COLUMNS, "tsunami_id": "bigint"},
    LINEAGE_COLUMNS | {"revised_by": "bigint"},
)
LOCATION = Table(
    "Location", {"id": "bigint", "country": "string", "location": "string"}
)

LINKED_TABLES = (EVENT, TSUNAMI, DAMAGE)
MODEL_TABLES = (*LINKED_TABLES, LOCATION)


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
