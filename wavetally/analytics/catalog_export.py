"""Export the Event, Tsunami and Damage tables as catalog files another installation can load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog, join_tsunamis_with_events
from wavetally.functions.csv_dialect import join_fields
from wavetally.operators.joins import join_many_to_one
from wavetally.schema import CLEAN_COLUMNS, DAMAGE, RAW_FIELDS, TSUNAMI
from wavetally.sources.csv_export import write_csv_folder, write_line_folder

PREAMBLE = ("Tsunami catalog" + "," * (len(RAW_FIELDS) - 1), ",".join(RAW_FIELDS))
# The leading underscore makes the loader skip this folder when it reads the export.
ORPHAN_ROWS_FOLDER = "_left_out"


def export_catalog(catalog: Catalog, folder: str) -> None:
    """Write the denormalized catalog as catalog files, overwriting any export in ``folder``.

    Orphan rows can't be exported as records, so they are listed as CSV in subfolder ``_left_out``.
    """
    columns = (
        F.col(name) if name in CLEAN_COLUMNS else F.lit(None) for name in RAW_FIELDS
    )
    records = denormalize_catalog(catalog).select(
        *(column.cast("string") for column in columns)
    )
    lines = records.toDF(*RAW_FIELDS).select(join_fields(*RAW_FIELDS).alias("line"))
    write_line_folder(lines, folder, PREAMBLE)
    orphan_rows = find_orphan_rows(catalog)
    write_csv_folder(orphan_rows, f"{folder}/{ORPHAN_ROWS_FOLDER}", orphan_rows.columns)


def denormalize_catalog(catalog: Catalog) -> DataFrame:
    """Left join events to their tsunamis and damage rows, with nulls where there is no match."""
    events, tsunamis, damages = (
        df.withColumnRenamed("id", id_col)
        for df, id_col in zip(
            catalog, ("event_id", "tsunami_id", "damage_id"), strict=True
        )
    )
    children = _left_join_children(tsunamis, damages, "tsunami_id", "damage_id")
    children = children.withColumn("child_id", F.coalesce("damage_id", "tsunami_id"))
    return _left_join_children(events, children, "event_id", "child_id").select(
        *CLEAN_COLUMNS
    )


def find_orphan_rows(catalog: Catalog) -> DataFrame:
    """Return the ``table_name`` and ``id`` of tsunami and damage rows that resolve to no event."""
    event_ids = catalog.events.select(F.col("id").alias("event_id"))
    matched_ids = join_tsunamis_with_events(catalog).select("tsunami_id")
    tsunamis = join_many_to_one(
        catalog.tsunamis, event_ids, ["event_id"], "id", "left_anti"
    )
    damages = join_many_to_one(
        catalog.damages, matched_ids, ["tsunami_id"], "id", "left_anti"
    )
    labeled_tsunamis = tsunamis.select(F.lit(TSUNAMI.name).alias("table_name"), "id")
    return labeled_tsunamis.union(damages.select(F.lit(DAMAGE.name), "id"))


def _left_join_children(
    parents: DataFrame, children: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left join as a union of an inner join and an anti join, so skewed keys can be salted."""
    unmatched = parents.join(
        children.select(join_key).distinct(), join_key, "left_anti"
    )
    matched = join_many_to_one(children, parents, [join_key], salt_col)
    return matched.unionByName(unmatched, allowMissingColumns=True)
