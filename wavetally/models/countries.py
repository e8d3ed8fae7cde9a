"""Predict an event's country from its coordinates by a weighted vote of nearby events.

Votes are aggregated on a multi-resolution grid, each level at least four times coarser than the
last. A position gets the top country from the finest level with enough nearby votes, which keeps
borders precise in dense areas while still covering sparse ones such as open sea. After the first
aggregation, the cost of voting is bounded by the grid size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.geo import has_position
from wavetally.functions.text import null_if_empty
from wavetally.models import training
from wavetally.operators.joins import join_many_to_one
from wavetally.storage.scratch import materialize

# The finest grid has 2**11 cells around the equator, about 20 km each.
GRID_BITS = 11
# Number of bits each level drops from the finest grid's indices. The last level has a single cell.
COARSENING_LEVELS = [0, 1, 2, 3, 4, 6, 8, GRID_BITS]
# An event contributes 4 votes to its own cell, 2 to adjacent cells and 1 to diagonal cells.
SUFFICIENT_VOTES = 8

_CELL_KEY = ["row", "column"]
_COARSE_CELL_KEY = ["coarsening", "coarse_row", "coarse_column"]


def predict_countries(events: DataFrame) -> training.Predictions:
    """Predict a country for every event with valid coordinates, including unlabelled events."""
    examples = (
        events.filter(has_position())
        .withColumn("label", null_if_empty(F.col("country")))
        .select(
            "id",
            training.role("label", "id").alias("role"),
            "country",
            _grid_index(F.col("latitude") + 90).alias("row"),
            _grid_index(F.col("longitude") + 180).alias("column"),
        )
    )
    train_country = F.when(F.col("role") == "train", F.col("country")).alias("country")
    cell_counts = materialize(examples.groupBy(*_CELL_KEY, train_country).count())

    cells = _explode_grid_levels(cell_counts.select(*_CELL_KEY).distinct())
    cell_predictions = materialize(
        join_many_to_one(
            cells,
            _top_country_per_cell(cell_counts.dropna()),
            _COARSE_CELL_KEY,
            "column",
        )
        .groupBy(*_CELL_KEY)
        .agg(F.min_by("winner", "doubt").alias("predicted_country"))
    )
    predictions = join_many_to_one(
        examples, cell_predictions, _CELL_KEY, "id", "left"
    ).drop(*_CELL_KEY)
    accuracy = F.avg(
        F.col("country").eqNullSafe(F.col("predicted_country")).cast("double")
    )
    metrics = training.evaluate_on_test_set(predictions, {"accuracy": accuracy})
    return training.report_predictions("country", predictions, metrics)


def _top_country_per_cell(cell_counts: DataFrame) -> DataFrame:
    """Return the top country (``winner``) for each cell that has votes, at every grid level.

    ``doubt`` is a sort key that puts cells with enough votes first, then finer levels first.
    """
    by_country = _explode_grid_levels(cell_counts).groupBy(*_COARSE_CELL_KEY, "country")
    counts = by_country.agg(F.sum("count").alias("n"))
    offsets = F.explode(F.lit([-1, 0, 1]))
    grid_width = F.expr(f"shiftleft(1, {GRID_BITS} - coarsening)")
    neighbour_votes = (
        counts.withColumn("north", offsets)
        .withColumn("east", offsets)
        .select(
            "coarsening",
            (F.col("coarse_row") + F.col("north")).alias("coarse_row"),
            F.pmod(F.col("coarse_column") + F.col("east"), grid_width).alias(
                "coarse_column"
            ),
            "country",
            (F.col("n") * (2 - F.abs("north")) * (2 - F.abs("east"))).alias("votes"),
        )
    )
    votes = neighbour_votes.groupBy(*_COARSE_CELL_KEY, "country").agg(
        F.sum("votes").alias("votes")
    )
    return votes.groupBy(*_COARSE_CELL_KEY).agg(
        F.min(F.struct(-F.col("votes"), "country"))["country"].alias("winner"),
        F.struct(F.sum("votes") < SUFFICIENT_VOTES, "coarsening").alias("doubt"),
    )


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    coarse_cols = {
        f"coarse_{name}": F.expr(f"shiftright(`{name}`, coarsening)")
        for name in _CELL_KEY
    }
    return cells.withColumn(
        "coarsening", F.explode(F.lit(COARSENING_LEVELS))
    ).withColumns(coarse_cols)


def _grid_index(degrees: Column) -> Column:
    num_cells = 2**GRID_BITS
    return (F.floor(degrees / 360 * num_cells) % num_cells).cast("int")
