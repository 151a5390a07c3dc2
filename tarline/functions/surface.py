"""The paved and unpaved surface classes and their OpenStreetMap tag values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAVED = "paved"
UNPAVED = "unpaved"

# The values of OpenStreetMap's surface tag that belong to each class.
SURFACE_TAGS = {
    PAVED: """
        asphalt bricks chipseal cobblestone concrete concrete:lanes concrete:plates metal paved
        paving_stones sett unhewn_cobblestone wood
        """.split(),
    UNPAVED: """
        compacted dirt earth fine_gravel grass grass_paver gravel ground ice metal_grid mud
        pebblestone rock salt sand shells snow unpaved woodchips
        """.split(),
}


def is_classified(label: Column) -> Column:
    """Return whether a label is exactly ``paved`` or ``unpaved``; never null."""
    return label.isNotNull() & label.isin(PAVED, UNPAVED)


def model_first_label() -> Column:
    """Return the predicted class, falling back to the OSM class if it is null."""
    return F.coalesce("pred_class", "osm_surface_class")


def map_first_label() -> Column:
    """Return the OSM class, falling back to the predicted class if it is null."""
    return F.coalesce("osm_surface_class", "pred_class")
