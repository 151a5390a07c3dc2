"""Input schemas, published columns and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_REAL, _TIME = DoubleType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schema of a prediction file as delivered by the model.
PREDICTION_FILE = _build_schema(
    continent=_TEXT,
    country=_TEXT,
    country_iso_a3=_TEXT,
    urban=_INT,
    urban_area=_TEXT,
    osm_id=_TEXT,
    osm_tags_highway=_TEXT,
    osm_tags_surface=_TEXT,
    osm_surface_class=_TEXT,
    osm_surface=_TEXT,
    pred_class=_TEXT,
    pred_label=_INT,
    combined_surface_osm_priority=_TEXT,
    combined_surface_dl_priority=_TEXT,
    changeset_timestamp=_TIME,
    mean_timestamp=_TIME,
    length=_REAL,
    predicted_length=_REAL,
    n_of_predictions_used=_LONG,
    geometry=_TEXT,
)
PREDICTIONS = StructType(
    [*PREDICTION_FILE, *_build_schema(source_file=_TEXT, delivered_at=_TIME)]
)

# Export attributes used by enrichment; all others pass through as extra columns.
EXPORT_ATTRIBUTES = ("osm_id", "osm_type", "highway", "surface", "smoothness")
EXPORT_EXTRAS = (
    "name",
    "name_en",
    "width",
    "lanes",
    "oneway",
    "bridge",
    "layer",
    "source",
)
ROAD_EXPORTS = _build_schema(
    feature_id=_LONG,
    file_name=_TEXT,
    crs=_TEXT,
    **dict.fromkeys(EXPORT_ATTRIBUTES + EXPORT_EXTRAS, _TEXT),
    geometry=_TEXT,
)

OSM_ELEMENTS = _build_schema(osm_id=_TEXT, osm_type=_TEXT, tags=MapType(_TEXT, _TEXT))
DATASET_CATALOG = _build_schema(
    dataset_index=_LONG,
    resources=ArrayType(_build_schema(name=_TEXT, created=_TEXT, download_url=_TEXT)),
)
EXPORT_ARCHIVES = _build_schema(download_url=_TEXT, content=BinaryType())
ARCHIVE_PATHS = _build_schema(download_url=_TEXT, path=_TEXT, size=_LONG)
PUBLISHED_FILES = _build_schema(file_name=_TEXT, content=BinaryType())
FOLDER_ENTRIES = _build_schema(entry_path=_TEXT, is_dir=BooleanType())
COUNTRY_CODES = _build_schema(alpha2=_TEXT, alpha3=_TEXT)
SURFACE_CLASSES = _build_schema(surface=_TEXT, surface_class=_TEXT)

# Leading columns of every published road file, in order.
CORE_COLUMNS = (
    "continent",
    "country_iso_a2",
    "country_iso_a3",
    "urban",
    "urban_area",
    "osm_id",
    "osm_type",
    "highway",
    "surface",
    "smoothness",
    "osm_surface_class",
    "pred_class",
    "pred_label",
    "combined_surface_osm_priority",
    "combined_surface_DL_priority",
    "osm_changeset_timestamp",
    "DL_mean_timestamp",
    "osm_length",
    "predicted_length",
    "n_of_predictions_used",
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def require_columns(
    actual_schema: StructType, required_schema: StructType, input_name: str
) -> None:
    """Raise a SchemaError listing any required columns that are missing or have the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in required_schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"{field.name} is absent")
        elif actual_type != expected_type:
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{input_name}: {'; '.join(errors)}")
