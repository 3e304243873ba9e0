"""Map user-facing alert field names to columns, and flatten fields for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from watchfloor.errors import InvalidRequest
from watchfloor.functions.json_text import to_json_cell
from watchfloor.functions.text import null_to_empty

# Maps console field names to the standard columns. Other columns use their column name as is.
FIELD_COLUMNS = {
    "id": "alert_id",
    "name": "alert_name",
    "detectedAt": "detected_at",
    "status": "alert_status",
    "analystVerdict": "analyst_verdict",
    "detectionProduct": "detection_product",
    "severity": "severity",
}
FIELD_NAMES = {name: field for field, name in FIELD_COLUMNS.items()}
TEXT_FIELD_COLUMNS = {
    field: name for field, name in FIELD_COLUMNS.items() if field != "detectedAt"
}
DEFAULT_FIELDS = tuple(FIELD_COLUMNS)


def parse_field_list(text: str) -> tuple[str, ...]:
    """Parse and deduplicate a comma-separated field list, prepending `id` if it is missing."""
    fields = tuple(dict.fromkeys(filter(None, map(str.strip, text.split(",")))))
    return fields if "id" in fields else ("id", *fields)


def field_types(alerts: DataFrame) -> dict[str, str]:
    """Return the available report fields and their data types."""
    return {FIELD_NAMES.get(name, name): dtype for name, dtype in alerts.dtypes}


def flatten_fields(alerts: DataFrame, fields: Sequence[str]) -> list[Column]:
    """Build report columns, serializing nested values to JSON and null strings to ''."""
    valid = field_types(alerts)
    unknown = [field for field in fields if field not in valid]
    if unknown:
        raise InvalidRequest(
            f"unknown alert fields {unknown}; valid are {', '.join(valid)}"
        )

    def flatten_column(name: str) -> Column:
        dtype = alerts.schema[name].dataType
        if isinstance(dtype, (StructType, ArrayType, MapType)):
            return null_to_empty(to_json_cell(name)).alias(name)
        return (
            null_to_empty(name).alias(name)
            if isinstance(dtype, StringType)
            else F.col(name)
        )

    return [flatten_column(FIELD_COLUMNS.get(field, field)) for field in fields]
