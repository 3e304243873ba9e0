"""Profile the completeness of container and task fields by endpoint type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.events import CONTAINER_COLUMNS, TASK_COLUMNS
from watchfloor.functions.text import fill_null_strings
from watchfloor.operators.columns import stack_records


def field_population(telemetry: DataFrame) -> DataFrame:
    """Count null, empty and populated values per endpoint type and field.

    `containers_all_blank` flags endpoint types that never populate any container column.
    """
    field_names = [*CONTAINER_COLUMNS, *TASK_COLUMNS]
    populated_counts = {name: F.count_if(F.col(name) != "") for name in field_names}
    field_stats = [
        {
            "field_name": name,
            "null_rows": F.count("*") - F.count(name),
            "blank_rows": F.count(name) - populated_counts[name],
            "present_rows": populated_counts[name],
        }
        for name in field_names
    ]
    all_blank = F.greatest(*(populated_counts[name] for name in CONTAINER_COLUMNS)) == 0
    return telemetry.groupBy(*fill_null_strings("endpoint_type")).agg(
        stack_records(field_stats), all_blank.alias("containers_all_blank")
    )
