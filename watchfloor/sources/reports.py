"""I/O for CSV reports, each a folder of part files written in parallel, and their JSON manifests."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from watchfloor.sources import files

RUN_MANIFEST = "manifest.json"

# RFC 4180 quoting. Spark's defaults would trim whitespace, escape quotes with a backslash and
# write '' as "". Null and '' are both written as an empty field.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class JobResult(NamedTuple):
    """A job's result DataFrame and output folder."""

    rows: DataFrame
    folder: str


def with_header(rows: DataFrame, header: Mapping[str, str]) -> DataFrame:
    """Rename the columns mapped in `header`. Names may contain dots."""
    return rows.toDF(*(header.get(name, name) for name in rows.columns))


def write_csv(
    rows: DataFrame,
    path: str,
    header: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> None:
    """Write CSV files to a new folder, optionally partitioned by `partition_by`."""
    writer = with_header(rows, header or {}).write.options(
        **CSV_DIALECT, **files.COMMIT_MARKER
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def write_csv_with_counts(
    rows: DataFrame,
    path: str,
    header: Mapping[str, str] | None = None,
    label_column: str | None = None,
    labels: Sequence[str] = (),
) -> tuple[int, dict[str, int]]:
    """Write with `write_csv` and return the total row count and the non-zero counts per label."""
    observation = Observation()
    count_exprs = (
        F.count_if(F.col(label_column) == label).alias(label) for label in labels
    )
    write_csv(
        rows.observe(observation, F.count("*").alias("_rows"), *count_exprs),
        path,
        header,
    )
    metrics = dict(observation.get)
    return metrics.pop("_rows"), {
        label: count for label, count in sorted(metrics.items()) if count
    }


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    column_types: Mapping[str, str],
    header: Mapping[str, str] | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read `write_csv` output using the given column types. Empty fields are read as null.

    The read fails on a header mismatch or a malformed record.
    """
    quoted_names = {
        name: f"`{(header or {}).get(name, name)}`" for name in column_types
    }
    schema = ", ".join(
        f"{quoted_names[name]} {dtype}" for name, dtype in column_types.items()
    )
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, recursiveFileLookup=recursive
    )
    rows = reader.csv(list(paths), multiLine=True, enforceSchema=False, mode="FAILFAST")
    return rows.selectExpr(
        *(f"{quoted_names[name]} AS {name}" for name in column_types)
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write JSON Lines files to a new folder, including null fields."""
    rows.write.options(ignoreNullFields="false", timeZone="UTC").json(path)


def write_manifest(spark: SparkSession, folder: str, contents: dict) -> None:
    """Write the audit manifest for the run in `folder`. Call after writing its other outputs."""
    finished_at = datetime.now(timezone.utc).isoformat()
    run_metadata = {"runId": folder.rsplit("/", 1)[-1], "finishedUtc": finished_at}
    files.write_json(spark, f"{folder}/{RUN_MANIFEST}", {**run_metadata, **contents})
