"""Test helpers for building small tables and reading results without Spark."""

import csv
import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchfloor.sources.tables import SCHEMAS

MIDNIGHT = datetime(2026, 3, 2, tzinfo=timezone.utc)

# Dummy hashes.
SHA1_A = "a" * 40
SHA1_B = "b" * 40
SHA256_C = "c" * 64
MD5_D = "d" * 32

SCOPES = [
    {
        "scope_id": scope_id,
        "parent_id": parent_id,
        "scope_type": scope_type,
        "scope_name": scope_id.title(),
    }
    for scope_id, parent_id, scope_type in (
        ("tenant", None, "TENANT"),
        ("account", "tenant", "ACCOUNT"),
        ("other", "tenant", "ACCOUNT"),
        ("site", "account", "SITE"),
        ("lab", "account", "SITE"),
        ("group", "site", "GROUP"),
        ("orphan", "deleted", "GROUP"),
    )
]

_DEFAULTS = {
    "telemetry": lambda n: {
        "event_id": n,
        "event_ts": MIDNIGHT,
        "received_at": MIDNIGHT,
        "event_type": "Process Creation",
        "agent_uuid": "node",
        "endpoint_type": "kubernetes node",
        "container_image": "web:1",
        "cluster_name": "prod",
    },
    "report_requests": lambda n: {
        "request_id": n,
        "requested_at": at(hours=12),
        "window_hours": 24,
        "container_scope": "k8s",
        "slice_minutes": 60,
        "min_slice_minutes": 1,
        "split_minutes": 0,
    },
    "alerts": lambda n: {
        "alert_id": f"alert-{n:03d}",
        "alert_status": "NEW",
        "detection_product": "Identity",
        "account_id": "account",
    },
    "resolve_requests": lambda n: {
        "request_id": n,
        "scope_type": "ACCOUNT",
        "scope_ids": ["account"],
        "filters": [],
        "match_all": False,
        "do_resolve": True,
        "batch_size": 250,
    },
    "action_responses": lambda n: {
        "response_id": n,
        "run_id": 1,
        "batch_no": n,
        "received_at": MIDNIGHT,
        "result_type": "ActionsTriggered",
    },
    "blocklist": lambda n: {
        "entry_id": f"entry-{n}",
        "entry_type": "black_hash",
        "os_type": "windows",
        "scope_id": "site",
    },
    "indicators": lambda n: {
        "indicator_id": n,
        "scope_id": "site",
        "created_at": MIDNIGHT,
    },
    "hash_requests": lambda n: {
        "request_id": n,
        "requested_at": MIDNIGHT,
        "command": "check",
        "scope_ids": ["site"],
        "inline_hashes": [],
        "os_types": [],
        "include_parents": True,
        "include_children": False,
        "with_intel": True,
        "with_verdict": False,
        "do_apply": True,
    },
    "hash_lines": lambda n: {"request_id": 1, "line_no": n},
    "api_responses": lambda n: {
        "response_id": n,
        "run_id": 1,
        "fetch_id": n,
        "page_no": 1,
        "received_at": MIDNIGHT,
        "http_status": 200,
    },
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the report day."""
    return MIDNIGHT + timedelta(**offset)


def fill_defaults(table_name: str, rows: list[dict]) -> list[dict]:
    """Fill missing fields with the table's defaults, including sequential IDs starting at 1."""
    make_defaults = _DEFAULTS.get(table_name, lambda n: {})
    return [{**make_defaults(n), **row} for n, row in enumerate(rows, start=1)]


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(column_names, row)) for row in rows])
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for the named input table, filling missing fields with defaults."""
    return spark.createDataFrame(
        _to_arrow_table(SCHEMAS[table_name], fill_defaults(table_name, rows))
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write an input table as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[table_name], fill_defaults(table_name, rows)), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    columns = (data.toArrow() if isinstance(data, DataFrame) else data).columns
    return Counter(zip(*(column.to_pylist() for column in columns)))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    rows = to_multiset(df.select(*columns) if columns else df).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_csv_folder(folder: str | Path) -> tuple[list[str], list[tuple]]:
    """Read all CSV files under `folder` and return their shared header and sorted records."""
    headers, records = set(), []
    for path in Path(folder).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records.extend(map(tuple, rows))
    assert len(headers) == 1
    return list(headers.pop()), sorted(records)


def read_json(path: str | Path) -> dict:
    """Read a single JSON document."""
    return json.loads(Path(path).read_text())


def read_json_lines(folder: str | Path) -> list[dict]:
    """Read the records from all JSON Lines files in `folder`."""
    files = Path(folder).glob("*.json")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each part file under `folder`, in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if an action has run on `df`."""
    # `explain` only prints, and stdout can't be captured safely while other threads write to it.
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "simple"
    )
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame write on any thread, including staging tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
