"""Shared CLI options and output helpers."""

import json
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchfloor.sources import files
from watchfloor.sources.reports import RUN_MANIFEST, JobResult
from watchfloor.windows import TimeWindow, parse_bound

PREVIEW_ROWS = 25


def add_command(
    subparsers,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    writes: bool = True,
) -> ArgumentParser:
    """Add a subcommand that reads the input tables, using the handler's docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    parser.add_argument(
        "--data-dir", required=True, help="folder with the <table>.parquet inputs"
    )
    if writes:
        parser.add_argument("--out-dir", required=True, help="folder for the output")
    return parser


def add_window_options(parser: ArgumentParser, default_minutes: int) -> None:
    """Add the time window options read by `parse_window_args`."""
    start_group = parser.add_mutually_exclusive_group()
    start_group.add_argument(
        "--start", help="start of the window, ISO 8601; no offset means UTC"
    )
    start_group.add_argument("--hours", type=float, help="width of the window")
    start_group.add_argument(
        "--minutes",
        type=float,
        default=default_minutes,
        help="width (default %(default)s)",
    )
    parser.add_argument("--end", help="end of the window, not included (default: now)")


def parse_window_args(args: Namespace) -> TimeWindow:
    """Build a time window from the CLI arguments."""
    end_ms = parse_bound(args.end) if args.end else time.time_ns() // 1_000_000
    if args.start:
        return TimeWindow(parse_bound(args.start), end_ms)
    return TimeWindow.ending(
        end_ms, args.minutes if args.hours is None else args.hours * 60
    )


def add_apply_options(parser: ArgumentParser, table_label: str) -> None:
    """Add the options for a command that can modify a persisted table."""
    parser.add_argument(
        "--table", help=f"stored {table_label}; copied from the input on first apply"
    )
    parser.add_argument(
        "--apply", action="store_true", help="make changes; else it is a dry run"
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="change nothing, even with --apply"
    )


def show(df: DataFrame, limit: int = PREVIEW_ROWS) -> None:
    """Print the first `limit` rows of a DataFrame."""
    df.show(limit, truncate=48)


def show_job_output(result: JobResult) -> None:
    """Print a preview of a job's result, its manifest totals if any, and its output directory."""
    show(result.rows)
    manifest = files.read_json(
        result.rows.sparkSession, f"{result.folder}/{RUN_MANIFEST}"
    )
    if manifest:
        print(f"Totals: {json.dumps(manifest['totals'])}")
    print(f"Output: {result.folder}")
