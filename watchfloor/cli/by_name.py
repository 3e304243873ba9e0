"""Subcommands that list and run jobs by name: queries, query and stream."""

from argparse import Namespace

from pyspark.sql import SparkSession

from watchfloor.catalog import discover_queries, takes
from watchfloor.cli.options import add_command, show
from watchfloor.errors import InvalidRequest
from watchfloor.functions.events import SCOPE_COLUMNS
from watchfloor.plans.report.counts import find_saved_counts
from watchfloor.plans.report.rows import ReportSettings
from watchfloor.sources.scratch import run_folder, write_and_reload
from watchfloor.sources.tables import load_tables
from watchfloor.streaming import telemetry
from watchfloor.streaming.alerts import AlertOutcomes, AlertFloodMonitor
from watchfloor.streaming.indicators import IndicatorMonitor
from watchfloor.streaming.job import StreamJob
from watchfloor.streaming.slices import SliceProgressTracker
from watchfloor.windows import HOUR_MS, TimeWindow, parse_bound

_STREAM_JOBS = {
    "report": telemetry.IncrementalReport,
    "node-counts": telemetry.HourlyNodeCounts,
    "coverage": telemetry.CoverageWindows,
    "containers": telemetry.NonKubernetesContainerRegistry,
    "slices": SliceProgressTracker,
    "outcomes": AlertOutcomes,
    "floods": AlertFloodMonitor,
    "indicators": IndicatorMonitor,
}


def register(subparsers) -> None:
    """Register the query and streaming subcommands."""
    subparsers.add_parser("queries", help=queries.__doc__).set_defaults(run=queries)

    parser = add_command(subparsers, "query", query)
    parser.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    parser.add_argument("--day", help="the UTC day, for a query that covers one")

    parser = subparsers.add_parser(
        "stream", help=stream.__doc__, description=stream.__doc__
    )
    parser.set_defaults(run=stream)
    job_subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_class in _STREAM_JOBS.items():
        job_parser = job_subparsers.add_parser(
            name, help=job_class.__doc__.splitlines()[0]
        )
        job_parser.add_argument(
            "--inbox", required=True, help="folder in which Parquet files arrive"
        )
        job_parser.add_argument(
            "--out-dir", required=True, help="folder for the checkpoint and output"
        )
        job_parser.add_argument(
            "--every", help="keep running, e.g. '1 minute'; else stop when caught up"
        )
    job_subparsers.choices["indicators"].add_argument(
        "--data-dir", required=True, help="has the requests"
    )
    report_parser = job_subparsers.choices["report"]
    report_parser.add_argument(
        "--start", required=True, help="start of the window, ISO 8601"
    )
    report_parser.add_argument(
        "--end", required=True, help="end of the window, not included"
    )
    report_parser.add_argument(
        "--container-scope", choices=list(SCOPE_COLUMNS), default="k8s"
    )


def queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:30} {query_fn.__doc__.splitlines()[0]}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and write the result as Parquet."""
    query_fn = discover_queries()[args.name]
    run_dir = run_folder(spark, args.name, args.out_dir)
    options = {"out_dir": run_dir} if takes(query_fn, "out_dir") else {}
    if args.day:
        if not takes(query_fn, "day"):
            raise InvalidRequest(f"{args.name} covers whole tables, not one day")
        start_ms = parse_bound(args.day)
        options["day"] = TimeWindow(start_ms, start_ms + 24 * HOUR_MS)
    show(
        write_and_reload(query_fn(spark, args.data_dir, **options), f"{run_dir}/result")
    )
    print(f"Output: {run_dir}")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint in --out-dir."""
    _create_stream_job(spark, args).start(args.inbox, args.every).awaitTermination()


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job == "report":
        window = TimeWindow.between(args.start, args.end)
        settings = ReportSettings(window, args.container_scope, split_minutes=60)
        counts_path = find_saved_counts(spark, args.out_dir)
        return telemetry.IncrementalReport(spark, args.out_dir, settings, counts_path)
    if args.job == "indicators":
        requests_df, lines_df = load_tables(
            spark, args.data_dir, "hash_requests", "hash_lines"
        )
        return IndicatorMonitor(spark, args.out_dir, requests_df, lines_df)
    return _STREAM_JOBS[args.job](spark, args.out_dir)
