"""Telemetry subcommands: report, refresh, slices, land, coverage, evidence and ladder."""

import json
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from watchfloor.cli.options import (
    add_command,
    add_window_options,
    show,
    parse_window_args,
)
from watchfloor.functions.events import SCOPE_COLUMNS
from watchfloor.plans.coverage.evidence import (
    write_evidence,
    summarize_filter_coverage,
    preview_evidence,
)
from watchfloor.plans.coverage.ladder import run_diagnostics
from watchfloor.plans.coverage.probes import PROBES, preview_probes, summarize_probes
from watchfloor.plans.report.checkpoint import read_manifest
from watchfloor.plans.report.counts import count_node_processes, save_counts
from watchfloor.plans.report.delivery import write_report
from watchfloor.plans.report.landing import ingest_batch
from watchfloor.plans.report.refresh import refresh_report
from watchfloor.plans.report.rows import ReportSettings
from watchfloor.plans.report.slicing import bisect_slices
from watchfloor.sources.reports import write_csv
from watchfloor.sources.scratch import run_folder
from watchfloor.sources.tables import load_table


def register(subparsers) -> None:
    """Register the telemetry subcommands."""
    parser = add_command(subparsers, "report", report)
    _add_report_options(parser)
    parser.add_argument(
        "--split-minutes", type=int, default=0, help="one output per interval"
    )
    parser.add_argument(
        "--oldest-first", action="store_true", help="sort the rows by time"
    )
    parser.add_argument(
        "--fresh", action="store_true", help="start over instead of resuming"
    )
    parser.add_argument(
        "--slices-per-write",
        type=int,
        default=48,
        help="slices between two checkpoints",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--counts-only", action="store_true", help="only count and save node counts"
    )
    mode_group.add_argument(
        "--detail-only", action="store_true", help="use the saved node counts"
    )
    mode_group.add_argument(
        "--dry-run", action="store_true", help="only print the planned slices"
    )

    add_command(subparsers, "refresh", refresh)

    parser = add_command(subparsers, "slices", slices)
    _add_report_options(parser)
    parser.add_argument(
        "--max-rows", type=int, help="row limit (default: a 200th of all rows)"
    )
    parser.add_argument(
        "--min-slice-minutes", type=int, default=1, help="don't halve below this"
    )

    parser = add_command(subparsers, "land", land)
    parser.add_argument("--load-name", required=True, help="stored with each new event")

    parser = add_command(subparsers, "coverage", coverage, writes=False)
    add_window_options(parser, default_minutes=10)
    parser.add_argument(
        "--max-rows", type=int, default=15, help="groups to print for each probe"
    )

    add_window_options(
        add_command(subparsers, "evidence", evidence), default_minutes=10
    )
    add_window_options(add_command(subparsers, "ladder", ladder), default_minutes=5)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write each container event with its node's process count, resuming any interrupted run."""
    settings = ReportSettings(
        parse_window_args(args),
        args.container_scope,
        args.slice_minutes,
        args.split_minutes,
        args.oldest_first,
    )
    if args.dry_run:
        for time_slice in settings.slices():
            bounds = time_slice.describe()
            print(
                bounds["startUtc"],
                bounds["endUtc"],
                settings.interval_stamp(time_slice.start_ms),
            )
    elif args.counts_only:
        counts_df = count_node_processes(_load_telemetry(spark, args), settings.window)
        print(f"Counts: {save_counts(counts_df, args.out_dir)}")
    else:
        write_report(
            _load_telemetry(spark, args),
            settings,
            args.out_dir,
            fresh=args.fresh,
            rolling=args.end is None,
            reuse_counts=args.detail_only,
            slices_per_write=args.slices_per_write,
        )
        print(json.dumps(read_manifest(spark, args.out_dir), indent=2))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the intervals of an existing report that are affected by late-arriving events."""
    changes_df = refresh_report(_load_telemetry(spark, args), args.out_dir)
    show(changes_df.filter("rewritten").orderBy("interval_stamp"))


def slices(spark: SparkSession, args: Namespace) -> None:
    """Plan time slices, bisecting those that exceed the row limit."""
    settings = ReportSettings(
        parse_window_args(args), args.container_scope, args.slice_minutes
    )
    slices_df = bisect_slices(
        _load_telemetry(spark, args), settings, args.max_rows, args.min_slice_minutes
    )
    run_dir = run_folder(spark, "slices", args.out_dir)
    write_csv(slices_df.orderBy("slice_start_ms"), run_dir)
    print(f"Output: {run_dir}")


def land(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery's new events to the hourly table <out-dir>/telemetry.parquet."""
    ingest_batch(
        _load_telemetry(spark, args),
        f"{args.out_dir}/telemetry.parquet",
        args.load_name,
    )


def coverage(spark: SparkSession, args: Namespace) -> None:
    """Show how much container telemetry each runtime's fields cover."""
    telemetry_df = _load_telemetry(spark, args)
    window = parse_window_args(args)
    for probe_no, probe in PROBES.items():
        print(f"Probe {probe_no}: {probe.label}")
    top_groups_df = preview_probes(telemetry_df, window, args.max_rows).orderBy(
        "probe_no", "rank_no"
    )
    show(top_groups_df, args.max_rows * len(PROBES))
    show(summarize_probes(telemetry_df, window))


def evidence(spark: SparkSession, args: Namespace) -> None:
    """Write a report of container activity on endpoints that are not Kubernetes nodes."""
    telemetry_df = _load_telemetry(spark, args)
    window = parse_window_args(args)
    result = write_evidence(telemetry_df, window, args.out_dir)
    show(summarize_filter_coverage(telemetry_df, [window]))
    show(preview_evidence(result.rows))
    print(f"Output: {result.folder}")


def ladder(spark: SparkSession, args: Namespace) -> None:
    """Diagnose which filter or lookup causes the container report to fail or return no rows."""
    show(
        run_diagnostics(
            _load_telemetry(spark, args), parse_window_args(args), args.out_dir
        )
    )


def _add_report_options(parser: ArgumentParser) -> None:
    add_window_options(parser, default_minutes=24 * 60)
    parser.add_argument("--container-scope", choices=list(SCOPE_COLUMNS), default="k8s")
    parser.add_argument(
        "--slice-minutes", type=int, default=60, help="width of a slice"
    )


def _load_telemetry(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_table(spark, args.data_dir, "telemetry")
