"""Alert subcommands: resolve and fields."""

from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from watchfloor.cli.options import add_apply_options, add_command, show_job_output
from watchfloor.errors import InvalidRequest
from watchfloor.plans.alerts import clauses
from watchfloor.plans.alerts.batches import BatchRun
from watchfloor.plans.alerts.fields import DEFAULT_FIELDS, field_types, parse_field_list
from watchfloor.plans.alerts.request import RESOLVED, SCOPE_ID_COLUMNS, ResolveRequest
from watchfloor.plans.alerts.resolve import bulk_resolve, merge_resolve
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.tables import load_table


def register(subparsers) -> None:
    """Register the alert subcommands."""
    parser = add_command(subparsers, "resolve", resolve)
    scope_group = parser.add_argument_group("scope")
    scope_group.add_argument(
        "--scope-type", required=True, choices=list(SCOPE_ID_COLUMNS)
    )
    scope_group.add_argument(
        "--scope-id", action="append", default=[], help="repeatable"
    )
    scope_group.add_argument(
        "--every-scope", action="store_true", help="all scopes of that type"
    )

    filter_group = parser.add_argument_group("filters, all of which must hold")
    filter_group.add_argument("--product", help="the detection product")
    filter_group.add_argument("--status", help="the current status")
    filter_group.add_argument(
        "--filter", action="append", default=[], help="field=value; repeatable"
    )
    filter_group.add_argument(
        "--filter-file", type=Path, help="JSON clauses, instead of the above"
    )
    filter_group.add_argument(
        "--match-all", action="store_true", help="confirm that there is no filter"
    )

    action_group = parser.add_argument_group("actions")
    action_group.add_argument(
        "--resolve", action="store_true", help=f"set the status {RESOLVED}"
    )
    action_group.add_argument("--set-status", help="set this status")
    action_group.add_argument("--verdict", help="set this analyst verdict")
    action_group.add_argument("--note", help="add this note")

    add_apply_options(parser, "alerts table")
    parser.add_argument(
        "--fields", type=parse_field_list, default=DEFAULT_FIELDS, help="a,b,c"
    )
    parser.add_argument("--batch-size", type=int, default=250)
    parser.add_argument(
        "--resumable", action="store_true", help="checkpoint finished batches"
    )
    parser.add_argument(
        "--batches-per-step",
        type=int,
        help="batches between two checkpoints (default: a tenth)",
    )

    add_command(subparsers, "fields", fields, writes=False)


def resolve(spark: SparkSession, args: Namespace) -> None:
    """Bulk-resolve alerts that match the scope and filters (dry run by default)."""
    request = _request(args)
    scopes_df = load_table(spark, args.data_dir, "scopes") if args.every_scope else None
    table = KeyedTable(spark, args.table, ["alert_id"]) if args.table else None
    table_exists = table is not None and table.exists()
    alerts_df = (
        table.read() if table_exists else load_table(spark, args.data_dir, "alerts")
    )
    if args.dry_run or not args.apply:
        show_job_output(
            bulk_resolve(alerts_df, request, scopes=scopes_df, out_dir=args.out_dir)
        )
        return

    responses_df = load_table(spark, args.data_dir, "action_responses")
    if args.resumable:
        batch_run = BatchRun(request.match(alerts_df, scopes_df), request, args.out_dir)
        batch_run.advance(responses_df, batches_per_step=args.batches_per_step)
        result = batch_run.finish()
    else:
        result = bulk_resolve(
            alerts_df,
            request,
            scopes=scopes_df,
            responses=responses_df,
            apply=True,
            out_dir=args.out_dir,
        )
    if table:
        if not table_exists:
            table.replace(alerts_df)
        merge_resolve(table, request, responses_df, scopes_df)
    show_job_output(result)


def fields(spark: SparkSession, args: Namespace) -> None:
    """List the alert fields available for reports."""
    for name, data_type in field_types(
        load_table(spark, args.data_dir, "alerts")
    ).items():
        print(f"{name:20} {data_type}")


def _request(args: Namespace) -> ResolveRequest:
    shorthands = {"detectionProduct": args.product, "status": args.status}
    filter_clauses = [
        clauses.equality_clause(field, value)
        for field, value in shorthands.items()
        if value
    ]
    filter_clauses += map(clauses.parse_shorthand, args.filter)
    if args.filter_file:
        if filter_clauses:
            raise InvalidRequest(
                "a filter file replaces --product, --status and --filter"
            )
        filter_clauses = clauses.parse_clause_file(
            args.filter_file.read_text(encoding="utf-8")
        )
    if args.resolve and args.set_status not in (None, RESOLVED):
        raise InvalidRequest(f"--resolve contradicts --set-status {args.set_status}")
    return ResolveRequest(
        scope_type=args.scope_type,
        scope_ids=args.scope_id,
        every_scope=args.every_scope,
        clauses=filter_clauses,
        match_all=args.match_all,
        status=RESOLVED if args.resolve else args.set_status,
        verdict=args.verdict,
        note=args.note,
        fields=args.fields,
        batch_size=args.batch_size,
    )
