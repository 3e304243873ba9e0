"""Blocklist subcommands: hashes, check, add and remove. Each invocation runs a single request."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from watchfloor.cli.options import add_apply_options, add_command, show_job_output
from watchfloor.errors import InvalidRequest
from watchfloor.operators.columns import create_literal_df
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.plans.blocklist.add import run_add
from watchfloor.plans.blocklist.check import run_check
from watchfloor.plans.blocklist.entries import (
    OS_TYPES,
    current_entries,
    open_blocklist_table,
)
from watchfloor.plans.blocklist.inputs import HashBatch, load_hash_lists, read_hash_file
from watchfloor.plans.blocklist.layers import Layers
from watchfloor.plans.blocklist.remove import run_remove
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import JobResult
from watchfloor.sources.tables import SCHEMAS, load_table


def register(subparsers) -> None:
    """Register the blocklist subcommands. Option destinations match the request column names."""
    _add_hash_options(add_command(subparsers, "hashes", hashes))

    parser = _add_request_options(add_command(subparsers, "check", check))
    parser.add_argument("--table", help="stored blocklist to read instead of the input")
    parser.add_argument(
        "--no-include-parents", dest="include_parents", action="store_false"
    )
    parser.add_argument("--include-children", action="store_true")
    parser.add_argument("--no-threat-intel", dest="with_intel", action="store_false")
    parser.add_argument(
        "--with-verdict", action="store_true", help="also look up the reputation"
    )

    parser = _add_request_options(add_command(subparsers, "add", add))
    parser.add_argument(
        "--os-type",
        dest="os_types",
        action="append",
        required=True,
        choices=[*OS_TYPES, "all"],
    )
    parser.add_argument("--description", help="stored with each new entry")
    parser.add_argument(
        "--source", dest="entry_source", help="stored with each new entry"
    )
    add_apply_options(parser, "blocklist")

    parser = _add_request_options(add_command(subparsers, "remove", remove))
    parser.add_argument("--include-children", action="store_true")
    add_apply_options(parser, "blocklist")


def hashes(spark: SparkSession, args: Namespace) -> None:
    """Normalize a list of hashes and report skipped entries."""
    show_job_output(load_hash_lists(*_request(spark, args, "check"), args.out_dir))


def check(spark: SparkSession, args: Namespace) -> None:
    """Report whether each hash is blocked by the blocklist, a threat feed or its reputation."""
    blocklist_df = current_entries(
        _load_blocklist(spark, args, applying=False), applying=False
    )
    layers = Layers.in_folder(blocklist_df, args.data_dir)
    show_job_output(
        run_check(
            _batch(spark, args, "check"), _tree(spark, args), layers, args.out_dir
        )
    )


def add(spark: SparkSession, args: Namespace) -> None:
    """Add hashes that are not already blocked in the scope (dry run by default)."""
    _change(spark, args, "add", run_add)


def remove(spark: SparkSession, args: Namespace) -> None:
    """Remove the scope's own blocklist entries for the given hashes (dry run by default)."""
    _change(spark, args, "remove", run_remove)


def _add_hash_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--hash", dest="inline_hashes", action="append", default=[], metavar="HASH"
    )
    parser.add_argument(
        "--hash-file", help="text file with a hash per line; '#' starts a comment"
    )
    return parser


def _add_request_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--scope-id",
        dest="scope_ids",
        action="append",
        default=[],
        metavar="ID",
        help="the tenant, an account, a site or a group; repeatable",
    )
    parser.add_argument(
        "--tenant", action="store_true", help="the tenant, whatever its id"
    )
    return _add_hash_options(parser)


def _change(
    spark: SparkSession, args: Namespace, command: str, job: Callable[..., JobResult]
) -> None:
    batch = _batch(spark, args, command)
    blocklist = _load_blocklist(spark, args, applying=args.apply and not args.dry_run)
    options = {"apply": args.apply, "dry_run": args.dry_run, "out_dir": args.out_dir}
    show_job_output(job(batch, _tree(spark, args), blocklist, **options))


def _request(
    spark: SparkSession, args: Namespace, command: str
) -> tuple[DataFrame, DataFrame]:
    now = datetime.now(timezone.utc)
    request_id = int(now.timestamp() * 1000)
    record = {name: value for name, value in vars(args).items() if name != "run"}
    record.update(request_id=request_id, requested_at=now.isoformat(), command=command)
    if record.get("tenant"):
        record["scope_ids"] = [_get_tenant_id(spark, args), *args.scope_ids]
    requests_df = create_literal_df(spark, [record], SCHEMAS["hash_requests"])
    if args.hash_file:
        return requests_df, read_hash_file(spark, args.hash_file, request_id)
    return requests_df, create_literal_df(spark, [], SCHEMAS["hash_lines"])


def _get_tenant_id(spark: SparkSession, args: Namespace) -> str:
    tenants = (
        load_table(spark, args.data_dir, "scopes")
        .filter("scope_type = 'TENANT'")
        .take(2)
    )
    if len(tenants) != 1:
        raise InvalidRequest("--tenant needs exactly one TENANT in the scopes table")
    return tenants[0].scope_id


def _batch(spark: SparkSession, args: Namespace, command: str) -> HashBatch:
    batch = HashBatch(*_request(spark, args, command))
    invalid_request = batch.invalid_requests().first()
    if invalid_request:
        raise InvalidRequest(f"cannot {command}: {invalid_request.problem}")
    return batch


def _tree(spark: SparkSession, args: Namespace) -> ScopeTree:
    return ScopeTree(load_table(spark, args.data_dir, "scopes"))


def _load_blocklist(
    spark: SparkSession, args: Namespace, applying: bool
) -> DataFrame | KeyedTable:
    table = KeyedTable(spark, args.table, ["entry_id"]) if args.table else None
    if table and table.exists():
        return table
    input_df = load_table(spark, args.data_dir, "blocklist")
    return (
        open_blocklist_table(input_df, table.path) if table and applying else input_df
    )
