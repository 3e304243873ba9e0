"""Command-line interface. Each command validates its arguments, runs a job and prints a summary."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from watchfloor.cli import alerts, blocklist, by_name, telemetry
from watchfloor.errors import WatchfloorError
from watchfloor.session import build_session
from watchfloor.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="watchfloor",
        description="Container reports, alert triage and hash blocklists.",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (telemetry, alerts, blocklist, by_name):
        module.register(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("watchfloor").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (WatchfloorError, AnalysisException, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
