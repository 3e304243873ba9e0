"""Run one of the ready-made corpus queries and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from watchfloor.llm import queries
from watchfloor.session import build_session
from watchfloor.sources.scratch import run_folder, scratch_scope, write_and_reload

_QUERIES = (
    queries.toxicity_scores,
    queries.repeated_substrings,
    queries.warc_round_trip,
    queries.nearest_neighbours,
    queries.slot_shards,
    queries.near_duplicate_groups,
    queries.personal_data_spans,
    queries.packed_sequences,
    queries.source_mixture,
    queries.line_quality,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query selected on the command line and print its output path."""
    parser = ArgumentParser("python -m watchfloor.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument("--out-dir", required=True, help="folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = spark or build_session()
    output_path = run_folder(spark, args.query.__name__, args.out_dir)
    with scratch_scope(spark):
        write_and_reload(args.query(spark, args.data_dir), output_path)
    print(f"Output: {output_path}")


if __name__ == "__main__":
    main()
