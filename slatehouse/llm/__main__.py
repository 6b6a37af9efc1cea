"""Run a text-processing query on a directory of Parquet tables and write the result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from slatehouse.llm import queries
from slatehouse.session import build_session

QUERIES = (
    queries.document_languages,
    queries.texts_without_boilerplate,
    queries.near_duplicates,
    queries.edit_duplicates,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.unigram_token_counts,
    queries.packed_sequences,
    queries.formatted_conversations,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m slatehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        sub = subparsers.add_parser(query.__name__, help=query.__doc__)
        sub.add_argument("data_dir", help="a folder with one <table>.parquet per table")
        sub.add_argument("output", help="the new Parquet folder to write")
        sub.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
