"""Apply one operator to the corpus of a data folder, and write its result to a new folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flowfence.llm import queries

QUERIES = (
    queries.predict_languages,
    queries.judge_document_quality,
    queries.score_against_approved,
    queries.remove_boilerplate_lines,
    queries.remove_repeated_passages,
    queries.group_similar_documents,
    queries.find_benchmark_leaks,
    queries.encode_documents,
    queries.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser("flowfence.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=inspect.getdoc(query)
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("target")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"flowfence {args.query.__name__}"
    ).getOrCreate()
    args.query(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
