"""Run a corpus query over a dataset folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tickloom.llm import queries
from tickloom.session import get_or_create_session

QUERIES = (
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.exact_dedup,
    queries.jaccard_classes,
    queries.benchmark_contamination,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.piece_encodings,
    queries.shuffled_shards,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("dataset", help="a folder of <table>.parquet files")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        get_or_create_session(f"tickloom {args.query.__name__}"), args.dataset
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
