"""Run one of the corpus queries over a folder of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import build_session

_QUERIES = (
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.repeated_lines,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.archive_round_trip,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and print its result or write it to Parquet."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = ArgumentParser(prog="tillroll.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents, pages, labels and benchmark",
    )
    parser.add_argument(
        "--output", help="store the result as Parquet in this new folder"
    )
    arguments = parser.parse_args(argv)
    result = queries_by_name[arguments.query](build_session(), arguments.source)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
