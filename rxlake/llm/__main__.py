"""Run one corpus query over a data folder and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from rxlake.llm import queries
from rxlake.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.url_verdicts,
        queries.near_duplicates,
        queries.secret_findings,
        queries.source_mix,
        queries.bpe_round_trip,
        queries.token_store_round_trip,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the query."""
    parser = ArgumentParser(prog="rxlake.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", metavar="FOLDER", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="a new folder for the result"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
