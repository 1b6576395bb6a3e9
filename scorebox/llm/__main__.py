"""Run a text operator with its production settings over a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from scorebox.llm import queries
from scorebox.session import start_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.near_duplicate_groups,
        queries.packed_sequences,
        queries.deduplicated_lines,
        queries.url_verdicts,
        queries.document_languages,
        queries.document_quality,
        queries.document_shards,
        queries.token_round_trip,
        queries.nearest_vectors,
        queries.personal_data,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="scorebox.llm", description=__doc__)
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--tables", required=True, help="folder of documents.parquet and the like"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](start_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
