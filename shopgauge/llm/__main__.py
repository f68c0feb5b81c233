"""Run a corpus query on a directory of tables and write the result as Parquet."""

import argparse

from shopgauge.llm import queries
from shopgauge.session import build_session

_QUERIES = {
    "quality": queries.quality_verdicts,
    "near-copies": queries.simhash_groups,
    "repeats": queries.repeated_passages,
    "leaks": queries.benchmark_leaks,
    "secrets": queries.secret_spans,
    "pieces": queries.piece_ids,
    "token-files": queries.stored_tokens,
    "shards": queries.shuffled_shards,
    "pages": queries.page_texts,
    "chats": queries.chat_perspectives,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shopgauge.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in _QUERIES.items():
        command = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "tables", help="folder that holds each table as NAME.parquet"
        )
        command.add_argument("output", help="new folder for the result")
        command.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(build_session(), arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
