"""CLI for the corpus operators: ``python -m rosterlens.llm QUERY --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from rosterlens.cli import discover_queries
from rosterlens.llm import queries
from rosterlens.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query over a data folder, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="rosterlens.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query_fn in discover_queries(queries).items():
        command = subparsers.add_parser(name, help=query_fn.__doc__.replace("%", "%%"))
        command.add_argument(
            "--data",
            required=True,
            help="the folder that holds the tables as <name>.parquet",
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.set_defaults(query=query_fn)
    args = parser.parse_args(argv)
    args.query(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
