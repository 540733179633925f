"""``python -m rxsieve.llm NAME``: run one corpus query on a data directory."""

import argparse
from collections.abc import Sequence

from rxsieve.llm import queries
from rxsieve.session import build_session
from rxsieve.sources.tables import write_table


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the named query, optionally write its result, and print the first rows."""
    registry = {
        name[4:]: query
        for name, query in vars(queries).items()
        if name.startswith("run_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m rxsieve.llm",
        epilog="\n".join(
            f"{name:20}{query.__doc__}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=registry, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument("--output", help="path at which to store the result")
    args = parser.parse_args(arguments)
    result = registry[args.name](build_session(), args.data)
    (write_table(result, args.output) if args.output else result).show(truncate=60)


if __name__ == "__main__":
    main()
