"""Run one of the corpus reports over a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from motevault.llm import queries
from motevault.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="motevault.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", help="write the result here as Parquet instead of showing it"
    )
    args = parser.parse_args(argv)

    result = REPORTS[args.report](
        build_session(f"motevault {args.report}"), args.tables
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
