"""Command line: ``python -m tradelake <query> <landing_dir> [--show N] [--output PATH]``.

Runs one registered query over the landing tables in ``landing_dir`` and prints or writes it.
"""

from __future__ import annotations

import argparse

from .plans.catalog import QUERIES
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradelake")
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("landing_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = QUERIES[args.query](spark, args.landing_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
