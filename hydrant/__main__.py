"""Run a ledger query over a folder of stored tables.

    python -m hydrant list
    python -m hydrant <query> <folder> [--set NAME=VALUE ...] [--out PATH] [--format parquet|csv] [--show N]

``--set`` gives a parameter of the query, such as ``threshold=25`` or
``day=2025-03-15``; for parameters with several values, separate them by commas.

Without ``--out`` the first rows are shown; with it the whole result is written
by the executors (nothing is collected to the driver).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hydrant.plans import runs
from hydrant.session import local_session


def _queries() -> dict:
    return {name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
            if fn.__module__ == runs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]}


def _parameters(query, given: list[str]) -> dict:
    """Parameters given as ``name=value``, in the types of the query's defaults."""
    known = {n: p.default for n, p in list(inspect.signature(query).parameters.items())[2:]}
    values = {}
    for item in given:
        name, _, value = item.partition("=")
        if name not in known:
            raise ValueError(f"no parameter {name!r}; there are: {', '.join(known) or 'none'}")
        default = known[name]
        values[name] = (tuple(value.split(",")) if isinstance(default, tuple)
                        else value if default is None else type(default)(value))
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hydrant", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet for each ledger table")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the query")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)
    queries = _queries()
    if args.query == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.query not in queries or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder; try 'list'")
    try:
        parameters = _parameters(queries[args.query], args.set)
    except ValueError as error:
        parser.error(str(error))
    df = queries[args.query](local_session(cores=args.cores), args.folder, **parameters)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
