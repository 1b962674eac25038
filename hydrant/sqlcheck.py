"""SQL statements of what the ledger queries return, for checking them in DuckDB.

Each ``<name>.sql`` file beside a query's code states the query's result over
the stored tables (registered as views under their table names).  A
``{{other}}`` placeholder stands for another statement's result and is
replaced by it as a subquery.
"""

from __future__ import annotations

import pathlib
import re

_ROOT = pathlib.Path(__file__).resolve().parent
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def sql_files() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def check_sql(name: str, _files: dict[str, pathlib.Path] | None = None) -> str:
    """The statement for ``name`` with every placeholder expanded."""
    files = _files if _files is not None else sql_files()
    text = files[name].read_text()
    return _PLACEHOLDER.sub(lambda m: "(\n" + check_sql(m.group(1), files) + "\n)", text).strip()
