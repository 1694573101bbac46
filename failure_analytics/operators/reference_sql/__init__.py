"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is one SELECT over the input tables (``test_logs``,
``error_taxonomy``, ``valid_ranges``, ``bin_edges``) and over other queries,
which it names on a ``-- uses:`` line. :func:`reference_sql` inlines those as
common table expressions, giving one self-contained statement per query. The
statements serve as an independent check of the Spark implementations.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib.resources import files

# Building blocks that are not queries of their own.
SHARED = frozenset({"tagged_logs"})

_USES = re.compile(r"^-- uses:\s*(.*)$", re.MULTILINE)


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8").rstrip()


def _uses(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in SHARED)


def reference_sql(name: str) -> str:
    """The self-contained reference statement of query ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    for dep in _uses(name):
        visit(dep)
    if not order:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"
