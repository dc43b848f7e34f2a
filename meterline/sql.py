"""Expected-result SQL (DuckDB dialect) that states what a query returns, for testing the Spark jobs.

Each query's SQL is a ``.sql`` file beside the job that computes it. A line
``-- include: NAME`` is replaced by the common table expressions in ``NAME.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIRS = [Path(__file__).parent / "jobs"]
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def _find(name: str) -> Path:
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(f"no expected-result SQL named {name!r}")


def expected_sql(name: str) -> str:
    """The SQL text for ``name`` with its includes expanded."""
    text = _find(name).read_text()
    return _INCLUDE.sub(lambda m: expected_sql(m.group(1)), text)


def has_expected_sql(name: str) -> bool:
    """True when a query has expected-result SQL."""
    try:
        _find(name)
        return True
    except KeyError:
        return False
