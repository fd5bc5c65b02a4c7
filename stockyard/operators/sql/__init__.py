"""DuckDB statements of what several queries return, used to test them.

Each file computes one query over views named like the tables.  ``${as_of}``
and other ``${name}`` placeholders are filled by :func:`load`.  Tests run the
SQL with DuckDB and compare it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str, **params) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return Template(text).safe_substitute({k: str(v) for k, v in params.items()})
