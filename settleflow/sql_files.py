"""Reference SQL kept beside the code it describes.

Some queries have a plain SQL statement of their result (``<query>.sql``
next to the module that computes it), written for DuckDB over the tables
registered as views under their own names. The test suite runs each one and
compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_path(name: str) -> Path:
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0]


def read_sql(name: str) -> str:
    return sql_path(name).read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
