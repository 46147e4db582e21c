"""Reference SQL kept beside the jobs: plain DuckDB statements over the
stored tables, registered as views under their table names, that state what
a job returns without the job's optimisations.  Tests compare the two."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
