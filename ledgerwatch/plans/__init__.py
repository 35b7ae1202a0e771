"""Audit jobs: each module builds DataFrame plans for one area of the books."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect) stating what query ``name`` returns over the
    input tables registered as views; kept beside the plans as a check."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
