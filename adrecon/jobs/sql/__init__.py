"""Reference SQL (DuckDB dialect) stating what some jobs return, used to check them.

Each file is named after the table it computes and reads the raw input
tables by name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of the reference SQL ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
