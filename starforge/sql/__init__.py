"""Reference SQL: plain statements of what some jobs return, used to test them.

Each file is named for the job whose result it states and reads the raw
feed tables by their names.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
