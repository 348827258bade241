"""DuckDB SQL stating the expected result of each table job.

Each ``<name>.sql`` is one query over the tables ``citations``,
``citation_deletes`` and ``descriptor_tree``. It may use the shared
definitions of ``shared.sql`` (placements, closure, heading rows, annotations,
names), which ``load`` puts in front of it as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "shared")


def load(name: str) -> str:
    shared = (_HERE / "shared.sql").read_text().strip()
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {shared}\nSELECT * FROM (\n{body}\n) AS result"
