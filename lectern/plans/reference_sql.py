"""DuckDB SQL stating what each job returns, over the stored tables as views.

Each ``<job>.sql`` file beside the jobs computes the same rows as the job of
that name; files starting with ``_`` are shared common table expressions,
inserted where ``{name}`` appears.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}


def reference_sql() -> dict[str, str]:
    """Job name → SQL text, with shared fragments inserted."""
    fragments = _fragments()
    out = {}
    for path in sorted(SQL_DIR.glob("[!_]*.sql")):
        text = path.read_text()
        for name, body in fragments.items():
            text = text.replace("{" + name + "}", body)
        out[path.stem] = text
    return out
