"""Reference SQL of the reports, for checking the Spark jobs with another engine.

Each ``<name>.sql`` file states in plain SQL (DuckDB dialect) what one report
returns, over views named like the raw tables. A file may read other reports
by name (``daily_fact``, ``centre_costs``, ...); ``reference_sql`` inlines
those as common table expressions, so the returned text is self-contained.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent


@cache
def _body(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _deps(name: str, known: set[str]) -> list[str]:
    text = re.sub(r"--[^\n]*", "", _body(name))
    return [k for k in sorted(known) if k != name and re.search(rf"\b{k}\b", text)]


def reference_sql(name: str) -> str:
    """Self-contained SQL for report ``name`` with its report inputs inlined."""
    return compose(_body(name), exclude=name)


def compose(text: str, exclude: str | None = None) -> str:
    """Inline the reports that ``text`` reads by name as common table expressions."""
    known = set(available())
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for d in _deps(n, known):
            visit(d)
        order.append(n)

    plain = re.sub(r"--[^\n]*", "", text)
    for d in sorted(known):
        if d != exclude and re.search(rf"\b{d}\b", plain):
            visit(d)
    if not order:
        return text.strip().rstrip(";")
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in order)
    body = re.sub(r"^(\s*--[^\n]*\n)*", "", text.strip().rstrip(";"))
    if re.match(r"(?i)WITH\b", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
