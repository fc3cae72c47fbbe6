"""Reference SQL for DuckDB that states what the batch jobs return.

Each file in ``sql/`` defines one relation as a ``SELECT`` over the stored
tables (registered as views under their names) or over other relations,
listed on a ``-- uses:`` line. :func:`compose` inlines a relation and its
dependencies as one ``WITH`` query. The SQL is an independent statement of
each result, used by the tests to check the Spark plans.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from creatorscope import config

SQL_DIR = Path(__file__).parent / "sql"

# The normalisation whitespace as a DuckDB string expression.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in config.WHITESPACE)

_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


def available() -> list[str]:
    """Names of all relations with a reference SQL file."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@cache
def relation_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return text.replace("{WHITESPACE}", WHITESPACE_SQL)


def uses(name: str) -> list[str]:
    m = _USES.search(relation_sql(name))
    return [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []


def _dependency_order(name: str) -> list[str]:
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for d in uses(n):
            visit(d)
        order.append(n)

    visit(name)
    return order


def compose(name: str) -> str:
    """One DuckDB query computing relation ``name`` from the stored tables."""
    order = _dependency_order(name)
    body = relation_sql(name).strip()
    if len(order) == 1:
        return body
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS {name}_result"
    ctes = ",\n".join(f"{n} AS (\n{relation_sql(n).strip()}\n)" for n in order[:-1])
    return f"WITH {ctes}\n{body}"
