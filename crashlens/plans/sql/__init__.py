"""SQL stating what each query returns, as plain SQL over the raw tables.

Each ``<name>.sql`` states what query ``name`` returns, written independently
of the DataFrame code so that the two can be checked against each other on
small data. A query over the clean table refers to it as ``clean_accidents``;
:func:`expected_sql` prepends the clean table's own SQL as a common table
expression. The dialect is DuckDB's, with the raw tables registered as views
under their table names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


@cache
def _raw(name: str) -> str:
    return _strip_comments((SQL_DIR / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    if not re.match(r"(?is)^\s*(select|with)\b", body):
        body = f"SELECT * FROM ({body})"
    head = ",\n".join(f"{n} AS (\n{sql}\n)" for n, sql in ctes)
    if re.match(r"(?is)^\s*with\b", body):
        return f"WITH {head},\n" + re.sub(r"(?is)^\s*with\b", "", body, count=1)
    return f"WITH {head}\n{body}"


# Tables that other queries build on, in dependency order.
_DERIVED = ["clean_accidents", "complete_rows", "model_features", "secondary_accidents", "ingest_accident_csv"]


def _dependencies(body: str, own: str) -> list[str]:
    found = []
    for dep in reversed(_DERIVED):
        if dep != own and re.search(rf"\b{dep}\b", body) and dep not in found:
            found.append(dep)
            found.extend(d for d in _dependencies(_raw(dep), dep) if d not in found)
    return [d for d in _DERIVED if d in found]


def expected_sql(name: str) -> str:
    """The full SQL text of query ``name``, with the tables it builds on inlined."""
    body = _raw(name)
    deps = _dependencies(body, name)
    if not deps:
        return body
    return _with_ctes([(d, _wrap(_raw(d))) for d in deps], body)


def _wrap(body: str) -> str:
    if re.match(r"(?is)^\s*with\b", body):
        return f"SELECT * FROM ({body})"
    return body
