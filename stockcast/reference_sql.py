"""Load the SQL statements that state what some jobs return.

Each ``<name>.sql`` file lives beside the code of the job it describes and is
written for DuckDB over the raw tables registered as views under their names. A
file may start with ``-- uses: a, b`` lines naming other statements it builds on;
those become common table expressions named after them, so every statement is
self-contained when loaded.
"""

from __future__ import annotations

import functools
from pathlib import Path

_ROOT = Path(__file__).parent


@functools.cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_index())


def _parse(name: str) -> tuple[list[str], str]:
    text = _index()[name].read_text()
    uses: list[str] = []
    body: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses.extend(u.strip() for u in line[len("-- uses:"):].split(",") if u.strip())
        elif body or not line.startswith("--"):
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: list[str], stack: tuple[str, ...] = ()) -> None:
    if name in seen:
        return
    if name in stack:
        raise ValueError(f"circular SQL dependency at {name}")
    for dep in _parse(name)[0]:
        _order(dep, seen, stack + (name,))
    seen.append(name)


def sql(name: str) -> str:
    """The full statement for ``name``, with the statements it uses inlined."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _parse(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_parse(d)[1]}\n)" for d in deps)
    head = body.lstrip()
    if head[:4].upper() == "WITH" and head[4:5].isspace():
        return f"WITH {ctes},\n{head[5:]}"
    return f"WITH {ctes}\n{body}"
