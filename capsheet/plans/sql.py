"""DuckDB statements that state what some queries return.

Each query that has one keeps it in ``<query>.sql`` beside its code (in ``plans``
or ``streaming``). A statement
may read another query's result by name; its first line then says so
(``-- uses: score_contracts``), and :func:`standalone_sql` inlines those as
common table expressions so the statement runs over the raw tables alone.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent.parent
_FOLDERS = (_PACKAGE / "plans", _PACKAGE / "streaming")


def sql_names() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def load_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def standalone_sql(name: str) -> str:
    """The statement for ``name`` with every query it reads inlined as a CTE."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(load_sql(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return load_sql(name)
    ctes = ",\n".join(f"{dep} AS (\n{load_sql(dep)}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{load_sql(name)}\n)"
