"""Reference SQL of the jobs, for checking them against DuckDB.

Each ``<name>.sql`` file beside a job computes that job's result over the raw
tables registered as views under their own names. A file may start with
``-- uses: a, b`` to read other reference queries as relations; they are
inlined as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_SEARCH = [_HERE, _HERE.parent / "streaming", _HERE.parent / "ml"]


def _path(name: str) -> Path:
    for d in _SEARCH:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(name)


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        s = line.strip()
        if s.startswith("-- uses:"):
            return [u.strip() for u in s[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    names = []
    for d in _SEARCH:
        names += sorted(p.stem for p in d.glob("*.sql"))
    return names


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (n,))}")
        for dep in _uses(_path(n).read_text()):
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    body = _path(name).read_text().strip().rstrip(";")
    deps = order[:-1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_path(d).read_text().strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
