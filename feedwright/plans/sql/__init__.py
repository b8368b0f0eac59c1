"""Reference SQL (DuckDB dialect) stating what each query returns, over the raw tables.

Each ``<name>.sql`` file computes the query ``name`` from tables registered under their own
names.  A file may start with ``-- uses: a, b`` to build on other files; ``statement(name)``
inlines those as common table expressions so every statement is self-contained.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _read(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def _dependencies(name: str, seen: list[str]) -> None:
    uses, _ = _read(name)
    for dep in uses:
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)


@lru_cache(maxsize=None)
def statement(name: str) -> str:
    """The self-contained SQL text of ``name``."""
    deps: list[str] = []
    _dependencies(name, deps)
    _, body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    head = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if head[:4].upper() == "WITH":
        return f"WITH {ctes},\n{head[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
