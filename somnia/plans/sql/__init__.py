"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it specifies and reads the study tables as
views of the same names.  A first line ``-- uses: a, b`` makes the results of
the statements ``a`` and ``b`` available under those names, so a statement
can build on the parsed sources or the timeline without repeating them.  The
tests run each statement and compare it with the Spark job on the same folder.
"""

from __future__ import annotations

from importlib import resources

USES = "-- uses:"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(USES):
        return []
    return [u.strip() for u in first[len(USES):].split(",") if u.strip()]


def _collect(name: str, order: list[str]) -> None:
    for dep in _uses(_text(name)):
        _collect(dep, order)
        if dep not in order:
            order.append(dep)


def reference_sql(name: str) -> str:
    """The statement for ``name`` with the statements it uses bound as common table expressions."""
    deps: list[str] = []
    _collect(name, deps)
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    """Statements that specify a job; names starting with ``_`` are shared fragments only."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
