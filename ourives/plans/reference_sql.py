"""Reference SQL kept beside the plans.

Some plans have a second, independent statement of their result written as
plain SQL for DuckDB over the source tables (registered as views under their
table names). The test suite runs both and compares them; the files are not
used by the Spark plans themselves.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def reference_sql(name: str) -> str:
    """Complete statement for ``name``.

    A file whose first line is ``-- uses: a, b`` is written over other
    statements; they are inlined as common table expressions, recursively.
    """
    text = _raw(name)
    deps: list[str] = []

    def visit(n: str) -> None:
        for d in _uses(_raw(n)):
            if d not in deps:
                visit(d)
                deps.append(d)

    visit(name)
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{_strip(reference_sql_plain(d))}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_strip(text)}\n) AS result"


def reference_sql_plain(name: str) -> str:
    """The statement of one file with its own dependencies left as names."""
    return _raw(name)


def _strip(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--")).strip().rstrip(";")
