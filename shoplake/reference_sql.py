"""Reference SQL for the queries, used to check the Spark plans against an independent engine.

Each query with a plain-SQL statement of its result has a `<query name>.sql`
file beside the operator code that computes it. A file may read the raw
tables and, through a first line `-- uses: a, b`, the results of other
queries by name; `reference_sql` returns one self-contained statement with
those results inlined as common table expressions, dependencies first.
"""

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Query name -> its reference SQL file, for every .sql file in the package."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- uses:"):
        return []
    return [name.strip() for name in first[len("-- uses:"):].split(",") if name.strip()]


def reference_sql(name: str) -> str:
    """One self-contained SQL statement for query `name`, with the results it reads inlined."""
    files = sql_files()
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"reference SQL for {n} reads itself through {' -> '.join(path)}")
        for dep in _uses(files[n].read_text()):
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    body = files[name].read_text().strip().rstrip(";")
    deps = [n for n in order if n != name]
    if not deps:
        return body
    ctes = ",\n".join(f"{n} AS (\n{files[n].read_text().strip().rstrip(';')}\n)" for n in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def all_reference_sql() -> dict[str, str]:
    """Self-contained reference SQL for every query that has a file."""
    return {name: reference_sql(name) for name in sql_files()}
