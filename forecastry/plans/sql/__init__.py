"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is a query over views named like the input tables.  A file may
start with ``-- with: name, ...``: those files are then defined first as
common table expressions, and the body continues the ``WITH`` list (``, x AS
(...) SELECT ...``) or starts its ``SELECT``.  Tests run the SQL next to the
Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _deps(text: str) -> tuple[list[str], str]:
    lines = text.splitlines()
    if lines and lines[0].startswith("-- with:"):
        names = [n.strip() for n in lines[0][len("-- with:"):].split(",") if n.strip()]
        return names, "\n".join(lines[1:])
    return [], text


def load(name: str) -> str:
    """Self-contained SQL text of ``name`` with its dependencies inlined."""
    deps, body = _deps(_raw(name))
    if not deps:
        return body
    order: list[str] = []

    def visit(n):
        d, _ = _deps(_raw(n))
        for x in d:
            visit(x)
        if n not in order:
            order.append(n)

    for d in deps:
        visit(d)
    ctes = []
    for n in order:
        d, b = _deps(_raw(n))
        if d:
            b = load(n)
        ctes.append(f"{n} AS (\n{b}\n)")
    head = "WITH " + ",\n".join(ctes)
    body = body.lstrip()
    return head + ("\n" if body.startswith(",") else "\n") + body


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
