"""Reference SQL (DuckDB dialect) stating what a query returns, for tests.

Each ``<name>.sql`` file lies beside the code of the query it describes. A file may
start with ``-- uses: <other>`` lines; :func:`reference_sql` then prepends those
relations as common table expressions, so a result is one query over the base tables
``earnings_core``, ``earnings_uploads`` and ``threshold_parameters``. What builds on the
classification also reads its result, ``final_results`` or ``final_results_all_periods``,
which the tests provide as a view; the rules themselves are tested by worked examples.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "plans")


def _text(name: str) -> str:
    for folder in _FOLDERS:
        f = resources.files("umbral").joinpath(folder, f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def _uses(text: str) -> list[str]:
    return [
        line.split(":", 1)[1].strip()
        for line in text.splitlines()
        if line.startswith("-- uses:")
    ]


# Relations that are given, not stated in SQL.
RESULTS = ("final_results", "final_results_all_periods")


def needs_results(name: str) -> bool:
    return any(dep in RESULTS or needs_results(dep) for dep in _uses(_text(name)))


def available() -> list[str]:
    names = []
    for folder in _FOLDERS:
        for f in resources.files("umbral").joinpath(folder).iterdir():
            if f.name.endswith(".sql"):
                names.append(f.name[:-4])
    return sorted(names)


def reference_sql(name: str) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_text(n)):
            if dep not in order and dep not in RESULTS:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _text(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
