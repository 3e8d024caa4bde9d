"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/NAME.sql`` file computes the result of the job ``NAME`` over the
tables registered as views under their own names. The tests compare the
jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("editstream.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("editstream.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
