"""Runnable jobs: each reads a folder of tables and returns a DataFrame.

A job takes ``(spark, tables_dir, ...)``; every other argument (window width,
thresholds, run times) has a default.  Reference SQL that states what a job
returns, for DuckDB over the same tables, lives in ``plans/sql`` under the
job's name and is what the tests compare against.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The reference SQL of one job, or an empty string if it has none.

    ``{{other}}`` inside a file stands for the result of job ``other`` and
    is replaced by its SQL as a subquery."""
    path = resources.files("cartwright.plans").joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return ""
    text = path.read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: f"({reference_sql(m.group(1)).strip().rstrip(';')}\n)", text)


def reference_sql_names() -> list[str]:
    folder = resources.files("cartwright.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
