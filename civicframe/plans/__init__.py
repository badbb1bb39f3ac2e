"""End-to-end analyses.

Each analysis is a function of DataFrames, so it composes and tests without
files, plus a ``*_job(spark, data_dir)`` entry point that reads the landed
tables from ``data_dir`` and returns the result DataFrame (nothing is
collected). Reference SQL for DuckDB, where the result can be stated exactly,
sits in ``plans/sql/<name>.sql``; the test suite compares the two.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL of an analysis, over views named like the tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of analyses that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
