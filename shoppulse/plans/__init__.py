"""Named queries: each function takes (spark, tables_dir) and returns a DataFrame.

The functions read the shop tables with declared schemas and compose the
operators. SQL files in plans/sql state the same results for DuckDB and are
used by the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The DuckDB statement of a query, stored beside the plans as sql/<name>.sql."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def duckdb_sql_names() -> list:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql"))


PLAN_MODULES = ("activity", "orders", "reports", "ingest", "cdc", "actions", "sales", "clusters",)


def find_query(name: str):
    """The plan function of a named query, looked up across the plan modules."""
    import importlib

    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"{__package__}.{m}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)
