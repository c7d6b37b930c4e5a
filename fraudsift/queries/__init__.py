"""Predefined queries over the tables in a data folder.

Every public function in this package's modules takes ``(spark, data_dir)`` and returns a DataFrame.
Those that also write datasets take an optional ``output_dir``, which defaults to a new folder in
the session's shared scratch space. Where a query can be expressed in SQL, ``sql/<query>.sql``
provides an independent DuckDB reference implementation that the tests compare it against.
"""

from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def load_reference_sql(query_name: str) -> str:
    """Load a query's reference DuckDB statement, which runs against views of the tables."""
    return with_shared_ctes(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs from ``sql/shared`` that the statement references."""
    cte_files = {
        file.name.removesuffix(".sql"): file for file in (_SQL_DIR / "shared").iterdir()
    }
    ctes = [
        f"{name} AS (\n{cte_files[name].read_text(encoding='utf-8')})"
        for name in sorted(cte_files)
        if name in statement
    ]
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"
