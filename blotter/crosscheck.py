"""DuckDB reference queries for independently validating job results on small datasets.

Each job's query is stored in `<job name>.sql` next to its module. It expects the stored tables to
be registered as views of the same name, and may use the CTEs in `shared_relations.sql`. The
queries are deliberately naive, using all-pairs comparisons and cross joins that the jobs avoid.
"""

from collections.abc import Callable
from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to make it self-contained."""
    shared_ctes = (files("blotter") / "shared_relations.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def get_duckdb_sql(job: Callable) -> str | None:
    """Return the reference query for a job with default options, or None if it has none."""
    sql_file = files(job.__module__) / f"{job.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
