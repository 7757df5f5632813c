"""Reference SQL implementations of the queries.

Most queries have a `sql/<name>.sql` file next to their code that computes the same result in DuckDB SQL,
written for clarity rather than scale. The tests compare the two. Each statement can read the exports,
as views named after their files, and the cleaned tables defined in `operators/star.sql`.
"""

from importlib.resources import files


def plain_sql(package: str, query_name: str) -> str:
    """Return the complete reference SQL for `query_name` in a package such as `tillroll.reports`."""
    cleaned_tables_sql = (
        files("tillroll.operators").joinpath("star.sql").read_text(encoding="utf-8")
    )
    query_sql = (
        files(package).joinpath("sql", f"{query_name}.sql").read_text(encoding="utf-8")
    )
    return f"{cleaned_tables_sql}SELECT * FROM (\n{query_sql})"
