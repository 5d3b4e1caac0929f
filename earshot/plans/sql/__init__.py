"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

The queries favour readability over speed, and the tests validate the Spark jobs against them. Each
file holds one query. A first line such as `-- uses: a, b AS c` declares its dependencies, which are
included as CTEs; with `AS`, b overrides c in all subsequent queries.
"""

from importlib import resources

_USES_PREFIX = "-- uses:"


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        query_name, _, alias = reference.strip().partition(" AS ")
        if (alias or query_name) in ctes:
            return
        sql = (
            resources.files(__name__)
            .joinpath(f"{query_name}.sql")
            .read_text(encoding="utf-8")
        )
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_PREFIX):
            for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency)
        ctes[alias or query_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
