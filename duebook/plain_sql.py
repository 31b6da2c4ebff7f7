"""Loader for the reference SQL that defines each job's expected output.

The files in the `sql/` folders are DuckDB queries over the source tables. They favour clarity over
speed, using range joins and day-by-day recursion, and the tests compare job output against them.
A `-- uses: a, b` directive exposes other files' results as tables, and `c AS b` in a directive
substitutes file `c` for `b` throughout. All queries use the default clock.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_sql_file(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _files()


def load_sql(name: str) -> str:
    """Load `<name>.sql` as a single statement with its dependencies resolved."""
    return resolve_sql_dependencies(_files()[name].read_text(encoding="utf-8"))


def resolve_sql_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for tokens in map(str.split, directive.split(",")):
                file_stem, cte_name = tokens[0], tokens[-1]
                if cte_name not in ctes:
                    dependency_sql = _files()[file_stem].read_text(encoding="utf-8")
                    collect_dependencies(dependency_sql)
                    ctes[cte_name] = dependency_sql

    collect_dependencies(query)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query}\n)" if ctes else query
