"""Load the DuckDB reference queries that reproduce each job's result independently of Spark.

Each query is stored in a ``sql`` directory next to its job. A line such as
``-- uses: stg_standings, stg_fixtures`` declares its dependencies on other queries.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.search(_load_sql_files()[name])
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            n for dep in direct_deps for n in [*_resolve_dependencies(dep), dep]
        )
    )


def _expand_fragments(name: str) -> str:
    """Return the query with each ``${other}`` placeholder replaced by that shared SQL fragment."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_fragments(match.group(1)),
        _load_sql_files()[name],
    )


def names() -> set[str]:
    """Return the names of all job queries and their shared dependencies."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Build a standalone query. Source tables must be registered as views of the same name."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_expand_fragments(cte)})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
