"""Reference SQL queries, in DuckDB's dialect, that define each job's expected output.

Each package keeps them in its ``sql`` folder, one ``SELECT`` per file. A statement references raw
tables and other statements by name. They favor clear correctness over performance, and the tests
validate the Spark jobs against them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def resolve_dependencies(sql: str) -> list[str]:
    """Return the direct and transitive statement dependencies of ``sql`` in topological order."""
    dependencies: dict[str, None] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in load_statements():
            dependencies |= dict.fromkeys([*_get_statement_dependencies(name), name])
    return list(dependencies)


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of ``sql`` as CTEs so that it reads only raw tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{load_statements()[name]}\n)"
        for name in resolve_dependencies(sql)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def get_definition(name: str) -> str:
    """Return the statement ``name`` as a self-contained query over the raw tables."""
    return inline_dependencies(load_statements()[name])


@cache
def _get_statement_dependencies(name: str) -> list[str]:
    return resolve_dependencies(load_statements()[name])
