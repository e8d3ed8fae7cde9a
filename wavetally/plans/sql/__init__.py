"""Reference DuckDB SQL for every job with a deterministic result.

The statements query the tables in a data directory by name. They favor clarity over performance,
and the tests validate each job's output against its statement.
"""

import re
from importlib.resources import files

# CTEs shared by several statements, in dependency order. Each may reference earlier ones.
_SHARED_QUERIES = (
    "field_rules",
    "split_lines",
    "data_lines",
    "raw_records",
    "field_readings",
    "cleaned_records",
    "accepted_records",
    "record_places",
    "placed_events",
    "linked_tsunamis",
    "damage_chain",
)


def build_statement(job_name: str) -> str:
    """Build the SQL for a job, including the shared CTEs it depends on."""
    return with_shared_queries(_read_sql_template(job_name))


def with_shared_queries(sql: str) -> str:
    """Prepend the shared CTEs that a query references, directly or transitively."""
    query = f"SELECT * FROM (\n{sql})"
    ctes: list[str] = []
    for name in reversed(_SHARED_QUERIES):
        if any(re.search(rf"\b{name}\b", fragment) for fragment in (query, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_sql_template(f'shared/{name}')})")
    return f"WITH {', '.join(ctes)}\n{query}" if ctes else query


def build_deterministic_statement(job_name: str) -> str:
    """Build the SQL for the deterministic part of a job whose output can vary, such as a model."""
    return build_statement(f"fixed_parts/{job_name}")


def build_statements() -> dict[str, str]:
    """Build the SQL for every deterministic job, keyed by job name."""
    names = sorted(
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        job: build_statement(job)
        for job in (name.removesuffix(".sql") for name in names)
    }


def _read_sql_template(name: str) -> str:
    """Read a SQL file, recursively replacing each ``${other}`` with that file's contents."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: _read_sql_template(match[1]), template)
