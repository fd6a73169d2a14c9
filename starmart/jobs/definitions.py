"""Reference DuckDB SQL queries for each job's expected output over a data directory's tables.

The queries favour clarity over speed and share no code with the jobs, so they serve as an
independent check. In a SQL file, `{{name}}` expands to another file's query as a subquery, and
`{{name(a, b)}}` to the expression in `macros/<name>.sql`, with `$1` and `$2` substituted.
"""

import re
from importlib.resources import files

_SQL = files(__package__) / "sql"
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def definition_names() -> list[str]:
    """Return the sorted names of jobs that have a reference SQL query."""
    return sorted(
        f.name.removesuffix(".sql") for f in _SQL.iterdir() if f.name.endswith(".sql")
    )


def definition(name: str) -> str:
    """Return the expanded SQL query for a job or a shared step."""
    job_path = _SQL / f"{name}.sql"
    step_path = _SQL / "steps" / f"{name}.sql"
    return expand(
        (job_path if job_path.is_file() else step_path).read_text(encoding="utf-8")
    )


def expand(sql: str) -> str:
    """Expand the subquery and macro placeholders in a SQL template."""
    return _PLACEHOLDER.sub(_substitute, sql).strip()


def _substitute(placeholder: re.Match[str]) -> str:
    name, arguments = placeholder.groups()
    if arguments is None:
        return f"(\n{definition(name)}\n)"
    body = (_SQL / "macros" / f"{name}.sql").read_text(encoding="utf-8")
    for position, argument in enumerate(arguments.split(", "), start=1):
        body = body.replace(f"${position}", argument)
    return f"(\n{expand(body)}\n)"
