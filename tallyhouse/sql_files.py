"""Load the DuckDB reference SQL used to validate the queries independently."""

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def load_sql(package: str, name: str) -> str:
    """Read `<package>/sql/<name>.sql`, recursively expanding each `{{package/name}}` include."""
    template = (
        resources.files(f"tallyhouse.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text("utf-8")
    )
    return _INCLUDE.sub(lambda match: load_sql(*match.groups()), template)
