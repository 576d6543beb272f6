"""Helpers for building Spark SQL literals and local variable bindings."""

import re
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

# Unescaped quotes and backslashes would terminate or corrupt a literal, and "${...}" would trigger
# variable substitution.
_SPECIAL_CHARS = re.compile(r"['\\$]")


def literal(value: str | int | float | Decimal | date | None) -> str:
    """Render a value as a SQL literal. Datetimes become TIMESTAMP_NTZ regardless of the session time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return (
            "'"
            + _SPECIAL_CHARS.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return format(Decimal(str(value)), "f")


def literals(values: Iterable[str | int | date]) -> str:
    """Render values as a parenthesized SQL list, for `IN` or `array`."""
    return "(" + ", ".join(literal(value) for value in values) + ")"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
