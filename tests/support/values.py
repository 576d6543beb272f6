"""Scalar reference implementation of the parsing rules for raw values. Raw numbers are Decimals."""

import json
import re
from datetime import datetime
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal

from tallyhouse.schema import MONEY, TEXT, TIME

_BITS = {"smallint": 15, "int": 31, "bigint": 63}
_EXACT_CONTEXT = Context(prec=500)
_TIME_PATTERN = (
    r"(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?(?:Z|[+-]\d\d:\d\d)?)?"
)


def is_blank(cell) -> bool:
    return cell in (
        None,
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "NULL",
        "null",
        "None",
        "nan",
        "NaN",
    )


def strip(text: str) -> str:
    return text.strip(
        "".join(c for c in text if c.isspace() and c not in "\x1c\x1d\x1e\x1f")
    )


def text(raw, max_length: int, null_values=()) -> str | None:
    if isinstance(raw, datetime):
        raw = raw.isoformat(" ", "seconds")
    elif isinstance(raw, Decimal):
        raw = format(raw.normalize(_EXACT_CONTEXT), "f") if raw else "0"
    trimmed = strip(raw or "")
    return None if not trimmed or trimmed in null_values else trimmed[:max_length]


def exact_number(raw) -> Decimal | None:
    if isinstance(raw, str) and re.fullmatch(
        r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", strip(raw)
    ):
        return Decimal(strip(raw))
    return raw if isinstance(raw, Decimal) else None


def number(raw, sql_type: str, rounding=ROUND_HALF_UP):
    parsed = exact_number(raw)
    if parsed is None or parsed.copy_abs() > 10**20:
        return None
    if sql_type == MONEY:
        amount = parsed.quantize(Decimal("0.01"), rounding, _EXACT_CONTEXT)
        return amount if abs(amount) < 10**16 else None
    integer = int(parsed.quantize(Decimal(1), rounding, _EXACT_CONTEXT))
    return (
        integer if -(2 ** _BITS[sql_type]) <= integer < 2 ** _BITS[sql_type] else None
    )


def user_id(raw) -> int | None:
    return number(raw, "bigint", ROUND_DOWN)


def whole_number(raw, sql_type: str = "bigint") -> int | None:
    rounded = number(raw, sql_type)
    return rounded if rounded == exact_number(raw) else None


def time(raw, whole_seconds: bool = False) -> datetime | None:
    if isinstance(raw, str):
        date_part = strip(raw)[:10]
        time_match = re.fullmatch(_TIME_PATTERN, strip(raw)[10:], re.ASCII)
        date_formats = {
            "9999-99-99": "%Y-%m-%d",
            "9999/99/99": "%Y/%m/%d",
            "99/99/9999": "%m/%d/%Y",
        }
        try:
            hour, minute, second, fraction = time_match.groups("0")
            raw = datetime.strptime(
                date_part, date_formats[re.sub("[0-9]", "9", date_part)]
            ).replace(
                hour=int(hour),
                minute=int(minute),
                second=int(second),
                microsecond=int(fraction.ljust(6, "0")),
            )
        except (AttributeError, KeyError, ValueError):
            return None
    if not isinstance(raw, datetime):
        return None
    return raw.replace(microsecond=0) if whole_seconds else raw


def parse_field(raw, field, whole_seconds: bool = False, null_values=()):
    if field.name == "user_id":
        return user_id(raw)
    if field.type == TEXT:
        return text(raw, field.limit, null_values)
    return time(raw, whole_seconds) if field.type == TIME else number(raw, field.type)


class InvalidJson:
    """Sentinel returned when the input is not valid JSON."""


def parse_json(payload: str | bytes | None):
    try:
        payload = payload.decode() if isinstance(payload, bytes) else payload
        return json.loads(
            payload, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        return InvalidJson
