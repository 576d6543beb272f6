"""Parse raw strings into typed values. Invalid input yields null instead of raising an error.

Parsers expect input already trimmed with `strip_whitespace`. All builders reference their argument
several times, so pass a column or lambda variable rather than an expensive expression.
"""

import string

from tallyhouse.functions.sql_text import let, literal, literals
from tallyhouse.schema import MONEY, TEXT, TIME, USER_ID, Field

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheet exports use for missing values.
BLANK_CELLS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "nan", "NaN")


def _full_match_pattern(pattern: str) -> str:
    return literal(rf"\A(?:{pattern})\z")


_DIGITS = _full_match_pattern(r"[+-]?\d++")
_PLAIN_NUMBER = _full_match_pattern(r"[+-]?\d++(?:\.\d*+)?")
# Groups: sign, integer digits, fractional digits, exponent. Exponents must be below 10,000 because
# rounding cost is proportional to the exponent; beyond that a number rounds to zero or overflows.
_NUMBER = _full_match_pattern(
    r"([+-]?)(?=\.?\d)(?![0.]++[eE])(\d*+)\.?+(\d*+)(?:[eE]([+-]?0*\d{1,4}))?"
)
_ZERO = _full_match_pattern(r"[+-]?(?=\.?0)0*+\.?+0*+[eE][+-]?\d++")
_NEGATIVE_EXPONENT = _full_match_pattern(r"[+-]?(?=\.?\d)\d*+\.?+\d*+[eE]-\d++")

_YEAR = r"((?!0000)\d{4})"
_ISO_DATE = rf"{_YEAR}-(\d\d)-(\d\d)"
_TIME_OF_DAY = r"([ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIME = _full_match_pattern(rf"{_ISO_DATE}{_TIME_OF_DAY}?")
# yyyy-MM-dd, yyyy/MM/dd or MM/dd/yyyy; capture groups for the two unmatched formats stay empty.
_ANY_TIME = _full_match_pattern(
    rf"(?:{_ISO_DATE}|{_YEAR}/(\d\d)/(\d\d)|(\d\d)/(\d\d)/{_YEAR})(?:{_TIME_OF_DAY}{_ZONE}?)?"
)
_ANY_TIME_AS_ISO = literal("$1$4$9-$2$5$7-$3$6$8$10")


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    # Trim cost is proportional to the character set's size, so use the ASCII subset where possible.
    is_ascii = f"octet_length({text}) = length({text})"
    return f"btrim({text}, IF({is_ascii}, {literal(string.whitespace)}, {literal(WHITE_SPACE)}))"


def is_not_blank(cell: str) -> str:
    """Check that the cell is neither empty nor a missing-value placeholder. Null input yields null."""
    return f"{cell} NOT IN {literals(BLANK_CELLS)}"


def parse_text(text: str, max_length: int, null_values: tuple[str, ...] = ()) -> str:
    """Truncate text to `max_length` code points, or return null if it is empty or in `null_values`."""
    return f"IF({text} IN {literals(('', *null_values))}, NULL, substring({text}, 1, {max_length}))"


def parse_number(text: str, sql_type: str) -> str:
    """Parse decimal or scientific notation as `sql_type`, rounding half away from zero."""
    rounded = text if sql_type == MONEY else f"try_cast({text} AS decimal(19,0))"
    return f"""CASE
        WHEN {text} RLIKE {_DIGITS} THEN try_cast({text} AS {sql_type})
        WHEN {text} RLIKE {_NUMBER} THEN try_cast({rounded} AS {sql_type})
        WHEN {text} RLIKE {_ZERO} OR {text} RLIKE {_NEGATIVE_EXPONENT} THEN CAST(0 AS {sql_type})
    END"""


def _split_at_decimal_point(text: str) -> tuple[str, str]:
    """Split a number into its signed integer part and fractional digits, without rounding."""
    parts = f"split(regexp_replace({text}, {_NUMBER}, {literal('$1 $2 $3 $4')}), ' ')"
    sign, integer_part, fraction, exponent = (f"part[{index}]" for index in range(4))
    digits = f"concat({integer_part}, {fraction})"
    decimal_pos = f"greatest(length({integer_part}) + coalesce(try_cast({exponent} AS int), 0), 0)"
    return (
        let("part", parts, f"concat({sign}, '0', rpad({digits}, {decimal_pos}, '0'))"),
        let("part", parts, f"substr({digits}, {decimal_pos} + 1)"),
    )


def parse_id(text: str) -> str:
    """Parse an ID as a bigint, truncating any fraction. Avoids floats so large IDs stay exact."""
    integer_part, _ = _split_at_decimal_point(text)
    return f"""try_cast(CASE
        WHEN {text} RLIKE {_PLAIN_NUMBER} THEN substring_index({text}, '.', 1)
        WHEN {text} RLIKE {_NUMBER} THEN {integer_part}
        WHEN {text} RLIKE {_ZERO} OR {text} RLIKE {_NEGATIVE_EXPONENT} THEN '0'
    END AS bigint)"""


def parse_whole_number(text: str) -> str:
    """Parse an integral value (including `3.0` or `3e2`) as a bigint; otherwise return null."""
    integer_part, fraction = _split_at_decimal_point(text)
    return f"""try_cast(CASE
        WHEN {text} RLIKE {_DIGITS} THEN {text}
        WHEN {text} RLIKE {_NUMBER} AND btrim({fraction}, '0') = '' THEN {integer_part}
        WHEN {text} RLIKE {_ZERO} THEN '0'
    END AS bigint)"""


def parse_time(text: str, whole_seconds: bool = False) -> str:
    """Parse a date with an optional time of day. Any time zone offset is dropped without conversion."""
    iso = f"""CASE
        WHEN {text} RLIKE {_ISO_TIME} THEN {text}
        WHEN {text} RLIKE {_ANY_TIME} THEN regexp_replace({text}, {_ANY_TIME}, {_ANY_TIME_AS_ISO})
    END"""
    return (
        f"try_cast({strip_fractional_seconds(iso) if whole_seconds else iso} AS {TIME})"
    )


def strip_fractional_seconds(iso_timestamp: str) -> str:
    """Remove fractional seconds from an ISO timestamp string."""
    return f"substring_index({iso_timestamp}, '.', 1)"


def parse_field(
    text: str,
    field: Field,
    whole_seconds: bool = False,
    null_values: tuple[str, ...] = (),
) -> str:
    """Parse text as the field's type, without applying its default."""
    if field == USER_ID:
        return parse_id(text)
    if field.type == TEXT:
        return parse_text(text, field.limit, null_values)
    if field.type == TIME:
        return parse_time(text, whole_seconds)
    return parse_number(text, field.type)


def field_default(field: Field) -> str:
    """Return the field's default, or a typed null if it has none."""
    return f"CAST({literal(field.default)} AS {field.type})"


def coalesce_default(value: str, field: Field) -> str:
    """Replace a null value with the field's default."""
    return (
        value if field.default is None else f"coalesce({value}, {field_default(field)})"
    )
