"""Exact fallback JSON parser for the few documents that Spark's parser cannot handle.

Numbers are kept as strings to avoid rounding, and there are no size, length or depth limits.
Runs in Python workers.
"""

import json
import re
from collections.abc import Collection, Sequence

# Maximum zero padding when expanding an exponent. The cap does not affect results: it exceeds every
# string length limit, and such a number already overflows or rounds to 0 in every numeric type.
_MAX_ZEROS = 1_000
# Maximum nesting depth passed to Python's recursive parser in one call.
_MAX_DEPTH = 200

_NUMBER = re.compile(r"(-?)(\d+)\.?(\d*)(?:[eE]([+-]?)0*(\d+))?")
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"|[][{}])')
_STRING_OR_PUNCTUATION = re.compile(f"{_STRING_OR_BRACKET.pattern}|,")


class _RawNumber(str):
    """The source text of a JSON number."""


def read_object(text: str) -> dict | None:
    """Parse a JSON object into field values (`texts`) and types (`kinds`); return None for other input."""
    try:
        return _fields(_parse_json(text))
    except ValueError:
        return None


def read_records(
    text: str, envelope_keys: Sequence[str], field_names: Collection[str] | None = None
) -> dict | None:
    """Parse `records` from the top-level array, or from the first of `envelope_keys` that holds an array.

    Returns None for malformed JSON. If `field_names` is given, all other fields are dropped.
    """
    try:
        document = _parse_json(text)
    except ValueError:
        return None
    candidates = (
        {key: document.get(key) for key in envelope_keys}
        if isinstance(document, dict)
        else {"array": document}
    )
    for envelope, records in candidates.items():
        if isinstance(records, list):
            return {
                "envelope": envelope,
                "records": [_fields(record, field_names) for record in records],
            }
    return {}


def select_fields(text: str, field_names: Collection[str]) -> str:
    """Select top-level fields from a valid JSON object, keeping the last occurrence of each verbatim."""
    members, depth, key_token = {}, 0, None
    for token in _STRING_OR_PUNCTUATION.finditer(text):
        if depth == 1 and token[0] in (",", "}"):
            if key_token and (key := json.loads(key_token[0])) in field_names:
                members[key] = text[key_token.start() : token.start()].rstrip()
            key_token = None
        elif depth == 1:
            key_token = key_token or token
        depth += (token[0] in ("[", "{")) - (token[0] in ("]", "}"))
    return f"{{{','.join(members.values())}}}"


def normalize_number(number: str) -> str:
    """Convert a JSON number to its shortest plain decimal form, e.g. 5.550e2 to 555."""
    sign, integer_part, fraction, exponent_sign, exponent = _NUMBER.fullmatch(
        number
    ).groups("")
    digits = (integer_part + fraction).lstrip("0")
    decimal_pos = (
        len(digits) - len(fraction) + int(exponent_sign + (exponent[:18] or "0"))
    )
    if not (digits := digits.rstrip("0")):
        return "0"
    if decimal_pos <= 0:
        return f"{sign}0.{'0' * min(-decimal_pos, _MAX_ZEROS)}{digits}"
    if decimal_pos >= len(digits):
        return sign + digits + "0" * min(decimal_pos - len(digits), _MAX_ZEROS)
    return f"{sign}{digits[:decimal_pos]}.{digits[decimal_pos:]}"


def _fields(record: object, field_names: Collection[str] | None = None) -> dict | None:
    if not isinstance(record, dict):
        return None
    texts, json_types = {}, {}
    for name, value in record.items():
        if field_names is not None and name not in field_names:
            continue
        name = _replace_lone_surrogates(name)
        if isinstance(value, _RawNumber):
            json_types[name], texts[name] = "number", normalize_number(value)
        elif isinstance(value, str):
            json_types[name], texts[name] = "text", _replace_lone_surrogates(value)
        else:
            json_types[name], texts[name] = (
                ("null", None) if value is None else ("other", "[]")
            )
    return {"texts": list(texts.items()), "kinds": list(json_types.items())}


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with a question mark, matching Spark's behavior."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _parse_json(text: str) -> object:
    try:
        return _load_with_raw_numbers(text)
    except RecursionError:
        return _load_with_raw_numbers(_prune_deep_values(text))


def _load_with_raw_numbers(text: str) -> object:
    # `int` rejects NaN and Infinity, which are not valid JSON.
    return json.loads(
        text, parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
    )


def _prune_deep_values(text: str) -> str:
    """Validate deeply nested values, innermost first, and replace them with empty arrays."""
    stack, depth = [[]], 0
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{") and (depth := depth + 1) % _MAX_DEPTH == 0:
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}"):
            if depth % _MAX_DEPTH == 0 and len(stack) > 1:
                _load_with_raw_numbers("".join(stack.pop()))
                stack[-1].append("[]")
            depth -= 1
    return "".join(stack[0])
