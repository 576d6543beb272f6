"""Normalize raw feed records (JSON objects or workbook rows) into typed staging rows.

Both formats are first converted to a `fields` column that maps field names to strings. Each staging column
takes the value of its first populated alias, treating null, empty strings and numeric 0 as missing.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyhouse.feeds.fields import (
    FIELD_NAMES,
    NULL_STRINGS,
    REGULAR_PROFILE,
    TIME_FIELD_NAMES,
    USER_FIELDS,
    SyncProfile,
    get_known_field_names,
)
from tallyhouse.functions.cleansing import (
    is_not_blank,
    coalesce_default,
    parse_field,
    strip_whitespace,
    strip_fractional_seconds,
)
from tallyhouse.functions.json_values import (
    FIELD_TEXTS,
    field_json_type,
    may_be_other_type,
    with_json_object,
)
from tallyhouse.functions.sql_text import let, literals
from tallyhouse.plans.staging import with_pushdown_barrier
from tallyhouse.schema import FEEDS, LEDGER
from tallyhouse.sources.workbooks import cell_kind
from tallyhouse.sources.xlsx_reader import DATE_CELL, NUMBER_CELL

# The typed columns of a staging row. Wallet records store their balance in `amount`.
STAGING_COLUMNS = [name for name in LEDGER.columns if name != "feed"]
ACCOUNT_COLUMNS = [f"account_{name}" for name in FIELD_NAMES[USER_FIELDS]]

IS_PAYMENT = "feed <> 'wallet' AND user_id IS NOT NULL AND create_time IS NOT NULL"
IS_BALANCE = "feed = 'wallet' AND user_id IS NOT NULL"
IS_VALID = f"({IS_PAYMENT} OR {IS_BALANCE})"

# Sentinel values in `fields`. Numeric 0 falls through to the next alias, but is kept for the
# last alias. A blank cell stops the lookup and is converted to null during cleansing.
_NUMBER_ZERO = "''"
_BLANK_CELL = "' '"

KNOWN_FIELD_NAMES = get_known_field_names(*FEEDS)

# The aliases to try for a column, as one tuple per feed.
_FieldLookup = tuple[tuple[str, ...], ...]


def json_fields() -> str:
    """Return SQL that builds the `fields` map from a row's JSON object."""
    value_by_type = f"CASE {field_json_type('name')} WHEN 'number' THEN {_NUMBER_ZERO} WHEN 'text' THEN text END"
    needs_type_check = f"(text = '0' OR {may_be_other_type('text')}) AND name IN {literals(KNOWN_FIELD_NAMES)}"
    return f"transform_values({FIELD_TEXTS}, (name, text) -> IF({needs_type_check}, {value_by_type}, nullif(text, '')))"


def sheet_fields() -> str:
    """Return SQL that builds the `fields` map from a `read_sheet_rows` row limited to `KNOWN_FIELD_NAMES`."""
    cell_type = cell_kind("place")
    value_expr = f"""CASE
        WHEN {cell_type} = '{NUMBER_CELL}' THEN IF(cell = '0', {_NUMBER_ZERO}, cell)
        WHEN {cell_type} = '{DATE_CELL}' AND header[place] NOT IN {literals(TIME_FIELD_NAMES)}
            THEN {strip_fractional_seconds("cell")}
        ELSE IF({is_not_blank("cell")}, cell, {_BLANK_CELL})
    END"""
    return f"map_from_arrays(header, transform(cells, (cell, place) -> {value_expr}))"


def normalize_records(
    records: DataFrame,
    profile: SyncProfile = REGULAR_PROFILE,
    columns: Iterable[str] = (),
) -> DataFrame:
    """Replace `fields` with the staging columns (or only `columns`), using the aliases for each row's `feed`.

    `user_id` is null unless it is a nonzero number, and a missing amount defaults to 0. If the
    profile reads user fields, they are returned as `account_<name>` columns.
    """
    passthrough_columns = [name for name in records.columns if name != "fields"]
    lookups = _build_field_lookups(profile, columns)

    # Columns with the same aliases share one lookup, so the value is parsed only once.
    distinct_lookups = list(dict.fromkeys(lookups.values()))
    typed_exprs = []
    for column, lookup in lookups.items():
        field = LEDGER.field(column.removeprefix("account_"))
        value_expr = parse_field(
            f"_found[{distinct_lookups.index(lookup)}]",
            field,
            profile.whole_seconds,
            NULL_STRINGS,
        )
        typed_exprs.append(f"{coalesce_default(value_expr, field)} AS {column}")

    lookup_expr = _coalesce_field_values(distinct_lookups, profile.keeps_zero)
    staging_df = records.selectExpr(
        *passthrough_columns, f"{lookup_expr} AS _found"
    ).selectExpr(*passthrough_columns, *typed_exprs)
    key_exprs = {c: f"nullif({c}, 0)" for c in lookups if c.endswith("user_id")}
    return with_pushdown_barrier(
        staging_df, key_exprs | {c: c for c in lookups if c == "create_time"}
    )


def normalize_json_records(records: DataFrame, *columns: str) -> DataFrame:
    """Add the staging columns (or only `columns`) to `feed_records` rows."""
    fields_df = with_json_object(records, "record").selectExpr(
        *records.columns, f"{json_fields()} AS fields"
    )
    return normalize_records(fields_df, REGULAR_PROFILE, columns)


def _build_field_lookups(
    profile: SyncProfile, columns: Iterable[str]
) -> dict[str, _FieldLookup]:
    field_names = profile.field_names
    lookups = {
        column: tuple(field_names[feed].get(column, ()) for feed in FEEDS)
        for column in STAGING_COLUMNS
    }
    for column, aliases in field_names.get(USER_FIELDS, {}).items():
        lookups[f"account_{column}"] = (aliases,) * len(FEEDS)
    return {column: lookups[column] for column in columns or lookups}


def _coalesce_field_values(lookups: list[_FieldLookup], keeps_zero: bool) -> str:
    """Return SQL for an array with the trimmed value of each lookup, using the aliases for the row's feed.

    Iterating over alias arrays keeps the expression small. Unrolling it per alias would produce a
    generated method too large for the JVM to compile.
    """
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN array({', '.join(f'array{literals(aliases)}' for aliases in feed_aliases)})"
        for feed, feed_aliases in zip(FEEDS, zip(*lookups))
    )
    has_value = "found IS NOT NULL" if keeps_zero else f"found <> {_NUMBER_ZERO}"
    values_expr = f"""transform(CASE feed {when_clauses} END, names -> aggregate(
        names,
        CAST(NULL AS string),
        (found, name) -> IF({has_value}, found, texts[name]),
        found -> IF(found = {_NUMBER_ZERO}, '0', {strip_whitespace("found")})
    ))"""
    return let("texts", "fields", values_expr)
