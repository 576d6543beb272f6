"""Tests for JSON that exceeds Spark's parser limits. All edge-case and malformed inputs are synthetic."""

import json
from decimal import Context, Decimal

from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.accounts import queries as accounts
from tallyhouse.feeds import queries
from tallyhouse.functions import json_values
from tallyhouse.functions.exact_json import normalize_number, read_object
from tests.support.tables import assert_matches_sql

EDGE_CASE_VALUES = [
    "9" * 1_100,
    "[" * 1_100 + "]" * 1_100,
    '{"a":' * 50_000 + "1" + "}" * 50_000,
    f'"{"x" * 21_000_000}"',
]


@given(
    st.from_regex(
        r"-?(0|[1-9][0-9]{0,25})(\.[0-9]{1,25})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
    )
)
def test_normalize_number_preserves_precision(number):
    expected = Decimal(number).normalize(Context(prec=100))
    assert normalize_number(number) == (format(expected, "f") if expected else "0")


def test_read_object_accepts_only_valid_json_at_any_depth():
    open_brackets = "[" * 50_000
    for malformed_json in (
        f'{{"a": {open_brackets}1,{"]" * 50_000}}}',
        f'{{"a": {open_brackets}',
        '{"a": NaN}',
        '{"a": 1} x',
        '{"a": "\n"}',
    ):
        assert read_object(malformed_json) is None
    assert (
        len(dict(read_object('{"a": 1e99999999999999999999}')["texts"])["a"]) == 1_001
    )


def test_exact_parser_fallback_matches_sql(spark, sample, monkeypatch):
    monkeypatch.setattr(json_values, "_MAX_VARIANT_BYTES", 0)
    assert_matches_sql(spark, queries.normalize_feed_records, sample)
    assert_matches_sql(spark, queries.feed_field_drift, sample)
