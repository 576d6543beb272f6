from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions import cleansing
from tallyhouse.functions.measures import money_mean, format_timestamp
from tallyhouse.functions.sql_text import literal
from tallyhouse.schema import MONEY
from tests.support import values
from tests.support.tables import collect_rows, collect_values

PARSERS = {
    "text": (
        cleansing.parse_text("bare", 5, ("NaT",)),
        lambda raw: values.text(raw, 5, ("NaT",)),
    ),
    "money": (
        cleansing.parse_number("bare", MONEY),
        lambda raw: values.number(raw, MONEY),
    ),
    "small": (
        cleansing.parse_number("bare", "smallint"),
        lambda raw: values.number(raw, "smallint"),
    ),
    "large": (
        cleansing.parse_number("bare", "bigint"),
        lambda raw: values.number(raw, "bigint"),
    ),
    "id": (cleansing.parse_id("bare"), values.user_id),
    "whole": (cleansing.parse_whole_number("bare"), values.whole_number),
    "time": (cleansing.parse_time("bare"), values.time),
    "second": (
        cleansing.parse_time("bare", whole_seconds=True),
        lambda raw: values.time(raw, True),
    ),
}


def run_parsers(spark, raw_values) -> list[dict]:
    raw_df = spark.createDataFrame(
        pa.table({"raw": pa.array(raw_values, pa.string())})
    ).repartition(1)
    trimmed_df = raw_df.selectExpr(
        "raw", f"{cleansing.strip_whitespace('raw')} AS bare"
    )
    return collect_rows(
        trimmed_df.selectExpr(
            "raw", *(f"{sql} AS `{name}`" for name, (sql, _) in PARSERS.items())
        )
    )


EXAMPLES = {
    "text": {
        "\u3000\t ab \n": "ab",
        "🎲🎲🎲🎲🎲🎲": "🎲🎲🎲🎲🎲",
        "abcd e": "abcd ",
        " NaT ": None,
        "a\u200b": "a\u200b",
    },
    "money": {
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        "0.004999999999999999999999999999999999999999999": 0,
        " +1e3 ": 1000,
        ".5": Decimal("0.50"),
        "0e99": 0,
        "7e-999999999": 0,
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            [
                "9999999999999999.995",
                "1,000",
                "1e30",
                "1e999999999",
                "١٢",
                "NaN",
                ".",
                "1e",
                "",
                None,
            ]
        ),
    },
    "small": {"2.5": 3, "-2.5": -3, "32767.4": 32767, "32767.5": None},
    "id": {
        "9007199254740993.9": 9007199254740993,
        "9.007199254740993e15": 9007199254740993,
        "0.99999999999999999999999999e1": 9,
        "-12.9": -12,
        "00107": 107,
        "9223372036854775808": None,
        "U1": None,
    },
    "whole": {
        "3.0": 3,
        "30e-1": 3,
        "3.00000000000000000000000001": None,
        "1e-99999": None,
    },
    "time": {
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024/02/03T04:05:06.25+05:30": datetime(2024, 2, 3, 4, 5, 6, 250000),
        "02/03/2024 04:05Z": datetime(2024, 2, 3, 4, 5),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-3",
                "2024-02-03Z",
                "2024-02-03 24:00",
                "0000-01-01",
                "2024",
                "now",
            ]
        ),
    },
    "second": {"1969-12-31 23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59)},
}


@pytest.mark.parametrize("reading", EXAMPLES)
def test_parsers_return_expected_values(spark, reading):
    assert {
        row["raw"]: row[reading] for row in run_parsers(spark, EXAMPLES[reading])
    } == EXAMPLES[reading]


NEARLY_VALID = st.one_of(
    st.from_regex(
        r"[ +-]?[0-9]{0,20}\.?[0459]{0,22}([eE][+-]?[0-9]{1,2})?\n?", fullmatch=True
    ),
    st.from_regex(
        r"(20[0-9]{2}[-/][01][0-9][-/][0-3][0-9]|[01][0-9]/[0-3][0-9]/19[0-9]{2})"
        r"([ T][0-2][0-9]:[0-6][0-9](:[0-6][0-9](\.[0-9]{0,7})?)?)?(Z|[+-]0[0-9]:30)?",
        fullmatch=True,
    ),
    st.text(" \t\xa0\x1f.eE-01aé", max_size=7),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NEARLY_VALID, min_size=40, max_size=40))
def test_parsers_match_python_reference(spark, raw_values):
    for row in run_parsers(spark, raw_values):
        assert row == {"raw": row["raw"]} | {
            name: parse(row["raw"]) for name, (_, parse) in PARSERS.items()
        }


def test_money_mean_rounds_once_half_away_from_zero(spark):
    amounts_df = spark.range(20_001).selectExpr(
        f"CAST(IF(id = 0, 100, 0) AS {MONEY}) AS nearly_half_a_cent",
        f"CAST(CASE id WHEN 0 THEN -0.01 WHEN 1 THEN -0.02 END AS {MONEY}) AS negative_half",
        f"CAST(9999999999999999.99 AS {MONEY}) AS largest",
        f"CAST(NULL AS {MONEY}) AS nothing",
    )
    means = amounts_df.selectExpr(*map(money_mean, amounts_df.columns)).first()
    assert list(means) == [0, Decimal("-0.02"), Decimal("9999999999999999.99"), 0]


def test_literal_prevents_sql_injection(spark):
    malicious_input = "a' OR true --\\' ${spark.master} {x} \n"
    assert collect_values(
        spark.range(1).selectExpr(f"{literal(malicious_input)} AS text"), "text"
    ) == [malicious_input]


def test_format_timestamp_preserves_time_in_dst_gap(spark):
    format_expr = format_timestamp(literal(datetime(2024, 3, 10, 2, 30, 0, 120000)))
    assert (
        spark.range(1).selectExpr(format_expr).first()[0]
        == "2024-03-10 02:30:00.120000"
    )
