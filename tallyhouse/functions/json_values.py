"""Parse schemaless JSON objects into a string value and a JSON type for each field.

The number 0 is distinct from the string "0", keys are case-sensitive, and numbers keep full precision
in their shortest plain decimal form. For duplicate keys, the last value wins. The type is 'text',
'number', 'null', or 'other' for booleans, arrays and objects.

Spark's variant parser handles most input. It rejects JSON beyond its size, length or depth limits and
converts some numbers to doubles, so only those documents fall back to `exact_json`, which produces
equivalent output.
"""

from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.exact_json import read_object, read_records
from tallyhouse.functions.sql_text import literal

_END_SENTINEL = "end of the JSON text"
# Matches a numeric field that has an exponent or exceeds decimal precision.
_INEXACT_NUMBER = literal(r":\s*+-?(?:[\d.]{38}|[\d.]++[eE])")
# Larger documents may exceed the variant parser's limits, and it is slow to fail on them.
_MAX_VARIANT_BYTES = 64 << 20
_STRING_MAP = pa.map_(pa.string(), pa.string())
_EXACT_OBJECT = pa.struct({"texts": _STRING_MAP, "kinds": _STRING_MAP})
_EXACT_RECORDS = pa.struct(
    {"envelope": pa.string(), "records": pa.list_(_EXACT_OBJECT)}
)
_VARIANT_MAP = "try_cast(_variant AS map<string,variant>)"
_JSON_OPTIONS = """map('ignoreNullFields', 'false',
                       'timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""


def _json_type(variant: str) -> str:
    type_map = (
        "map('STRING', 'text', 'BIGINT', 'number', 'DECIMAL', 'number', 'VOID', 'null')"
    )
    return f"coalesce({type_map}[substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '(', 1)], 'other')"


# Maps from field name to string value and to JSON type. Both are null if the row's JSON is not an object.
FIELD_TEXTS = "coalesce(_exact.texts, try_cast(_variant AS map<string,string>))"
FIELD_JSON_TYPES = f"coalesce(_exact.kinds, transform_values({_VARIANT_MAP}, (name, value) -> {_json_type('value')}))"


def field_json_type(name: str) -> str:
    """Return SQL for a field's JSON type. This is slow; guard with `may_be_other_type` to skip most fields."""
    return f"coalesce(_exact.kinds[{name}], {_json_type(f'{_VARIANT_MAP}[{name}]')})"


def may_be_other_type(text: str) -> str:
    """Check whether a field's string value could represent a boolean, array or object."""
    return f"({text} IN ('true', 'false') OR startswith({text}, '[') OR startswith({text}, '{{'))"


def with_json_object(rows: DataFrame, text: str) -> DataFrame:
    """Parse each row's JSON `text` once, for use by `FIELD_TEXTS` and the JSON type expressions."""
    return _with_parsed_json(rows, text, read_object, _EXACT_OBJECT)


def with_json_records(
    rows: DataFrame,
    text: str,
    envelope_keys: Sequence[str],
    only: Collection[str] | None = None,
) -> DataFrame:
    """Add `is_json`, the `json_records` array and the `envelope` it came from.

    The envelope is 'array' for a top-level array, otherwise the first of `envelope_keys` that holds an
    array, even an empty one. Pass the required fields as `only` to prune the rest from very large documents.
    """
    paths = {"array": "$"} | {key: f"$.{key}" for key in envelope_keys}
    arrays = {
        name: f"try_variant_get(_variant, '{path}', 'array<variant>')"
        for name, path in paths.items()
    }
    envelope_cases = " ".join(
        f"WHEN {array} IS NOT NULL THEN '{name}'" for name, array in arrays.items()
    )
    variants = f"coalesce({', '.join(arrays.values())}, array())"
    return _with_parsed_json(
        rows,
        text,
        lambda document: read_records(document, envelope_keys, only),
        _EXACT_RECORDS,
    ).selectExpr(
        *rows.columns,
        "_is_plain OR _exact IS NOT NULL AS is_json",
        f"CASE {envelope_cases} ELSE _exact.envelope END AS envelope",
        f"arrays_zip({variants}, coalesce(_exact.records, array())) AS json_records",
    )


def explode_json_records(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode `json_records` into one parsed record per row, with `record_no` and `passthrough_columns`.

    Rows without records are preserved with a null `record_no`.
    """
    records = rows.selectExpr(
        *passthrough_columns, "posexplode_outer(json_records) AS (record_no, record)"
    )
    return records.selectExpr(
        "* EXCEPT (record)", "record.`0` AS _variant", "record.`1` AS _exact"
    )


def json_object(columns: Sequence[str]) -> str:
    """Return SQL that serializes the columns as a JSON object, including nulls and fractional seconds."""
    return f"to_json(struct({', '.join(columns)}), {_JSON_OPTIONS})"


def _with_parsed_json(
    rows: DataFrame,
    text: str,
    parser: Callable[[str], dict | None],
    return_type: pa.DataType,
) -> DataFrame:
    """Add `_variant` where Spark parses the text losslessly, otherwise the result of `parser` as `_exact`.

    Spark's parser stops after the first value, so the text is wrapped in an array ending in a
    sentinel: trailing content then either fails to parse or shifts the sentinel. As a side effect,
    this enables `spark.sql.variant.allowDuplicateKeys` for the session so duplicate keys are accepted.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    @arrow_udf(from_arrow_type(return_type))
    def parse_exact_json(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), return_type)
        return pa.array(
            [
                None if document is None else parser(document)
                for document in texts.to_pylist()
            ],
            return_type,
        )

    is_variant_safe = f"octet_length({text}) <= {_MAX_VARIANT_BYTES} AND NOT {text} RLIKE {_INEXACT_NUMBER}"
    wrapped_variant = f"""IF({is_variant_safe}, try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]')), NULL)"""
    has_sentinel = f"try_variant_get(_marked, '$[1]', 'string') <=> '{_END_SENTINEL}'"
    # `explode` blocks predicate pushdown, which would otherwise repeat the parse in downstream filters.
    return (
        rows.selectExpr("*", f"explode(array({wrapped_variant})) AS _marked")
        .selectExpr("*", f"{has_sentinel} AS _is_plain")
        .withColumn(
            "_exact",
            parse_exact_json(expr(f"IF(_is_plain, NULL, make_valid_utf8({text}))")),
        )
        .selectExpr(
            "* EXCEPT (_marked)",
            "IF(_is_plain, try_variant_get(_marked, '$[0]'), NULL) AS _variant",
        )
    )
