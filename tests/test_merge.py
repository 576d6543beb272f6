import random

import pytest

from tallyhouse.operators.merge import Upsert
from tallyhouse.schema import Field, Table
from tests.support.tables import assert_same_rows, make_df, collect_rows

ITEMS = Table(
    "items",
    ("key",),
    (
        *(Field(name, "bigint") for name in ("key", "born", "state", "label")),
        Field("other", "int", default=0),
    ),
)
RECORDS = ITEMS.with_fields(Field("seq", "bigint"))
UPSERT_RULE = Upsert(ITEMS, first=("born",), last=("state",), last_known=("label",))


@pytest.fixture(scope="module")
def case():
    rng = random.Random(2)

    def make_item(key):
        return {"key": key} | {
            name: rng.choice([None, rng.randrange(99)]) for name in ITEMS.columns[1:]
        }

    target_rows = [make_item(key) for key in range(0, 90, 2)]
    records = [
        make_item(rng.choice([7, rng.randrange(70)])) | {"seq": seq}
        for seq in range(300)
    ]
    expected = {row["key"]: dict(row) for row in target_rows}
    for record in records:
        row = expected.setdefault(
            record["key"], {"key": record["key"], "born": record["born"], "other": 0}
        )
        row["state"] = record["state"]
        if record["label"] is not None:
            row["label"] = record["label"]
    return target_rows, records, list(expected.values())


def upsert_batches(spark, rule, target_rows, batches):
    for batch in batches:
        merged_df = rule.apply(
            make_df(spark, rule.table, target_rows), make_df(spark, RECORDS, batch)
        )
        target_rows = collect_rows(merged_df.drop("is_new"))
    return make_df(spark, rule.table, target_rows).select(*ITEMS.columns)


def test_batch_upsert_matches_row_by_row_reference(spark, case):
    target_rows, records, expected = case
    assert_same_rows(
        upsert_batches(spark, UPSERT_RULE, target_rows, [records]), expected
    )


def test_incremental_upserts_are_idempotent_on_replay(spark, case):
    target_rows, records, expected = case
    assert_same_rows(
        upsert_batches(
            spark, UPSERT_RULE, target_rows, [records[:110], records[110:], records]
        ),
        expected,
    )


def test_order_independent_upsert_handles_out_of_order_and_duplicate_records(
    spark, case
):
    target_rows, records, expected = case
    shuffled = random.Random(3).sample(records, len(records))
    batches = [shuffled[:100], shuffled[100:220], shuffled[200:], shuffled[:50]]
    assert_same_rows(
        upsert_batches(spark, UPSERT_RULE.in_any_order(), target_rows, batches),
        expected,
    )
