import random

import pytest

from tallyhouse.operators import ordering
from tallyhouse.operators.ordering import (
    previous_non_null,
    row_number,
    running,
    running_with_known_count,
    running_max,
    running_sum,
)
from tallyhouse.operators.top_matches import top_matches
from tests.support.tables import assert_same_rows, collect_values

MEASURES = {
    "place": row_number(),
    "total": running_sum("value"),
    "total_before": running_sum("value", include_row=False),
    "highest": running_max("value"),
    "last_known": previous_non_null("value"),
}


def make_skewed_rows() -> list[tuple]:
    """Generate rows where about half share a group key, a third tie on the first sort key, and most values are null."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", "hot", None, "a", f"lone{n}"]),
            rng.choice([None, rng.randrange(40), rng.randrange(40)]),
            n,
            rng.choice([None, None, None, rng.randrange(-9, 9)]),
        )
        for n in range(400)
    ]


def reference_measures(rows, grouped: bool) -> list[dict]:
    values_by_group, expected = {}, []
    for name, rank, n, value in sorted(
        rows, key=lambda row: (row[1] is not None, row[1], row[2])
    ):
        preceding = values_by_group.setdefault(name if grouped else None, [])
        non_null = [item for item in preceding if item is not None]
        window = non_null + ([] if value is None else [value])
        measures = (
            len(preceding) + 1,
            sum(window),
            sum(non_null),
            max(window, default=None),
            non_null[-1] if non_null else None,
        )
        expected.append(
            {"name": name, "rank": rank, "n": n, "value": value}
            | dict(zip(MEASURES, measures))
        )
        preceding.append(value)
    return expected


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        make_skewed_rows(), "name string, rank int, n int, value int"
    )


@pytest.mark.parametrize("group", [["name"], []])
def test_running_measures_match_reference_for_sliced_groups(rows, group, as_if_large):
    assert_same_rows(
        running(rows, group, ["rank", "n"], **MEASURES),
        reference_measures(make_skewed_rows(), bool(group)),
    )


@pytest.mark.parametrize("group", [["name"], []])
def test_running_measures_match_reference_for_small_unsliced_groups(rows, group):
    expected = reference_measures(make_skewed_rows(), bool(group))
    assert_same_rows(running(rows, group, ["rank", "n"], **MEASURES), expected)
    assert_same_rows(
        running_with_known_count(rows, 400, group, ["rank", "n"], **MEASURES), expected
    )


def test_skewed_group_is_split_across_many_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 100)
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS account", "id"
    )
    slice_sizes_df = (
        ordering._with_slice(skewed_df, ["account"], ["id"])
        .groupBy("account", "_slice")
        .count()
    )
    assert slice_sizes_df.selectExpr("max(count)").first()[0] < 90_000 / 16


@pytest.mark.parametrize(
    ("partners", "best"), [("id % 2 = 0", [4998, 4996, 4994]), ("id < 2", [1, 0])]
)
def test_top_matches_searches_beyond_initial_candidates_when_needed(
    spark, partners, best
):
    scored_df = spark.range(5_000).selectExpr("id", "id * 2 AS score")
    matches_df = top_matches(
        scored_df, [spark.range(5_000).filter(partners)], "id", 3, "score DESC", "id"
    )
    assert collect_values(matches_df, "position", "id") == list(enumerate(best, 1))
