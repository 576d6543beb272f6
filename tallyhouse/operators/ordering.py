"""Skew-tolerant row numbering and running totals over groups of any size.

A SQL window processes each group in a single task, which fails when one account or feed holds a
third of a large table. `running` range-partitions large groups into slices, evaluates the window
within each slice, and combines the result with the carry-over from preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, desc_nulls_first, expr

from tallyhouse.plans.staging import staged

# Minimum average rows per slice; smaller slices are not worth the overhead.
SLICE_ROWS = 16_384
# With this many boundaries per shuffle partition, even the largest slice fits in about one partition.
CUTS_PER_PARTITION = 16
MAX_CUTS = 262_144


def with_position(rows: DataFrame, *order: str) -> DataFrame:
    """Prepend a 1-based `position` column to a small DataFrame and sort by it.

    Intended for one row per day, code or chart label. Use `running` for anything that grows with
    the tables.
    """
    position_expr = f"row_number() OVER (ORDER BY {', '.join(order)}) AS position"
    return rows.selectExpr(position_expr, "*").orderBy("position")


def top_n(rows: DataFrame, limit: int, *order: str) -> DataFrame:
    """Return the first `limit` rows with their `position`. Each task emits at most `limit` rows."""
    return with_position(rows.orderBy(*map(_sort_key, order)).limit(limit), *order)


def _sort_key(term: str):
    """Parse an ORDER BY term of the form `name [DESC] [NULLS FIRST|LAST]` into a sort column."""
    name, _, direction = term.partition(" ")
    return {
        "": asc,
        "NULLS LAST": asc_nulls_last,
        "DESC": desc,
        "DESC NULLS FIRST": desc_nulls_first,
    }[direction](name)


@dataclass(frozen=True)
class RunningMeasure:
    """A cumulative measure that can be computed slice by slice. All fields are SQL fragments."""

    within_slice: str
    slice_summary: str
    over_summaries: str
    combined: str


_WINDOW_THROUGH_CURRENT_ROW = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
_WINDOW_BEFORE_CURRENT_ROW = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def row_number() -> RunningMeasure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return RunningMeasure(
        "row_number() OVER ({window})",
        "count(*)",
        "sum({})",
        "{own} + coalesce({carried}, 0L)",
    )


def running_sum(value: str, include_row: bool = True) -> RunningMeasure:
    """Return a measure for the cumulative sum, which is 0 until the first non-null value."""
    return RunningMeasure(
        f"sum({value}) {_WINDOW_THROUGH_CURRENT_ROW if include_row else _WINDOW_BEFORE_CURRENT_ROW}",
        f"sum({value})",
        "sum({})",
        "coalesce({own} + {carried}, {own}, {carried}, 0)",
    )


def running_max(value: str, include_row: bool = True) -> RunningMeasure:
    """Return a measure for the cumulative maximum."""
    frame = _WINDOW_THROUGH_CURRENT_ROW if include_row else _WINDOW_BEFORE_CURRENT_ROW
    return RunningMeasure(
        f"max({value}) {frame}",
        f"max({value})",
        "max({})",
        "greatest({own}, {carried})",
    )


def previous_non_null(value: str) -> RunningMeasure:
    """Return a measure for the last non-null value before the current row."""
    return RunningMeasure(
        f"last({value}, true) {_WINDOW_BEFORE_CURRENT_ROW}",
        f"max_by({value}, IF(({value}) IS NOT NULL, _place, NULL))",
        "last({}, true)",
        "coalesce({own}, {carried})",
    )


def slice_number() -> RunningMeasure:
    """Return a measure for the row's slice index. Aggregating by group and slice needs no extra shuffle."""
    return RunningMeasure("NULL", "count(*)", "sum({})", "_slice")


def running(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    slice_rows: int | None = None,
    **measures: RunningMeasure,
) -> DataFrame:
    """Add a column for each named measure, computed in `order` within each group.

    Nulls in `group_cols` are grouped like any other value; with no columns, all rows form one
    group. `order` holds SQL expressions that sort ascending, nulls first, and must uniquely identify
    a row within its group. The input is shuffled once but scanned three times (twice for only a few
    columns), so stage it if it is expensive to compute. Wide rows are distributed more evenly with
    a `slice_rows` below the default of `SLICE_ROWS`.
    """
    sliced = _with_slice(rows, group_cols, order, slice_rows)
    slice_key = [*group_cols, "_slice"]

    preceding_window = _WINDOW_BEFORE_CURRENT_ROW.format(
        window=_window_spec(group_cols, ["_slice"])
    )
    carry_over = (
        sliced.filter("_is_cut")
        .groupBy(*slice_key)
        .agg(
            *(expr(f"{m.slice_summary} AS _sum_{name}") for name, m in measures.items())
        )
        .selectExpr(
            *slice_key,
            *(
                f"{m.over_summaries.format(f'_sum_{name}')} {preceding_window} AS _carried_{name}"
                for name, m in measures.items()
            ),
        )
    )
    window = _window_spec(slice_key, order)
    partial_results = sliced.selectExpr(
        "*",
        *(
            f"{m.within_slice.format(window=window)} AS _own_{n}"
            for n, m in measures.items()
        ),
    )
    return _null_safe_left_join(partial_results, carry_over, slice_key).selectExpr(
        *rows.columns,
        *(
            f"{m.combined.format(own=f'_own_{name}', carried=f'_carried_{name}')} AS {name}"
            for name, m in measures.items()
        ),
    )


def running_with_known_count(
    rows: DataFrame,
    max_rows: int,
    group_cols: Sequence[str],
    order: Sequence[str],
    **measures: RunningMeasure,
) -> DataFrame:
    """Like `running`, for an expensive input known to have at most `max_rows` rows.

    The input is staged first unless it fits in one slice, as a small streaming micro-batch does.
    """
    if max_rows > SLICE_ROWS:
        return running(staged(rows), group_cols, order, **measures)
    exprs = {
        n: m.within_slice.format(window=_window_spec(group_cols, order))
        for n, m in measures.items()
    }
    return rows.selectExpr(
        "*",
        *(
            f"{m.combined.format(own=exprs[n], carried='NULL')} AS {n}"
            for n, m in measures.items()
        ),
    )


def with_bucket_index(
    rows: DataFrame, name: str, value: str, boundaries: str, max_boundaries: int
) -> DataFrame:
    """Add column `name` with the number of elements of the sorted array `boundaries` that are <= `value`.

    Uses a binary search, unrolled for up to `max_boundaries` elements so that Spark can compile it.
    """
    steps, index = [], "0"
    for bit in reversed(range(max_boundaries.bit_length())):
        probe = f"{index} + {1 << bit}"
        steps.append(
            f"IF(try_element_at({boundaries}, {probe}) <= {value}, {probe}, {index}) AS _at_{bit}"
        )
        index = f"_at_{bit}"
    # The explode stops the optimizer from inlining the steps, which would triple the plan size per step.
    return rows.selectExpr("*", *steps).selectExpr(
        *rows.columns, f"explode(array({index})) AS {name}"
    )


def _with_slice(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    slice_rows: int | None = None,
) -> DataFrame:
    """Add `_slice`, which is non-decreasing in each group's sort order, and `_is_cut` to flag split groups.

    Boundary rows are sampled by hash, so a group is split in proportion to its size and a retried
    task selects the same boundaries. Each boundary occupies one of a fixed number of hash buckets,
    so the broadcast size is bounded by the session configuration regardless of data volume.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_boundaries = min(CUTS_PER_PARTITION * num_partitions, MAX_CUTS) - 1
    keyed = rows.selectExpr("*", f"struct({', '.join(order)}) AS _place")
    hash_expr = f"xxhash64({', '.join([*group_cols, *order])})"
    bounds = (
        keyed.selectExpr(
            f"pmod({hash_expr}, {max_boundaries * (slice_rows or SLICE_ROWS)}L) AS _ticket",
            f"struct({', '.join([hash_expr, *group_cols])}, _place) AS _cut",
        )
        .filter(f"_ticket < {max_boundaries}")
        .groupBy("_ticket")
        .agg(expr("min(_cut) AS _cut"))
        .select("_cut.*")
        .groupBy(*group_cols)
        .agg(expr("sort_array(collect_list(_place)) AS _cuts"))
    )
    sliced = (
        _null_safe_left_join(keyed, bounds, group_cols)
        if group_cols
        else keyed.withColumn("_cuts", bounds.scalar())
    )
    return with_bucket_index(
        sliced, "_slice", "_place", "_cuts", max_boundaries
    ).selectExpr(*keyed.columns, "_slice", "_cuts IS NOT NULL AS _is_cut")


def _window_spec(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"{partition_by}ORDER BY {', '.join(order)}"


def _null_safe_left_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join on null-safe equality to a broadcast lookup of at most two rows per slice boundary."""
    aliases = {name: f"_few_{name}" for name in key}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in aliases.items()
    )
    lookup = lookup.withColumnsRenamed(aliases).hint("broadcast")
    return rows.join(lookup, expr(join_condition), "left").drop(*aliases.values())
