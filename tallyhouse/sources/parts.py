"""Partitioning schemes for table rewrites: by `create_time` date and by `user_id` range.

A job reads and overwrites only the partitions its batch touches, so its cost scales with the batch.
"""

from collections.abc import Callable, Collection, Iterable
from datetime import date, datetime, time, timedelta

from tallyhouse.functions.measures import day_of
from tallyhouse.functions.sql_text import literal, literals

# A range spans 2**16 ids. Ranges widen for ids over 26 bits, so sparse ids also yield few partitions.
_RANGE_BITS, _LEADING_BITS = 16, 10
# Beyond this many range predicates, evaluating them costs the scan more than the pruning saves.
_MAX_SPANS = 16

DAY = day_of("create_time")
# Collect dates as epoch days, because Spark would convert date values through the Julian calendar.
DAY_NUMBER = f"unix_date({DAY})"


def day_numbers_to_dates(day_numbers: Iterable[int]) -> list[date]:
    """Convert `DAY_NUMBER` values (days since the Unix epoch) to dates."""
    return [date(1970, 1, 1) + timedelta(days=day_number) for day_number in day_numbers]


def id_range_start(user_id: str = "user_id") -> str:
    """Return a SQL expression for the start of an id's range, which serves as its partition key."""
    bits = f"greatest(length(bin(greatest({user_id}, ~{user_id}))) - {_LEADING_BITS}, {_RANGE_BITS})"
    return f"shiftleft(shiftright({user_id}, {bits}), {bits})"


def on_days(days: Collection[date]) -> str:
    """Return a SQL predicate for rows created on any of `days`, in a form that supports Parquet pushdown."""
    bounds = [
        (datetime.combine(day, time.min), datetime.combine(day, time.max))
        for day in sorted(days)
    ]
    return _build_partition_filter(
        DAY, days, "create_time", bounds, lambda gap: gap > timedelta(seconds=1)
    )


def in_ranges(ranges: Collection[int]) -> str:
    """Return a SQL predicate for `user_id` in any of `ranges`, in a form that supports Parquet pushdown."""
    range_bits = {
        start: max(max(start, ~start).bit_length() - _LEADING_BITS, _RANGE_BITS)
        for start in sorted(ranges)
    }
    bounds = [(start, start + (1 << bits) - 1) for start, bits in range_bits.items()]
    return _build_partition_filter(
        id_range_start(), ranges, "user_id", bounds, lambda gap: gap > 1
    )


def _build_partition_filter(
    key_expr: str, parts: Collection, column: str, bounds: list[tuple], is_gap: Callable
) -> str:
    """Combine an exact partition key filter with a few pushdown ranges on `column` that cover all `parts`."""
    if not parts:
        return "false"
    gaps = {i: bounds[i][0] - bounds[i - 1][1] for i in range(1, len(bounds))}
    split_indices = sorted(
        sorted((i for i in gaps if is_gap(gaps[i])), key=gaps.get)[1 - _MAX_SPANS :]
    )
    range_predicates = (
        f"{column} BETWEEN {literal(bounds[start][0])} AND {literal(bounds[end - 1][1])}"
        for start, end in zip([0, *split_indices], [*split_indices, len(bounds)])
    )
    return f"(({' OR '.join(range_predicates)}) AND {key_expr} IN {literals(sorted(parts))})"
