"""Top-N queries over one-to-one joins that avoid shuffling the joined tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.operators.ordering import top_n
from tallyhouse.plans.staging import stage_with_metrics

# Extra candidate rows to compensate for those dropped by the inner joins.
SHORTLIST_EXTRA_ROWS = 1_000


def top_matches(
    df: DataFrame, tables: Sequence[DataFrame], join_key: str, limit: int, *order: str
) -> DataFrame:
    """Inner join `df` to all `tables` and return the first `limit` rows, ordered by columns of `df`.

    `join_key` must be unique in every input. The top candidates from `df` are broadcast-joined to
    the tables. If at least `limit` of them match, no other row can rank higher; otherwise this falls
    back to joining the full tables.
    """
    candidates = top_n(df, limit + SHORTLIST_EXTRA_ROWS, *order).drop("position")
    matched = reduce(
        lambda acc, table: acc.hint("broadcast").join(table, join_key),
        tables,
        candidates,
    )
    matched, metrics = stage_with_metrics(matched, rows="count(*)")
    if metrics["rows"] < limit:
        matched = reduce(lambda left, right: left.join(right, join_key), tables, df)
    return top_n(matched, limit, *order)


def with_details(small_df: DataFrame, join_key: str, *tables: DataFrame) -> DataFrame:
    """Left join a page or top-N result to tables with a unique `join_key`, scanning each table once.

    The caller must bound the size of `small_df`; no broadcast exceeds its row count.
    """
    keys = small_df.select(join_key).hint("broadcast")
    for table in tables:
        small_df = small_df.join(
            table.join(keys, join_key, "left_semi").hint("broadcast"), join_key, "left"
        )
    return small_df
