import pytest

from tallyhouse.reports import queries
from tests.support.tables import collect_values, write_tables


def test_high_balance_users_sorts_nulls_first_and_excludes_orphaned_financials(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        users=[{"user_id": n} for n in range(3)],
        user_financials=[
            {"user_id": n, "balance": balance}
            for n, balance in enumerate([5, None, 9, 99])
        ],
    )
    assert collect_values(queries.high_balance_users(spark, folder), "balance") == [
        None,
        9,
        5,
    ]


def test_agent_performance_includes_agents_without_referrals_and_counts_self_referrals(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        users=[{"user_id": 1}, {"user_id": 2}],
        user_agents=[
            {"user_id": 1, "agent_status": 3},
            {"user_id": 2, "agent_status": 3, "inviter_user_id": 2},
        ],
    )
    ranked = collect_values(
        queries.agent_performance(spark, folder),
        "agent_id",
        "referrals",
        "referred_deposits",
    )
    assert ranked == [(2, 1, 0), (1, 0, 0)]
