import pytest

from tallyhouse.dashboard import queries
from tallyhouse.sources.store import Tables
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    collect_values,
    write_tables,
)


@pytest.mark.parametrize(
    "query",
    [
        queries.registrations_over_time,
        queries.top_cities,
        queries.agent_funnel,
        queries.balance_distribution,
        queries.member_levels,
        queries.platform_split,
        queries.channel_split,
        queries.deposit_distribution,
        queries.im_status,
        queries.daily_active_users,
    ],
)
def test_panel_matches_sql_including_row_order(spark, sample, query):
    expected = sorted(run_reference_sql(query, sample), key=lambda row: row["position"])
    assert collect_rows(query(spark, sample)) == expected


@pytest.mark.parametrize("query", [queries.summary, queries.share_of_total])
def test_matches_sql(spark, sample, query):
    assert_matches_sql(spark, query, sample)


def test_refresh_publishes_all_panels_as_one_version(spark, sample, tmp_path):
    metrics_df = queries.dashboard_refresh(spark, sample, str(tmp_path))
    assert_same_rows(metrics_df, run_reference_sql(queries.dashboard_refresh, sample))
    published = Tables.open(spark, str(tmp_path))
    assert (published.version, len(published.written)) == (1, 11)


def test_summary_of_empty_tables_is_one_row_of_zeros(spark, tmp_path):
    (totals,) = collect_rows(queries.summary(spark, write_tables(tmp_path)))
    assert list(totals.values()) == [0] * 11


def test_buckets_negative_null_and_boundary_balances(spark, tmp_path):
    financials = [
        {"user_id": n, "balance": balance}
        for n, balance in enumerate([-5, 0, 100, None])
    ]
    buckets_df = queries.balance_distribution(
        spark, write_tables(tmp_path, user_financials=financials)
    )
    assert collect_values(buckets_df, "range") == ["1-100", "0", "100-500", "5000+"]


def test_share_of_total_separates_null_from_unknown_and_rounds_half_up(spark, tmp_path):
    platforms = [None] * 3 + ["Unknown"] * 3 + ["h5", "H5"]
    input_dir = write_tables(
        tmp_path,
        users=[{"user_id": n, "reg_source": name} for n, name in enumerate(platforms)],
    )
    shares_df = (
        queries.share_of_total(spark, input_dir)
        .filter("chart = 'platform'")
        .orderBy("position")
    )
    assert collect_values(shares_df, "label", "percent") == [
        ("Unknown", 38),
        ("Unknown", 38),
        ("H5", 13),
        ("h5", 13),
    ]
