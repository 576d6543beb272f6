"""Tests for the query plan properties that jobs need in order to scale to very large tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tallyhouse.accounts.view import account_view
from tallyhouse.dashboard.queries import summary, top_cities
from tallyhouse.feeds.landing import land_records
from tallyhouse.models.queries import withdrawal_rejection_risk
from tallyhouse.network.queries import linked_accounts, referral_roots
from tallyhouse.payments.queries import (
    account_reconciliation,
    account_statement,
    batched_sink,
)
from tallyhouse.plans import parallelism, staging
from tallyhouse.schema import ACCOUNT_REQUESTS, FEED_RECORDS, ROSTER_ROWS
from tallyhouse.sources import chunks
from tallyhouse.sources.store import Tables
from tests.support.inputs import make_ledger_entry
from tests.support.tables import write_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def skew_session(without_broadcasts):
    """Caller-supplied session with AQE thresholds lowered so that a few kilobytes for one key count as skew."""
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        without_broadcasts.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    without_broadcasts.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    return without_broadcasts


def test_dashboard_queries_prune_columns_and_avoid_joins(spark, sample, plan_of):
    assert "ReadSchema: struct<city:string>" in plan_of(top_cities(spark, sample))
    assert "TakeOrderedAndProject" in plan_of(top_cities(spark, sample))
    assert "Join" not in plan_of(summary(spark, sample))


def test_account_view_shuffles_each_table_once(without_broadcasts, sample, plan_of):
    assert (
        plan_of(account_view(Tables.open(without_broadcasts, sample))).count("Exchange")
        == 6
    )


def test_reconciling_four_tables_takes_one_shuffle(spark, sample, plan_of):
    assert plan_of(account_reconciliation(spark, sample)).count("Exchange") == 1


def test_statement_pushes_down_filter_and_partitions_window_by_account_and_slice(
    spark, sample, plan_of
):
    plan = plan_of(account_statement(spark, sample))
    assert "EqualTo(status,2)" in plan
    assert re.search(
        r"row_number\(\) windowspecdefinition\(user_id#\d+L, _slice#", plan
    )
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan)


def test_delivery_reshuffles_only_rows_at_slice_boundaries(
    spark, large_sample, monkeypatch, plan_of
):
    def explain_and_stage(df):
        steps.append((plan_of(df), staging.staged(df)))
        return steps[-1][1]

    steps = []
    monkeypatch.setattr(chunks, "staged", explain_and_stage)
    receipts_df = batched_sink(spark, large_sample, receiver=lambda name, payload: True)
    plan, staged_df = steps[0]
    assert "Exchange" not in plan[: plan.index("Window")]
    assert 0 < staged_df.filter("item IS NOT NULL").count() < receipts_df.count() / 10


def make_single_day_records(spark, seq_expr: str = "id"):
    partition_exprs = (
        "'wallet' AS feed",
        "10 AS package_id",
        "date_add(DATE'2024-02-01', int(id div 59990)) AS query_day",
    )
    return staging.staged(
        spark.range(60_000, numPartitions=4).selectExpr(
            f"{seq_expr} AS seq", *partition_exprs, "'{}' AS record"
        )
    )


@pytest.mark.parametrize(
    ("seq", "shuffles"), [("id div 2", 1), ("IF(id < 12000, 0, id)", 2)]
)
def test_landing_shuffles_once_unless_seq_is_skewed(
    spark, tmp_path, monkeypatch, plan_of, seq, shuffles
):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path, mode: plans.append(plan_of(writer._df)),
    )
    land_records(make_single_day_records(spark, seq), str(tmp_path))
    assert [plan.count("Exchange") for plan in plans] == [shuffles]


def test_landing_splits_a_skewed_date_partition_across_tasks(skew_session, tmp_path):
    land_records(make_single_day_records(skew_session), str(tmp_path))
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == 60_000 and max(row_counts) < 20_000


def test_running_totals_plan_stays_small_with_many_shuffle_partitions(
    without_broadcasts, sample, plan_of
):
    without_broadcasts.conf.set("spark.sql.shuffle.partitions", "20000")
    assert len(plan_of(account_statement(without_broadcasts, sample))) < 100_000


@pytest.mark.parametrize(
    "query", [referral_roots, linked_accounts, withdrawal_rejection_risk]
)
def test_hot_join_key_triggers_skew_join_optimization(
    skew_session, tmp_path, monkeypatch, query, plan_of
):
    def run_and_explain(df, *args):
        df.toArrow()
        plans.append(plan_of(df))
        return original_observed(df, *args)

    plans, original_observed = [], staging._observed
    monkeypatch.setattr(staging, "_observed", run_and_explain)
    monkeypatch.setattr(parallelism, "BROADCAST_ROWS", 0)
    skew_session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    skewed_keys = {n: 1 if n % 4 else n + 1 for n in range(2, 20_000)}
    folder = write_tables(
        tmp_path,
        users=[{"user_id": n, "phone": str(key)} for n, key in skewed_keys.items()],
        user_agents=[
            {"user_id": n, "inviter_user_id": skewed_keys.get(n)}
            for n in (1, *skewed_keys)
        ],
        ledger_entries=[
            make_ledger_entry(key, "withdrawals", f"2023-01-01 00:00:00.{n:06d}", n)
            for n, key in skewed_keys.items()
        ],
    )
    run_and_explain(query(skew_session, folder), {"rows": "count(*)"})
    assert any("skew=true" in plan for plan in plans)
