from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyhouse.plans.staging import shared_folder
from tallyhouse.schema import LEDGER, USERS, WALLETS
from tallyhouse.sources.store import Tables
from tests.support.inputs import make_ledger_entry
from tests.support.tables import make_df, collect_values, write_tables


@pytest.fixture
def tables(spark, tmp_path):
    ledger = [
        make_ledger_entry(1, "deposits", f"2024-01-0{day} 23:59:59", day)
        for day in (1, 2, 3)
    ]
    return Tables.open(
        spark,
        write_tables(
            tmp_path / "a site", users=[{"user_id": 1}], ledger_entries=ledger
        ),
    )


def user_ids(tables):
    return sorted(collect_values(tables.read(USERS), "user_id"))


def test_readers_have_snapshot_isolation(spark, tables):
    tables.publish(append={USERS: make_df(spark, USERS, [{"user_id": 2}])})
    assert user_ids(tables) == [1]
    assert user_ids(Tables.open(spark, tables.location)) == [1, 2]


def test_publish_is_atomic_on_failure(spark, tables):
    failing_df = tables.read(USERS).selectExpr(
        "CAST(raise_error('lost') AS bigint) AS user_id"
    )
    with pytest.raises(Exception, match="lost"):
        tables.publish(
            {USERS: make_df(spark, USERS, [{"user_id": 2}]), "other": failing_df}
        )
    assert user_ids(Tables.open(spark, tables.location)) == [1]


def test_publish_from_stale_version_is_rejected(spark, tables):
    tables.publish(notes={"by": "first"})
    with pytest.raises(FileExistsError):
        tables.publish(notes={"by": "second"})
    assert Tables.open(spark, tables.location).notes == {"by": "first"}


def test_overwrite_days_preserves_other_partitions(spark, tables):
    def overwrite_partitions(snapshot, *rows):
        return snapshot.publish(
            overwrite_days={LEDGER: make_df(spark, LEDGER, list(rows))}
        )

    first = overwrite_partitions(
        tables,
        make_ledger_entry(1, "deposits", "2024-01-02", 20),
        make_ledger_entry(1, "deposits", "2024-01-09", 90),
    )
    second = overwrite_partitions(
        first, make_ledger_entry(1, "deposits", "2024-01-09", 91)
    )
    assert sorted(collect_values(second.read(LEDGER), "amount")) == [1, 3, 20, 91]
    assert sorted(
        collect_values(
            second.read(LEDGER, [date(2024, 1, 2), date(2024, 1, 3)]), "amount"
        )
    ) == [3, 20]
    assert second.read(LEDGER, []).isEmpty()
    assert [Path(folder).name for folder in second.superseded_folders(keep=1)] == [
        "day=2024-01-09"
    ]
    assert second.superseded_folders(keep=2) == []

    compacted = second.compact(LEDGER)
    assert sorted(collect_values(compacted.read(LEDGER), "amount")) == [1, 3, 20, 91]
    assert [
        "day=2024-01-03" in file
        for file in compacted.read(LEDGER, [date(2024, 1, 3)]).inputFiles()
    ] == [True]


def test_working_copy_does_not_modify_source(spark, tables, tmp_path):
    files_before = sorted(tmp_path.rglob("*"))
    copy = Tables.working_copy(spark, tables.location).publish(
        {USERS: make_df(spark, USERS, [{"user_id": 5}])}
    )
    assert user_ids(copy) == [5]
    assert copy.read(LEDGER).count() == 3
    assert copy.superseded_folders(keep=1) == []
    assert sorted(tmp_path.rglob("*")) == files_before


def test_reading_missing_table_raises_unless_created(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        Tables.open(spark, str(tmp_path)).read(WALLETS)
    assert Tables.create(spark, str(tmp_path)).read(WALLETS).isEmpty()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
