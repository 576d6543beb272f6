"""Built-in account maintenance queries over a folder of tables.

Queries that edit accounts leave `location` unchanged and publish the edited tables to `output`.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyhouse.accounts.erasure import (
    erase_deleted_account_pii,
    get_rows_after_erasure,
)
from tallyhouse.accounts.export import export_accounts, read_export
from tallyhouse.accounts.followups import get_due_followups
from tallyhouse.accounts.history import EDIT_HISTORY
from tallyhouse.accounts.view import get_account_details, account_view
from tallyhouse.plans.parallelism import prepare_skew_join_lookup, spread, union_all
from tallyhouse.plans.staging import output_folder
from tallyhouse.schema import (
    ACCOUNT_REQUESTS,
    ACCOUNT_TABLES,
    ACCOUNT_VIEW,
    AGENTS,
    FEED_RECORDS,
    LANDED_FILES,
    USERS,
)
from tallyhouse.sources.store import Tables

# Default searches and filters, used when the caller provides none.
SAVED_SEARCH_TERMS = ("KALO", "a_r", "555%777", "ŽÓR", r"n\_", r"\%")
SAVED_LISTS = {}
SAVED_COUNTS = {}


def user_detail(spark: SparkSession, location: str) -> DataFrame:
    """Return the full stored record of every account referenced by a pending staff request."""
    tables = Tables.open(spark, location)
    return get_account_details(tables, tables.read(ACCOUNT_REQUESTS))


def erase_deleted_accounts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Erase deleted accounts' PII from the ledgers, wallets and raw records, and return all rows as written."""
    tables = Tables.working_copy(spark, location, output)
    return get_rows_after_erasure(
        erase_deleted_account_pii(
            tables, tables.read(ACCOUNT_REQUESTS), tables.read(FEED_RECORDS)
        )
    )


def user_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export every account to workbooks at `output`, and return the workbook contents."""
    return read_export(
        export_accounts(Tables.open(spark, location), output_folder(spark, output))
    )
