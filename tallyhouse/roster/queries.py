"""Query entry points for running roster jobs on a directory of tables.

Jobs treat `location` as read-only and publish any writes to `output`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.accounts.view import account_view
from tallyhouse.plans.parallelism import spread
from tallyhouse.plans.staging import staged
from tallyhouse.roster import audit
from tallyhouse.roster.loading import LOADED, import_workbooks, load_rows
from tallyhouse.schema import LANDED_FILES, ROSTER_ROWS
from tallyhouse.sources.store import Tables


def roster_import(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load all uploaded roster workbooks and return the resulting account view."""
    tables = Tables.working_copy(spark, location, output)
    return account_view(
        import_workbooks(tables, tables.read(LANDED_FILES).filter("feed = 'roster'"))
    )


def roster_import_resume(
    spark: SparkSession, location: str, output: str | None = None, overlap: int = 50
) -> DataFrame:
    """Load the roster in two halves and return each inserted row with its run number.

    The second run reopens the tables and starts `overlap` rows early, simulating an operator
    resuming an interrupted load without knowing exactly where it stopped.
    """
    tables = Tables.working_copy(spark, location, output)
    roster_df = tables.read(ROSTER_ROWS)
    midpoint = 1 + (roster_df.selectExpr("max(row_no)").first()[0] or 0) // 2
    load_rows(tables, roster_df, end=midpoint)
    resumed_tables = load_rows(
        Tables.open(spark, tables.location), roster_df, start=max(midpoint - overlap, 0)
    )
    return resumed_tables.read(LOADED).select("target", "user_id", "row_no", "run")


def roster_cell_quality(spark: SparkSession, location: str) -> DataFrame:
    """Count the values in each roster column that cleansing would discard or truncate."""
    return audit.cell_quality(_read_roster_rows(spark, location))


def roster_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return stored values that differ from the roster."""
    return audit.drift(Tables.open(spark, location), _read_roster_rows(spark, location))


def _read_roster_rows(spark: SparkSession, location: str) -> DataFrame:
    return spread(Tables.open(spark, location).read(ROSTER_ROWS), "row_no")
