"""Query entry points for running data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.staging import output_folder
from tallyhouse.quality.constraints import violation_counts, violations
from tallyhouse.quality.copies import column_profiles, copy_tables
from tallyhouse.schema import ROSTER_ROWS
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.store import Tables, publish_result


def integrity_check(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Check keys and referential integrity, write the violating keys and return counts per rule."""
    tables = Tables.open(spark, location)
    roster_df = tables.read(ROSTER_ROWS)
    violations_df = publish_result(violations(tables, roster_df), "violations", output)
    return violation_counts(tables, roster_df, violations_df)


def table_io(
    spark: SparkSession, location: str, output: str | Database | None = None
) -> DataFrame:
    """Copy the typed tables to a directory or database, read them back and profile every column."""
    target = output or output_folder(spark, None)
    return column_profiles(copy_tables(Tables.open(spark, location), target))
