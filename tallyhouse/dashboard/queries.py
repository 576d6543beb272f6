"""Dashboard query entry points that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dashboard import panels
from tallyhouse.functions.measures import as_money_total
from tallyhouse.plans.parallelism import union_all
from tallyhouse.plans.staging import output_folder
from tallyhouse.sources.store import Tables


def summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the headline totals for accounts, payments and wallet balances."""
    return panels.summary(Tables.open(spark, location))


def registrations_over_time(spark: SparkSession, location: str) -> DataFrame:
    """Count signups per day over the full history."""
    return panels.registrations_over_time(Tables.open(spark, location))


def top_cities(spark: SparkSession, location: str) -> DataFrame:
    """Return the 15 cities with the most accounts."""
    return panels.top_cities(Tables.open(spark, location))


def agent_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count accounts at each stage of the agent application."""
    return panels.agent_funnel(Tables.open(spark, location))


def balance_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Count accounts by balance bucket."""
    return panels.balance_distribution(Tables.open(spark, location))


def member_levels(spark: SparkSession, location: str) -> DataFrame:
    """Count accounts by membership level."""
    return panels.member_levels(Tables.open(spark, location))


def platform_split(spark: SparkSession, location: str) -> DataFrame:
    """Count accounts by signup platform."""
    return panels.platform_split(Tables.open(spark, location))


def channel_split(spark: SparkSession, location: str) -> DataFrame:
    """Count accounts by acquisition channel."""
    return panels.channel_split(Tables.open(spark, location))


def deposit_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Count accounts by lifetime deposit bucket."""
    return panels.deposit_distribution(Tables.open(spark, location))


def im_status(spark: SparkSession, location: str) -> DataFrame:
    """Count accounts by chat status."""
    return panels.im_status(Tables.open(spark, location))


def daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Count accounts by last-seen date, for the latest 30 such dates."""
    return panels.daily_active_users(Tables.open(spark, location))


def share_of_total(spark: SparkSession, location: str) -> DataFrame:
    """Return each platform, channel and chat status as an integer percentage of its chart's total."""
    return panels.share_of_total(Tables.open(spark, location))


def dashboard_refresh(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish all eleven panels from a single snapshot of the tables and return their metrics."""
    published = panels.publish_dashboard(
        Tables.open(spark, location), output_folder(spark, output)
    )
    panel_names = [panel.__name__ for panel in panels.PANELS]
    return union_all(
        _unpivot_panel(name, published.result(name)) for name in panel_names
    )


def _unpivot_panel(name: str, panel_df: DataFrame) -> DataFrame:
    """Reshape a panel to (panel, position, label, value). The summary is unpivoted to one row per column."""
    if "position" not in panel_df.columns:
        struct_exprs = (
            f"struct({i}, '{c}', {as_money_total(c)} AS value)"
            for i, c in enumerate(panel_df.columns, 1)
        )
        panel_df = panel_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
    return panel_df.toDF("position", "label", "value").selectExpr(
        f"'{name}' AS panel",
        "position",
        "CAST(label AS string) AS label",
        f"{as_money_total('value')} AS value",
    )
