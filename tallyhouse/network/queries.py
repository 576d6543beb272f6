"""Query entry points for account relationships over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.network.referrals import direct_invitees, downlines, invitation_roots
from tallyhouse.network.shared_identity import linked_groups
from tallyhouse.network.teams import team_totals
from tallyhouse.schema import AGENTS, DEVICES, FINANCIALS, USERS
from tallyhouse.sources.store import Tables


def user_referrals(
    spark: SparkSession, location: str, inviter_user_id: int | None = None
) -> DataFrame:
    """List each inviter's direct invitees, newest first, with their deposits and balance."""
    return direct_invitees(Tables.open(spark, location), inviter_user_id)


def referral_roots(spark: SparkSession, location: str) -> DataFrame:
    """Trace each account to its root inviter, or to the cycle that its referral chain reaches."""
    return invitation_roots(Tables.open(spark, location).read(AGENTS))


def referral_downline(spark: SparkSession, location: str) -> DataFrame:
    """Return the size, depth and total deposits of each inviter's full downline."""
    tables = Tables.open(spark, location)
    return downlines(tables.read(AGENTS), tables.read(FINANCIALS))


def agent_team_totals(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate each upline's team and its financial totals at each level of the sales hierarchy."""
    tables = Tables.open(spark, location)
    return team_totals(tables.read(AGENTS), tables.read(FINANCIALS))


def linked_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Find groups of accounts linked by a shared phone or device, directly or transitively."""
    tables = Tables.open(spark, location)
    return linked_groups(tables.read(USERS), tables.read(DEVICES))
