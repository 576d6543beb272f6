"""Query entry points that run the models on a directory of tables.

Predictive models train on data before a cutoff and return their predictions for the period after
it alongside the actual outcomes. Models and results are published to `output`.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.models.anomalies import PERIOD_DAYS, rank_anomalies
from tallyhouse.models.churn import CHURN, churn_examples
from tallyhouse.models.first_deposit import FIRST_DEPOSIT, signup_examples
from tallyhouse.models.forecast import forecast_deposits
from tallyhouse.models.profiles import account_profiles
from tallyhouse.models.rejection_risk import REJECTION, withdrawal_examples
from tallyhouse.models.segments import segment_depositors
from tallyhouse.schema import DEVICES, LEDGER, USERS
from tallyhouse.sources.store import Tables, publish_result


def churn_prediction(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 1, 2),
) -> DataFrame:
    """Predict the probability that each depositor in the 30 days before `cutoff` makes no deposit in the next 30."""
    tables = Tables.open(spark, location)
    examples = churn_examples(tables.read(LEDGER), tables.read(USERS), cutoff)
    return CHURN.train_and_score(examples, Tables.results(spark, output))


def first_deposit_propensity(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    start: datetime = datetime(2023, 12, 1),
    end: datetime = datetime(2024, 1, 25),
) -> DataFrame:
    """Predict the probability that each account created in [`start`, `end`) deposits in its first week."""
    tables = Tables.open(spark, location)
    examples = signup_examples(tables.read(USERS), tables.read(LEDGER), start, end)
    return FIRST_DEPOSIT.train_and_score(examples, Tables.results(spark, output))


def withdrawal_rejection_risk(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Predict the rejection probability of each completed or rejected withdrawal from `cutoff` onward."""
    tables = Tables.open(spark, location)
    examples = withdrawal_examples(tables.read(LEDGER), _profiles(tables), cutoff)
    return REJECTION.train_and_score(examples, Tables.results(spark, output))


def deposit_forecast(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    start: date = date(2024, 1, 18),
) -> DataFrame:
    """Forecast each payment channel's daily deposit count for the two weeks from `start`."""
    forecasts = forecast_deposits(Tables.open(spark, location).read(LEDGER), start)
    return publish_result(forecasts, "deposit_forecasts", output)


def _profiles(tables: Tables) -> DataFrame:
    return account_profiles(tables.read(USERS), tables.read(DEVICES))
