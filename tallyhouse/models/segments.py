"""Depositor segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from tallyhouse.functions.measures import day_of, money_sum
from tallyhouse.functions.sql_text import literal
from tallyhouse.payments.entries import COMPLETED_DEPOSIT
from tallyhouse.plans.staging import stage_with_metrics
from tallyhouse.sources.store import Tables

SEGMENTS = 5
MEASURES = ("recency_days", "frequency", "amount")

_SEED = 1


def segment_depositors(
    ledger: DataFrame, as_of: datetime, output: Tables, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster depositors with k-means, and publish the centroids and each depositor's `segment`.

    The features are long-tailed, so they are log-transformed and standardized before clustering.
    Segments are numbered from 0 in ascending order of centroid amount.
    """
    depositors, metrics = stage_with_metrics(
        ledger.filter(
            f"{COMPLETED_DEPOSIT} AND amount > 0 AND create_time < {literal(as_of)}"
        )
        .groupBy("user_id")
        .agg(
            expr(
                f"datediff({literal(as_of.date())}, {day_of('max(create_time)')}) AS recency_days"
            ),
            expr("count(*) AS frequency"),
            expr(f"{money_sum('amount')} AS amount"),
        ),
        count="count(*)",
        means=f"array({', '.join(f'coalesce(avg(log1p({name})), 0)' for name in MEASURES)})",
        spreads=f"array({', '.join(f'coalesce(stddev_pop(log1p({name})), 0)' for name in MEASURES)})",
    )
    feature_stats = list(zip(MEASURES, metrics["means"], metrics["spreads"]))
    scaled_exprs = [
        f"(log1p({name}) - {mean}D) / {stddev}D" if stddev else "0D"
        for name, mean, stddev in feature_stats
    ]

    centroids = [[0.0] * len(MEASURES)]
    if metrics["count"]:
        features = depositors.select(
            array_to_vector(array(*map(expr, scaled_exprs))).alias("features")
        )
        model = KMeans(k=num_segments, seed=_SEED, maxIter=50, tol=0.02).fit(features)
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()),
            key=lambda c: c[::-1],
        )

    distances = (
        " + ".join(f"pow({x} - ({c}D), 2)" for x, c in zip(scaled_exprs, centroid))
        for centroid in centroids
    )
    nearest_segment = (
        "CAST(array_position(distances, array_min(distances)) - 1 AS int) AS segment"
    )
    with_distances = depositors.selectExpr(
        "*", f"array({', '.join(distances)}) AS distances"
    )
    values_sql = ", ".join(
        f"({segment}, '{name}', {coordinate}D, expm1({mean + coordinate * stddev}D), {mean}D, {stddev}D)"
        for segment, centroid in enumerate(centroids)
        for coordinate, (name, mean, stddev) in zip(centroid, feature_stats)
    )
    results = {
        "player_segments": with_distances.selectExpr(
            *depositors.columns, nearest_segment
        ),
        "segment_centres": output.spark.sql(f"VALUES {values_sql}")
        .toDF(
            "segment",
            "measure",
            "coordinate",
            "typical_value",
            "log_mean",
            "log_spread",
        )
        .coalesce(1),
    }
    return output.publish(results).result("player_segments")
