"""Landing directory for raw records, partitioned by feed, package and day to keep single-day exports cheap."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, xxhash64

from tallyhouse.defaults import PACKAGE_ID
from tallyhouse.operators.ordering import row_number, running
from tallyhouse.plans.parallelism import default_parallelism, has_few_splits
from tallyhouse.schema import FEED_RECORDS, FEEDS
from tallyhouse.sources import filesystem
from tallyhouse.sources.store import create_empty_df

_PARTITION_COLUMNS = ("feed", "package_id", "query_day")
# If a `seq` has more duplicates than this, deduplicate before the shuffle to avoid a skewed task.
_MAX_DUPLICATES = 10_000


def land_records(records: DataFrame, landing_path: str) -> None:
    """Append records to the landing directory, writing each `seq` once even if it is redelivered.

    A duplicate belongs to the same partition as its original, so only the target partitions are checked.
    """
    spark, existing_paths = records.sparkSession, []
    if any(
        name.startswith("feed=") for name in filesystem.list_names(spark, landing_path)
    ):
        partitions = (
            records.selectExpr("feed", "package_id", "string(query_day)")
            .distinct()
            .collect()
        )
        existing_paths = [
            path
            for partition in partitions
            if filesystem.exists(
                spark, path := _get_partition_path(landing_path, *partition)
            )
        ]
    # Small writes are dominated by the cost of opening many files, so distribute them across all cores.
    num_tasks = default_parallelism(spark) if has_few_splits(records) else None
    if existing_paths or _has_anomalous_duplicates(records):
        new_df = records.dropDuplicates(["seq"])
        if existing_paths:
            new_df = new_df.join(
                spark.read.schema("seq bigint").parquet(*existing_paths),
                "seq",
                "left_anti",
            )
        # Rebalancing keeps the file count per partition low while letting several tasks write a large partition.
        new_df = (
            new_df.repartition(num_tasks, *_PARTITION_COLUMNS)
            if num_tasks
            else new_df.hint("rebalance", *_PARTITION_COLUMNS)
        )
    else:
        # Empty and null `feed` values share a partition directory, so they must sort together.
        new_df = records.withColumn("feed", expr("nullif(feed, '')"))
        # Range partitioning sets the file layout and co-locates duplicates, so one shuffle is enough.
        # Ranges are uneven and each is sorted by a single task, so use two per split for large inputs.
        num_ranges = num_tasks or 2 * records.rdd.getNumPartitions()
        new_df = new_df.repartitionByRange(
            num_ranges, *_PARTITION_COLUMNS, "seq"
        ).dropDuplicates([*_PARTITION_COLUMNS, "seq"])
    new_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(landing_path, mode="append")


def _has_anomalous_duplicates(records: DataFrame) -> bool:
    """Check whether any `seq` spans multiple partitions or has too many duplicates. Reads only key columns."""
    partition_hash = xxhash64(*_PARTITION_COLUMNS, *map(isnull, _PARTITION_COLUMNS))
    is_anomalous = (F.min(partition_hash) != F.max(partition_hash)) | (
        count("*") > _MAX_DUPLICATES
    )
    return (
        not records.groupBy("seq")
        .agg(is_anomalous.alias("is_odd"))
        .filter("is_odd")
        .isEmpty()
    )


def scan_day(
    spark: SparkSession,
    landing_path: str,
    feed: str,
    day: date,
    package_id: int = PACKAGE_ID,
    max_rows: int | None = None,
) -> DataFrame:
    """Read one feed's records for one day, with their `position` in arrival order.

    Only that day's partition is listed and read. The result is empty if the partition does not exist.
    """
    if feed not in FEEDS:
        raise ValueError(f"the feeds are {', '.join(FEEDS)}, not {feed!r}")
    partition_path = _get_partition_path(
        landing_path, feed, package_id, day.isoformat()
    )
    if filesystem.exists(spark, partition_path):
        records = spark.read.schema(FEED_RECORDS.ddl).parquet(partition_path)
    else:
        records = create_empty_df(spark, FEED_RECORDS)
    ordered_df = running(
        records.select("seq", "fetched_at", "record"),
        [],
        ["seq"],
        position=row_number(),
    )
    ordered_df = ordered_df.select("seq", "position", "fetched_at", "record")
    return (
        ordered_df
        if max_rows is None
        else ordered_df.filter(f"position <= {int(max_rows)}")
    )


def _get_partition_path(landing_path: str, feed: str, package_id: int, day: str) -> str:
    return f"{landing_path}/feed={feed}/package_id={package_id}/query_day={day}"
