"""Helpers for materializing, saving and sampling the intermediate DataFrames of corpus jobs."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, pmod, struct, xxhash64

from tallyhouse.plans.staging import output_folder, shared_folder
from tallyhouse.sources.filesystem import create_text_file, read_text, scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A staged row can be several megabytes, so check page sizes after every row and keep row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Thread-local property holding the scratch folder of the active `materialize_and_clean_up` call.
_SCRATCH_FOLDER_CONF = "tallyhouse.scratchFolder"


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint folder, without creating it."""
    return f"{spark.sparkContext.getLocalProperty(_SCRATCH_FOLDER_CONF) or output_folder(spark, None)}/{uuid.uuid4().hex}"


def written(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back, so it is computed once and survives executor loss.

    Writes to the shared checkpoint folder unless a new `path` is given. Shuffle files are cleaned up
    immediately, so a job only needs enough disk for its largest step rather than for all steps.
    """
    spark = rows.sparkSession
    path = path or new_folder(spark)
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame with `written` and collect small SQL aggregates in the same pass."""
    observation = Observation()
    materialized_df = written(
        rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in metric_exprs.items())
        )
    )
    return materialized_df, observation.get


def materialize_and_clean_up(
    spark: SparkSession, steps: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Materialize the result of `steps` with `written`, then delete the intermediate tables it created."""
    path = path or new_folder(spark)
    with scratch_folder(spark, shared_folder(spark), "tallyhouse") as scratch_path:
        previous_scratch_path = spark.sparkContext.getLocalProperty(
            _SCRATCH_FOLDER_CONF
        )
        spark.sparkContext.setLocalProperty(_SCRATCH_FOLDER_CONF, scratch_path)
        try:
            return written(steps(), path)
        finally:
            spark.sparkContext.setLocalProperty(
                _SCRATCH_FOLDER_CONF, previous_scratch_path
            )


def save_with_model(rows: DataFrame, path: str, **model: Any) -> None:
    """Save a DataFrame and its small JSON model to a new folder. The model is written last, as a commit marker."""
    written(rows, f"{path}/rows")
    create_text_file(rows.sparkSession, f"{path}/model.json", json.dumps(model))


def load_with_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, Any]]:
    """Load the DataFrame and model saved by `save_with_model`."""
    model = json.loads(read_text(spark, f"{path}/model.json"))
    return spark.read.parquet(f"{path}/rows"), model


def pack_columns(rows: DataFrame, *excluded_columns: str) -> Column:
    """Pack all but the excluded columns into a struct to avoid name collisions with an operator's own columns."""
    return struct(
        *(
            f"`{name.replace('`', '``')}`"
            for name in rows.drop(*excluded_columns).columns
        )
    )


def bounded_sample(rows: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Sample up to `max_rows` rows, taking those with the lowest key hashes.

    Pre-filtering on the hash also bounds the number of rows sent to a single task.
    """
    hash_range = 1 << 62
    key_hash = pmod(xxhash64(*key_columns), lit(hash_range))
    fraction = min(1.0, (2 * max_rows + 100) / max(rows.count(), 1))
    return (
        rows.filter(key_hash <= int(fraction * hash_range))
        .orderBy(key_hash)
        .limit(max_rows)
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
