"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.session import enable_skew_join_optimization
from tallyhouse.sources import filesystem


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset.

    Every job of several steps passes here before its first, so this also readies a caller's own session.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = filesystem.create_temp_folder(
            spark, tempfile.gettempdir(), "tallyhouse"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    enable_skew_join_optimization(spark)
    return checkpoint_dir


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a new temporary directory that lasts until the application exits."""
    return output or filesystem.create_temp_folder(
        spark, shared_folder(spark), "tallyhouse"
    )


def staged(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_with_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame with `staged` and collect small SQL aggregates as metrics in the same pass."""
    rows, observation = _observed(rows, measures)
    return staged(rows), observation.get


def stage_iteration(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize iteration state as Parquet and collect metrics like `stage_with_metrics`.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. After ten iterations
    of self-joins the estimate has millions of digits and planning takes minutes. Reading the state
    back from Parquet resets the estimate to the actual file size.
    """
    spark, (rows, observation) = rows.sparkSession, _observed(rows, measures)
    path = f"{output_folder(spark, None)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def _observed(
    rows: DataFrame, measures: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in measures.items())
        ),
        observation,
    )


def with_pushdown_barrier(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace each named column with its SQL expression and block predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the column's expression, which would repeat
    all parsing for parsed input. Filters on a generator's output are never pushed down.
    """
    struct_fields = ", ".join(f"{sql} AS _held_{name}" for name, sql in columns.items())
    return rows.selectExpr("*", f"inline(array(struct({struct_fields})))").selectExpr(
        *(
            f"_held_{name} AS {name}" if name in columns else name
            for name in rows.columns
        )
    )
