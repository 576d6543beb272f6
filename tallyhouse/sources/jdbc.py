"""Parallel JDBC reads and writes of the declared tables in a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import Table


@dataclass(frozen=True)
class Database:
    """A database whose JDBC driver is on Spark's classpath.

    `options` are Spark JDBC options, such as `user` and `password`. `connections` caps the number
    of concurrent connections per table. Disable `declares_limits` for databases, such as Derby,
    where Spark cannot write nulls to VARCHAR columns.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    declares_limits: bool = True

    def write(self, table: Table, rows: DataFrame) -> None:
        """Create the table with its declared VARCHAR lengths and load `rows`. Fails if it already exists."""
        column_types = ", ".join(
            f"{f.name} VARCHAR({f.limit})" for f in table.fields if f.limit
        )
        options = {"numPartitions": str(self.connections)}
        options |= (
            {"createTableColumnTypes": column_types}
            if column_types and self.declares_limits
            else {}
        )
        writer = rows.selectExpr(*table.columns).write.options(
            **options | dict(self.options)
        )
        writer.jdbc(self.url, table.name, mode="errorifexists")

    def read(self, table: Table) -> DataFrame:
        """Read the table, partitioned by `user_id` range, and cast it to its declared schema."""
        bounds = self._load(query=self._bounds_query(table)).first()
        df = self._load(
            dbtable=table.name,
            partitionColumn="user_id",
            lowerBound=str(bounds[0] or 0),
            upperBound=str(bounds[1] or 0),
            numPartitions=str(self.connections),
        )
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in table.fields)
        )

    def _bounds_query(self, table: Table) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        quoted_column = dialects.get(self.url).quoteIdentifier("user_id")
        return f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table.name}"

    def _load(self, **options: str) -> DataFrame:
        defaults = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        return (
            self.spark.read.format("jdbc")
            .options(**defaults | dict(self.options) | options)
            .load()
        )
