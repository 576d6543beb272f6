"""Run a Structured Streaming job over a directory of incoming Parquet files.

All stream state lives in the published tables. Feeds can correct payments of any age, so no
watermark could safely evict a key, and state of that size is better kept in tables partitioned by
day than in a state store.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schema import FEED_RECORDS, Table
from tallyhouse.sources.store import Tables

SYNC_INTERVAL = "20 minutes"

# Maximum attempts per batch. A batch is retried on the latest tables if another job published first.
_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class Stream:
    """A streaming job over rows of `source`.

    `step` takes the current tables and a micro-batch, and publishes the next version. The batch ID
    is committed with that version, so a batch that Spark replays after a restart is skipped.
    `afterwards` runs after every batch, including skipped ones. A backlog is processed in batches
    of `max_files_per_batch` files, or in a single batch if that is not set.
    """

    name: str
    step: Callable[[Tables, DataFrame], Tables]
    source: Table = FEED_RECORDS
    afterwards: Callable[[Tables], object] | None = None
    max_files_per_batch: int | None = None

    def start(
        self, tables: Tables, input_path: str, every: str | None = SYNC_INTERVAL
    ) -> StreamingQuery:
        """Stream `input_path` with trigger interval `every`; if None, process the available input and stop.

        The checkpoint is stored alongside the tables, so a restarted stream resumes where it stopped.
        """
        reader = tables.spark.readStream.schema(self.source.ddl)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # Raise maxFileAge so old files are not skipped, and use a glob so the path can be a single file.
        parent_dir, _, basename = input_path.rstrip("/").rpartition("/")
        stream_df = reader.option("maxFileAge", "36500d").parquet(
            f"{parent_dir or '.'}/{{{basename}}}"
        )

        writer = stream_df.writeStream.foreachBatch(
            lambda batch, batch_id: self._apply(tables.location, batch, batch_id)
        )
        writer = writer.option(
            "checkpointLocation", f"{tables.location}/_streams/{self.name}"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def run_once(self, tables: Tables, input_path: str) -> Tables:
        """Process all available input and return the updated tables."""
        self.start(tables, input_path, every=None).awaitTermination()
        return Tables.open(tables.spark, tables.location)

    def _apply(
        self,
        location: str,
        batch: DataFrame,
        batch_id: int,
        attempts_left: int = _MAX_ATTEMPTS,
    ) -> None:
        tables = Tables.open(batch.sparkSession, location)
        note_key = f"last_batch_of_{self.name}"
        # Resetting the checkpoint restarts batch IDs at 0, but also assigns a new query ID.
        idempotency_key = f"{tables.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        if tables.notes.get(note_key) != idempotency_key:
            try:
                tables = self.step(
                    replace(tables, notes={**tables.notes, note_key: idempotency_key}),
                    batch,
                )
            except FileExistsError:
                if attempts_left == 1:
                    raise
                return self._apply(location, batch, batch_id, attempts_left - 1)
        if self.afterwards:
            self.afterwards(tables)
