"""Stream input files from a landing zone."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from hazeline.sources.tables import Table, to_ddl

#: Returns the as-of time for a micro-batch.
Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time. This is the clock used by live streams."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class Inbox:
    """A directory where Parquet files land under ``<table>.parquet``, and the checkpoint of one stream reading it.

    Without an ``interval``, the stream processes the available files and stops. When restarted with the
    same ``checkpoint``, it resumes where it left off.

    Spark tracks every processed file in the checkpoint. All other state is in the warehouse, so a stream that
    has caught up can switch to a new directory and checkpoint to keep that file log bounded.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int = 1_000

    def read(self, table: Table) -> DataFrame:
        """Read a table's incoming files as a stream. The path is a glob, so it can also match a single file."""
        reader = self.spark.readStream.schema(to_ddl(table.types)).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.folder}/{{{table.name}}}.parquet"
        )

    def start(
        self, df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch. A failed batch is replayed on restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )
        return writer.foreachBatch(lambda batch, _: process_batch(batch)).start()

    def start_ticking(
        self, df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Like ``start``, but a heartbeat forces a micro-batch on every trigger, empty if no files have arrived."""
        heartbeat = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        combined_df = df.unionByName(
            heartbeat.select(lit(True).alias("_tick")), allowMissingColumns=True
        )
        return self.start(
            combined_df,
            lambda batch: process_batch(batch.filter("_tick IS NULL").drop("_tick")),
        )


def run_until_caught_up(start_query: Callable[[], StreamingQuery]) -> None:
    """Run a self-terminating query, restarting it from its checkpoint until it finds no new files."""
    while True:
        query = start_query()
        query.awaitTermination()
        if not any(map(_has_new_files, query.recentProgress)):
            return


def await_idle_batch(query: StreamingQuery) -> None:
    """Block until a query with a heartbeat completes a batch that started after this call and had no new files."""
    in_flight_batch_id = None
    while query.isActive:
        if progress := query.lastProgress:
            in_flight_batch_id = (
                progress.batchId + 1
                if in_flight_batch_id is None
                else in_flight_batch_id
            )
            if progress.batchId > in_flight_batch_id and not _has_new_files(progress):
                return
        time.sleep(0.05)
    raise query.exception() or RuntimeError("the stream was stopped")


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 5) -> None:
    """Stop a query between micro-batches, or on timeout. Interrupting a batch is safe but floods the log."""
    deadline = time.monotonic() + timeout_seconds
    while query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(0.01)
    query.stop()


def _has_new_files(progress: StreamingQueryProgress) -> bool:
    file_sources = [
        source
        for source in progress.sources
        if source.description.startswith("FileStreamSource")
    ]
    return any(source.startOffset != source.endOffset for source in file_sources)
