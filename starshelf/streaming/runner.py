"""Runs streaming jobs that persist their state in tables.

Results must not depend on input order or batch boundaries, even with arbitrarily late data. A
watermark would drop late rows, and a state store without one would grow unbounded. Instead, each
micro-batch commits its changes to tables under a label that makes replays idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starshelf.sources.scratch import scratch_scope
from starshelf.sources.tables import Table

# Prevents a backlog from being processed as one oversized micro-batch.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": 16 * 2**30}


def read_feed(
    spark: SparkSession, table: Table, data_dir: str, **options: object
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream."""
    reader = spark.readStream.schema(table.schema).options(
        **(options or DEFAULT_BATCH_LIMIT)
    )
    # Use a glob so the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``."""

    name: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.folder = f"{root}/streams/{self.name}"

    @abstractmethod
    def process(self, batch: DataFrame, batch_label: str) -> None:
        """Commit one micro-batch. Must be idempotent, including after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``).

        Without an interval, process the currently available input and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, f"{self.name}-{batch_id}")
