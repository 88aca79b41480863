"""Base class for streaming jobs, providing checkpointing, a micro-batch journal and derived tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ownerline.schemas import Schema
from ownerline.session import prepare_session
from ownerline.sources.ledger import Ledger

BATCHES_PER_COMPACTION = 50


class StreamJob(ABC):
    """A streaming query that writes its results to tables under one directory.

    Each micro-batch of the prepared stream is committed to the job's ``journal``, and the other tables are derived
    from that commit. Commits are numbered by batch ID, so replaying a micro-batch after a restart is idempotent.
    No job sets a watermark, so late data is never dropped.
    """

    journal: Ledger

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = folder
        self._tables: list[Ledger] = []

    def table(
        self, name: str, schema: Schema, keys: list[str] | None = None, **layout_options
    ) -> Ledger:
        """Register and return a table. ``layout_options`` are passed to ``Ledger`` to enable lookups without a full scan."""
        self._tables.append(
            Ledger(self.spark, f"{self.folder}/{name}", schema, keys, **layout_options)
        )
        return self._tables[-1]

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows are committed to the journal."""

    def derive(self, batch: DataFrame, number: int) -> None:
        """Update the derived tables from one micro-batch of the journal."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to Spark, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def _store(self, batch: DataFrame, number: int) -> None:
        if number < self.journal.next_number():
            # A replayed micro-batch is not rewritten, but must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
        self.derive(self.journal.commit(batch, number), number)
        if (number + 1) % BATCHES_PER_COMPACTION == 0:
            for table in self._tables:
                table.compact(beyond=BATCHES_PER_COMPACTION - 1)
