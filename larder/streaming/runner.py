"""Shared streaming utilities: file sources, deduplication, checkpointing and upsert sinks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larder.session import default_settings
from larder.sources.store import StoredTable
from larder.sources.tables import stream_table

# Deduplication state is unbounded, so keep it on disk in RocksDB and upload only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops. Set ``poll_every`` (e.g.
    '1 minute') to keep it running. There is no watermark: every ID stays in state, so late rows
    are never dropped.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def once_each(self, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate redelivered rows by ``key``.

        Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task, so each Arrow
        batch is deduplicated first to avoid skew from bursts of redeliveries. This blocks predicate
        and projection pushdown, so filter rows and select columns before calling it.
        """

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

        return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])

    def run(self, spark: SparkSession, writer: DataStreamWriter, location: str) -> None:
        """Run the query that writes to ``location``, resuming from its checkpoint."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        with default_settings(spark, STATE_SETTINGS):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{location}_checkpoint"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(
        self,
        aggregated_df: DataFrame,
        location: str,
        keys: list[str],
        part: Column | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregation into a stored table and return the table's contents.

        Each micro-batch contains the full totals for its updated keys, so replays are idempotent.
        """
        table = StoredTable(
            aggregated_df.sparkSession, location, keys, part=part, sole_writer=True
        )
        writer = aggregated_df.writeStream.outputMode("update")
        self.run(
            table.spark,
            writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
            location,
        )
        return table.read(empty_as=aggregated_df.schema)


DEFAULT_SETTINGS = StreamSettings()
