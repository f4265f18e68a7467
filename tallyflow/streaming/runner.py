"""Shared helpers for starting streaming queries and processing micro-batches.

Every job takes a ``period``: a trigger interval such as ``"10 seconds"``, or ``AVAILABLE_NOW`` to
process all available data and then stop. Each job has its own checkpoint and resumes from it when
restarted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyflow.operators.messages import accepted, rejected
from tallyflow.session import cached, run_concurrently
from tallyflow.sources.results import ResultTable
from tallyflow.sources.stores import ParquetStore

TriggerInterval = str | None
AVAILABLE_NOW: TriggerInterval = None
EVERY_SECOND: TriggerInterval = "1 second"


def start_stream(
    writer: DataStreamWriter, checkpoint: str, period: TriggerInterval
) -> StreamingQuery:
    """Start ``writer``, resuming from ``checkpoint`` if it exists."""
    trigger = (
        {"availableNow": True}
        if period is AVAILABLE_NOW
        else {"processingTime": period}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    period: TriggerInterval,
) -> StreamingQuery:
    """Call ``handler`` with each batch and its ID. The last batch is replayed after a failure."""
    return start_stream(stream_df.writeStream.foreachBatch(handler), checkpoint, period)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all ``queries`` terminate. If one fails, stop the others and raise."""
    try:
        while running := [
            query for query in queries if not query.awaitTermination(0.001)
        ]:
            running[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()


def get_batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a label for the current batch, stable across replays and unique across queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


def consume_messages(
    validated_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    columns: Sequence[str],
    quarantine: ParquetStore,
    checkpoint: str,
    period: TriggerInterval,
    cache: bool = True,
) -> StreamingQuery:
    """Pass the ``columns`` of each batch's accepted messages to ``handler``; quarantine the rest.

    With ``cache``, each message is fetched and parsed only once. Use it for batches of bounded size.
    """
    quarantine.create(validated_df.sparkSession)
    quarantine_only_columns = (
        when(isnotnull("reason"), col(name)).alias(name)
        for name in quarantine.columns
        if name not in columns
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if cache else nullcontext():
            run_concurrently(
                batch_df.sparkSession,
                lambda: handler(accepted(batch_df).select(*columns), batch_id),
                lambda: quarantine.append(
                    rejected(batch_df), get_batch_label(batch_df, batch_id)
                ),
            )

    return for_each_batch(
        validated_df.select(*columns, *quarantine_only_columns),
        route_batch,
        checkpoint,
        period,
    )


class LiveTable:
    """A result table maintained by a streaming query, stored with its checkpoint in one directory."""

    def __init__(self, spark: SparkSession, base_dir: str, keys: Sequence[str]) -> None:
        self.spark, self.folder = spark, base_dir
        self.checkpoint = f"{base_dir}/checkpoint"
        self.table = ResultTable(spark, f"{base_dir}/table", keys)

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch, whether or not the query is running."""
        return self.table.read()

    def _follow(
        self, aggregated_df: DataFrame, period: TriggerInterval
    ) -> StreamingQuery:
        """Upsert the groups of a streaming aggregation as they change in Spark's state store."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if self.table.version() == batch_id:
                # This batch is already committed, but it must still run to advance the state store.
                updates_df.write.save(format="noop", mode="append")
            else:
                self.table.upsert(updates_df, batch_id)

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        return start_stream(writer, self.checkpoint, period)
