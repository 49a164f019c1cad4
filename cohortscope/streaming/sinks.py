"""Streaming sinks with exactly-once semantics across restarts.

Without a trigger ``interval``, a query processes all available data and stops. With one, such as
'1 minute', it keeps running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortscope.sources.tables import upsert


def _build_stream_writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def append_to(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append to a Parquet table. The sink's commit log hides files from uncommitted micro-batches."""
    return (
        _build_stream_writer(stream, checkpoint_dir, interval)
        .format("parquet")
        .start(table_dir)
    )


def upsert_into(
    stream: DataFrame,
    keys: Sequence[str],
    table_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the rows updated by each micro-batch. Read the table with ``sources.tables.read_keyed``.

    A batch replayed after a restart produces the same rows, so the upsert is idempotent.
    """
    writer = _build_stream_writer(stream, checkpoint_dir, interval).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, _: upsert(batch_df, table_dir, keys)
    ).start()
