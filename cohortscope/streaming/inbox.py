"""Stream Parquet files from a landing folder (the inbox), and replay stored tables through it."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_inbox(
    spark: SparkSession, folder: str, schema: StructType, max_batch_bytes: int = 2**36
) -> DataFrame:
    """Stream Parquet files from ``folder``, with a soft limit of ``max_batch_bytes`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(folder)
    )


def split_by_arrival(df: DataFrame, arrival_col: Column, parts: int) -> list[DataFrame]:
    """Split all rows of ``df`` into consecutive ranges of ``arrival_col``, a non-null numeric or time column."""
    min_value, max_value = df.select(F.min(arrival_col), F.max(arrival_col)).first()
    if min_value is None:
        return [df]
    data_type = df.select(arrival_col).schema[0].dataType
    boundary_conditions = [
        arrival_col
        > lit(str(min_value + (max_value - min_value) * part // parts)).cast(data_type)
        for part in range(1, parts)
    ]
    return [
        df.where(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(
            [lit(True), *boundary_conditions, lit(False)]
        )
    ]


def replay(
    df: DataFrame,
    arrival_col: str,
    inbox_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Backfill a streaming job from a stored table.

    Rows are written to the inbox in batches, ordered by ``arrival_col``. After each batch the query starts,
    resumes from its checkpoint, and stops once it has caught up, as a scheduled run would.
    """
    for batch_df in split_by_arrival(df, col(arrival_col), n_batches):
        batch_df.write.mode("append").parquet(inbox_dir)
        start_query(
            read_inbox(df.sparkSession, inbox_dir, df.schema)
        ).awaitTermination()
