"""Read tables from a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.catalog import read_table, table_path
from cohortscope.storage import size_in_bytes

# Spark does not create input splits smaller than this, although 1 MB of text is enough work for a task.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small for the scan to use every core."""
    docs_df = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        size_in_bytes(spark, table_path(data_dir, "documents"))
        < n_cores * _MIN_SPLIT_BYTES
    )
    return docs_df.repartition(n_cores) if is_small else docs_df
