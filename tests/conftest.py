"""Shared Spark session and test data fixtures."""

import os
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortscope.session import session_builder
from tests.odd_rows import EDGE_CASE_ROWS

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = "-Xms3g -Xmn512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("cohortscope-tests")
        .master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.executorEnv.NUMPY_MADVISE_HUGEPAGE", "0")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def rings():
    """Return a dataset that is not linearly separable: cases form a noisy ring around the controls."""
    rng = np.random.default_rng(0)
    y = (rng.random(1500) < 0.3).astype(int)
    points = (1 + y + rng.normal(0, 0.25, len(y))) * np.exp(
        2j * np.pi * rng.random(len(y))
    )
    ids = np.arange(len(y))
    return pd.DataFrame(
        {
            "id": ids,
            "a": points.real,
            "b": points.imag,
            "flat": 1.0,
            "y": y,
            "fold": ids % 3,
        }
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "600")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def mount(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only the Hadoop FileSystem API can open."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"
