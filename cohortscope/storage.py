"""Shared scratch space and atomically published outputs, on any Hadoop-compatible file system.

An output folder contains numbered versions (``v00001``, ``v00002``, ...). A version is committed once its
marker file exists, so readers never see partial results and a failed run leaves the previous version
intact. Publishing supersedes earlier versions but does not delete them; expiring them is left to the
storage retention policy. Scratch tables are deleted when their enclosing ``materialize_step`` finishes, or
otherwise when the application exits.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, nullcontext
from itertools import chain, cycle
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LISTING_THREADS = 8
_VERSION_PATTERN = re.compile(r"v(\d{5,})")
_STARTED = "_STARTED"
_REPLACES = "_PUBLISHED"
_APPENDS = "_APPENDED"

# Maps each thread id to the scratch folders created in each of its open ``releasing_scratch`` blocks, innermost last.
_open_scopes: dict[int, list[list[str]]] = {}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the scheme of the file system that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _iter_files(spark: SparkSession, path: str) -> Iterator:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        yield listing.next()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the path, length and modification time of every file at or under ``path``."""
    digest = 0
    for status in _iter_files(spark, path):
        entry = f"{status.getPath().toString()}\0{status.getLen()}\0{status.getModificationTime()}"
        digest ^= int.from_bytes(hashlib.sha256(entry.encode()).digest())
    return f"{digest:064x}"


def file_sizes(spark: SparkSession, root: str) -> dict[str, int]:
    """Return the size in bytes of each file at or under ``root`` by qualified path, listing each level in parallel."""
    fs, hadoop_path = _get_fs_and_path(spark, root)

    def list_entries(folder) -> list[tuple]:
        return [
            (status.getPath(), status.getLen() if status.isFile() else None)
            for status in fs.listStatus(folder)
        ]

    sizes, folders = {}, [hadoop_path]
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        while folders:
            entries = list(chain.from_iterable(pool.map(list_entries, folders)))
            sizes |= {
                path.toString(): size for path, size in entries if size is not None
            }
            folders = [path for path, size in entries if size is None]
    return sizes


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path, which may be on another file system."""
    copy_args = *_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, False, spark._jsc.hadoopConfiguration()
    )


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        fs.create(hadoop_path, False).close()
    except Exception as error:
        raise OSError(f"Cannot write {path}") from error


def require_input(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No input data at {path}")


def require_writable(spark: SparkSession, folder: str) -> None:
    """Raise ``OSError`` if a probe file cannot be created in ``folder``. Only the probe file is cleaned up."""
    probe_path = f"{folder}/_trial-{uuid.uuid4().hex}"
    _create_empty_file(spark, probe_path)
    fs, hadoop_path = _get_fs_and_path(spark, probe_path)
    fs.delete(hadoop_path, False)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = "file:" + tempfile.mkdtemp(prefix="cohortscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class IterationState:
    """Manage the state DataFrame of an iterative algorithm by caching it and checkpointing it periodically.

    Both truncate the query plan to a single node. Losing an executor recomputes the steps since the last checkpoint.
    """

    def __init__(self, steps_per_checkpoint: int = 10):
        self._is_due = cycle([False] * (steps_per_checkpoint - 1) + [True])
        self._cached = []

    def advance(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the current state. The previous state stays cached until the next step, as ``df`` reads from it."""
        self.close(keep=1)
        if next(self._is_due):
            return materialize(df)
        # Cache the RDD: a cached DataFrame would retain its full plan, including every earlier step's functions.
        self._cached.append(df._jdf.javaRDD().cache())
        spark = df.sparkSession
        return DataFrame(
            spark._jsparkSession.createDataFrame(self._cached[-1], df._jdf.schema()),
            spark,
        )

    def close(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist(False)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and register it for deletion when the application exits."""
    path = new_scratch_path(spark, label)
    if scopes := _open_scopes.get(get_ident()):
        scopes[-1].append(path)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)


def write_scratch_table(
    df: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    release_shuffles: bool = False,
) -> DataFrame:
    """Write ``df`` to a ``scratch_folder`` and return the written table.

    Unlike a checkpoint, the table is columnar and its size is known to the optimiser. With
    ``release_shuffles``, upstream shuffle files are deleted immediately instead of at a later garbage collection.
    """
    spark = df.sparkSession
    with scratch_folder(spark, label) as path, (
        _enable_shuffle_cleanup(spark) if release_shuffles else nullcontext()
    ):
        return save_table(df, path, partition_by)


def write_scratch_and_clean_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` with ``write_scratch_table`` and delete the shuffle files between it and its cached source.

    Unlike ``release_shuffles``, this does not change the session config, so other threads can run jobs concurrently.
    """
    spark, rdd = df.sparkSession, df._jdf.rdd()
    scratch_df = write_scratch_table(
        DataFrame(spark._jsparkSession.createDataFrame(rdd, df._jdf.schema()), spark),
        label,
    )
    rdd.cleanShuffleDependencies(True)
    return scratch_df


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block."""
    scopes = _open_scopes.setdefault(get_ident(), [])
    scopes.append([])
    try:
        yield
    finally:
        for path in scopes.pop():
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_step(
    step: Callable[[], DataFrame], label: str, release_shuffles: bool = False
) -> DataFrame:
    """Write the result of ``step`` to a scratch table, then delete the step's intermediate scratch folders."""
    spark = SparkSession.active()
    with scratch_folder(spark, label) as path, releasing_scratch(spark):
        result = step()
        with _enable_shuffle_cleanup(spark) if release_shuffles else nullcontext():
            return save_table(result, path)


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    matches = (
        _VERSION_PATTERN.fullmatch(status.getPath().getName())
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(int(match.group(1)) for match in matches if match)


def _version_path(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/v{number:05d}"


@contextmanager
def publish(spark: SparkSession, folder: str, append: bool = False) -> Iterator[str]:
    """Yield the path of a new version of ``folder``, and commit it if the block succeeds.

    The version replaces all earlier ones, or adds to them if ``append`` is set. An unwritable folder
    raises ``OSError`` before the block starts.
    """
    version = _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )
    _create_empty_file(spark, f"{version}/{_STARTED}")
    yield version
    _create_empty_file(spark, f"{version}/{_APPENDS if append else _REPLACES}")


def list_current_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the latest full snapshot of ``folder`` and all versions appended since, oldest first."""
    versions = []
    for number in reversed(_list_version_numbers(spark, folder)):
        version = _version_path(folder, number)
        if exists(spark, f"{version}/{_REPLACES}"):
            versions.append(version)
            break
        if exists(spark, f"{version}/{_APPENDS}"):
            versions.append(version)
    return versions[::-1]


def get_latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version of ``folder``."""
    versions = list_current_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return versions[-1]
