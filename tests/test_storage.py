"""Test versioned publishing, keyed table upserts and streaming job recovery."""

from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from cohortscope import storage
from cohortscope.catalog import read_table
from cohortscope.sources import tables
from cohortscope.streaming import monitors, sinks
from cohortscope.streaming.inbox import read_inbox
from tests.helpers import assert_same_rows


def test_failed_publish_keeps_previous_version_current(spark, out):
    with storage.publish(spark, out) as initial:
        pass
    with pytest.raises(ZeroDivisionError), storage.publish(spark, out):
        raise ZeroDivisionError
    assert storage.list_current_versions(spark, out) == [initial]
    with storage.publish(spark, out) as replacement:
        assert storage.get_latest_version(spark, out) == initial
    with storage.publish(spark, out, append=True) as appended:
        pass
    assert storage.list_current_versions(spark, out) == [
        replacement,
        appended,
    ] and storage.exists(spark, initial)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert storage.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(yarn_session)


def test_materialize_step_cleans_up_only_its_own_scratch_tables(spark):
    source_df = storage.write_scratch_table(spark.range(3), "before")
    inner_dfs = []

    def run_step():
        inner_dfs.append(
            storage.materialize_step(lambda: source_df.union(source_df), "inner")
        )
        return inner_dfs[0].distinct()

    outer_df = storage.materialize_step(run_step, "outer")
    assert [
        storage.exists(spark, df.inputFiles()[0])
        for df in (source_df, *inner_dfs, outer_df)
    ] == [True, False, True]
    assert outer_df.count() == 3


def test_iteration_state_checkpoints_periodically_and_recovers_from_cache_loss(spark):
    state = storage.IterationState(steps_per_checkpoint=3)
    df = spark.range(4, numPartitions=1)
    checkpointed = []
    for _ in range(5):
        df = state.advance(df.selectExpr("2 * id AS id"))
        checkpointed.append(df._jdf.logicalPlan().rdd().isCheckpointed())
    state.close()
    assert checkpointed == [False, False, True, False, False] and df.collect() == [
        (0,),
        (32,),
        (64,),
        (96,),
    ]


def test_upserts_keep_latest_row_per_key_across_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "MAX_VERSIONS", 2)
    for changes in (
        [("a", 1), (None, 1)],
        [("a", 2), ("b", 2)],
        [(None, 3)],
        [("b", 4)],
    ):
        tables.upsert(
            spark.createDataFrame(changes, "key string, amount int").coalesce(1),
            out,
            ["key"],
        )
    assert dict(tables.read_keyed(spark, out, ["key"]).collect()) == {
        "a": 2,
        "b": 4,
        None: 3,
    }
    assert len(storage.list_current_versions(spark, out)) == 2


@pytest.mark.parametrize(
    ("table", "monitor"),
    [
        ("grid_results", monitors.search_progress),
        ("predictions", lambda df: monitors.running_metrics(df, ["run_id", "model"])),
    ],
)
def test_batch_replay_after_post_write_crash_is_idempotent(
    spark, small_dir, out, monkeypatch, table, monitor
):
    df = read_table(spark, small_dir, table)
    keys = ["run_id", "model"]

    def run_stream():
        stream_df = monitor(read_inbox(spark, f"{out}/inbox", df.schema))
        sinks.upsert_into(
            stream_df, keys, f"{out}/table", f"{out}/progress"
        ).awaitTermination()

    def upsert_then_crash(*args):
        tables.upsert(*args)
        raise ConnectionError("made-up outage")

    df.write.parquet(f"{out}/inbox")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "upsert", upsert_then_crash)
        run_stream()
    df.write.mode("append").parquet(f"{out}/inbox")
    run_stream()
    assert_same_rows(
        tables.read_keyed(spark, f"{out}/table", keys).toArrow(),
        monitor(df.union(df)).toArrow(),
    )
