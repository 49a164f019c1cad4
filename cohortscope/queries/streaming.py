"""Streaming queries, backfilled from the stored tables in arrival order with a restart between batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortscope.catalog import (
    LAB_ANALYTES,
    SCREENING_NUMERIC,
    read_table,
    get_risk_rules,
)
from cohortscope.queries.evaluation import MODEL_KEYS
from cohortscope.queries.scoring import saved_models
from cohortscope.sources.tables import read_keyed
from cohortscope.storage import new_scratch_path, releasing_scratch, scratch_folder
from cohortscope.streaming import monitors, sinks
from cohortscope.streaming.inbox import replay


def _replay_and_upsert(
    df: DataFrame,
    arrival_col: str,
    monitor: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    output_dir = new_scratch_path(df.sparkSession, "monitor")
    with releasing_scratch(df.sparkSession), scratch_folder(
        df.sparkSession, "inbox"
    ) as input_dir:
        replay(
            df,
            arrival_col,
            input_dir,
            lambda stream: sinks.upsert_into(
                monitor(stream), keys, f"{output_dir}/table", f"{output_dir}/progress"
            ),
        )
    return read_keyed(df.sparkSession, f"{output_dir}/table", keys)


def stream_score_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming screenings with the first saved logistic model and the risk rules."""
    screenings = read_table(spark, data_dir, "screenings").select(
        "screening_id", "received_at", *SCREENING_NUMERIC
    )
    models = saved_models(spark, data_dir, "linear")
    output_dir = new_scratch_path(spark, "stream-scores")
    selected_models = {min(models): models[min(models)]}

    def start_query(stream: DataFrame):
        scores = monitors.score_and_flag(
            stream, "screening_id", SCREENING_NUMERIC, selected_models, get_risk_rules()
        )
        return sinks.append_to(scores, f"{output_dir}/table", f"{output_dir}/progress")

    with releasing_scratch(spark), scratch_folder(spark, "inbox") as input_dir:
        replay(screenings, "received_at", input_dir, start_query)
    return spark.read.parquet(f"{output_dir}/table")


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain summary statistics for each analyte by blood draw date."""
    panels = read_table(spark, data_dir, "blood_panels").select(
        "drawn_at", "received_at", *LAB_ANALYTES
    )
    return _replay_and_upsert(
        panels,
        "received_at",
        lambda stream: monitors.daily_profile(
            stream, LAB_ANALYTES, "drawn_at", "drawn_on"
        ),
        ["drawn_on", "feature"],
    )


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the metrics for each run and model as predictions arrive."""
    predictions = read_table(spark, data_dir, "predictions").drop(
        "subject_id", "margin"
    )
    return _replay_and_upsert(
        predictions,
        "scored_at",
        partial(monitors.running_metrics, by=MODEL_KEYS),
        MODEL_KEYS,
    )


def stream_best_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the progress and current best configuration of each grid search."""
    grid_results = read_table(spark, data_dir, "grid_results")
    search_events = grid_results.select(
        *MODEL_KEYS, "config_no", "params", "test_scores", "finished_at"
    )
    return _replay_and_upsert(
        search_events, "finished_at", monitors.search_progress, MODEL_KEYS
    )
