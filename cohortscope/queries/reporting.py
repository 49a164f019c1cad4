"""Reporting queries for grid search results and model comparison leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortscope.catalog import read_table
from cohortscope.operators import leaderboard as boards
from cohortscope.operators import searches
from cohortscope.operators.reshape import union_by_name
from cohortscope.plans import report
from cohortscope.storage import new_scratch_path


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise and rank every configuration, and publish the cross-validation tables."""
    return report.export_cv_results(
        read_table(spark, data_dir, "grid_results"),
        new_scratch_path(spark, "cv-results"),
    )


def best_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best configuration to refit for each grid search."""
    return searches.best_configuration(read_table(spark, data_dir, "grid_results"))


def param_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's validation loss by hyperparameter value."""
    return searches.param_sensitivity(read_table(spark, data_dir, "grid_results"))


def param_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hyperparameter values evaluated in each run, across all of its models."""
    return searches.param_domain(read_table(spark, data_dir, "grid_results"))


def grid_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation loss of each run's models on shared hyperparameter axes."""
    return searches.grid_overview(read_table(spark, data_dir, "grid_results"))


def run_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish each run's model comparison from its logged predictions and grid search results."""
    predictions, grid_results = (
        read_table(spark, data_dir, name) for name in ("predictions", "grid_results")
    )
    return report.export_run_comparisons(
        predictions, grid_results, new_scratch_path(spark, "run-comparisons")
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the comparison sheets and rank the models within each study."""
    return boards.leaderboard(
        boards.clean_sheet(read_table(spark, data_dir, "comparisons"))
    )


def leaderboard_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models with "G" in their name by descending recall, both for all rows and for top-ranked rows only."""
    comparisons = boards.clean_sheet(read_table(spark, data_dir, "comparisons"))
    matches = union_by_name(
        boards.leaderboard_search(
            comparisons, " g ", top_only, "recall_pos", highest_first=True
        ).withColumn("top_only", lit(top_only))
        for top_only in (False, True)
    )
    return matches.select(
        "study_id",
        "top_only",
        "line_no",
        "row_no",
        "model",
        "log_loss",
        "auc_roc",
        "recall_pos",
    )


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comparison report for all studies and return a summary of each study's best model."""
    comparisons = read_table(spark, data_dir, "comparisons")
    return report.run_report(
        spark, comparisons, new_scratch_path(spark, "report")
    ).drop("run_date")
