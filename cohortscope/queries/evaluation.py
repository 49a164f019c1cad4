"""Metrics, curves and calibration for every run and model in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.catalog import read_table
from cohortscope.models.per_group import platt_per_group
from cohortscope.operators import calibration, curves, metrics

MODEL_KEYS = ["run_id", "model"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted label."""
    return metrics.confusion_matrix(
        read_table(spark, data_dir, "predictions"), MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, with macro and weighted averages."""
    return metrics.classification_report(
        read_table(spark, data_dir, "predictions"), MODEL_KEYS
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, log-loss and Brier score."""
    return metrics.holdout_metrics(
        read_table(spark, data_dir, "predictions"), MODEL_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return curves.roc_auc(read_table(spark, data_dir, "predictions"), MODEL_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the area under the ROC curve within guaranteed bounds, without sorting the scores."""
    return curves.approx_roc_auc(read_table(spark, data_dir, "predictions"), MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corner points of the ROC curve."""
    return curves.roc_curve(read_table(spark, data_dir, "predictions"), MODEL_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold."""
    return curves.pr_curve(read_table(spark, data_dir, "predictions"), MODEL_KEYS)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the precision-recall curve."""
    return curves.pr_auc(read_table(spark, data_dir, "predictions"), MODEL_KEYS)


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate in 20 bins."""
    return calibration.reliability_bins(
        read_table(spark, data_dir, "predictions"), MODEL_KEYS
    )


def expected_calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected calibration error (ECE)."""
    return calibration.expected_calibration_error(
        read_table(spark, data_dir, "predictions"), MODEL_KEYS
    )


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of predicted probabilities."""
    return calibration.probability_histogram(
        read_table(spark, data_dir, "predictions"), MODEL_KEYS
    )


def lowess_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the reliability curve with local regression (LOWESS)."""
    return calibration.lowess_smooth(reliability_bins(spark, data_dir), MODEL_KEYS)


def moving_average_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the reliability curve with a moving average."""
    return calibration.moving_average_smooth(
        reliability_bins(spark, data_dir), MODEL_KEYS
    )


def platt_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Platt scaling sigmoid that maps the logged margins to probabilities."""
    return platt_per_group(read_table(spark, data_dir, "predictions"), MODEL_KEYS)
