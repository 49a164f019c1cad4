"""Data profiling and group comparison queries for the blood panel and screening tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.catalog import (
    LAB_ANALYTES,
    SCREENING_CATEGORICAL,
    SCREENING_FEATURES,
    SCREENING_TEXT,
    TARGET,
    read_table,
    table_path,
)
from cohortscope.operators import (
    balance,
    correlation,
    describe,
    group_tests,
    histograms,
    quantiles,
    summary,
)
from cohortscope.plans import profile
from cohortscope.sources.cohort import CohortSource
from cohortscope.storage import new_scratch_path, publish

SITE_KEYS = ["site_id"]


def _screening_source(data_dir: str) -> CohortSource:
    return CohortSource(
        table_path(data_dir, "screenings"), TARGET, "screening_id", SCREENING_FEATURES
    )


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full profile of the screenings and return its descriptive statistics."""
    return profile.run_profile(
        spark, _screening_source(data_dir), new_scratch_path(spark, "profile")
    )


def profile_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a nested JSON summary of the screenings and return its entries as rows."""
    with publish(spark, new_scratch_path(spark, "summary")) as version_dir:
        profile.write_summary(_screening_source(data_dir).load(spark), version_dir)
    return summary.summary_entries(profile.read_summary(spark, version_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 12 screenings for each site."""
    return summary.table_preview(
        read_table(spark, data_dir, "screenings"), "screening_id", SITE_KEYS
    ).selectExpr(
        "screening_id",
        "site_id",
        "row_no",
        "n_group_rows AS n_site_rows",
        "age",
        "mcv",
        "b12_level",
        "referral",
        "note",
        TARGET,
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify screening features as numeric or categorical, and flag binary (0/1) features."""
    return describe.column_roles(
        read_table(spark, data_dir, "screenings"), SCREENING_FEATURES
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blood panels by diagnosis code."""
    return balance.class_distribution(
        read_table(spark, data_dir, "blood_panels"), TARGET
    )


def site_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the screening count, class imbalance and label entropy for each site."""
    return balance.class_balance(
        read_table(spark, data_dir, "screenings"), TARGET, SITE_KEYS
    )


def missingness_and_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and zero values for each analyte, ranked by descending missing count."""
    return describe.missingness_and_sparsity(
        read_table(spark, data_dir, "blood_panels"), LAB_ANALYTES, TARGET
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of analytes."""
    return correlation.correlation_matrix(
        read_table(spark, data_dir, "blood_panels"), LAB_ANALYTES
    )


def auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an automatically binned histogram for each analyte."""
    return histograms.auto_histogram(
        read_table(spark, data_dir, "blood_panels"), LAB_ANALYTES
    )


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate case and control histograms for the first six analytes."""
    return histograms.class_histogram(
        read_table(spark, data_dir, "blood_panels"), LAB_ANALYTES, TARGET
    )


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each analyte, overall and by class."""
    return quantiles.feature_medians(
        read_table(spark, data_dir, "blood_panels"), LAB_ANALYTES, TARGET
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each analyte, overall and by class."""
    return quantiles.approx_feature_quartiles(
        read_table(spark, data_dir, "blood_panels"), LAB_ANALYTES, TARGET
    )


def approx_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality and most frequent values of each screening text feature."""
    return describe.approx_category_profile(
        read_table(spark, data_dir, "screenings"), SCREENING_TEXT
    )


def site_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each analyte by site."""
    return describe.describe_numeric(
        read_table(spark, data_dir, "blood_panels"), LAB_ANALYTES, TARGET, SITE_KEYS
    )


def site_describe_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of vegan diet and of family history in each site's screenings."""
    screenings = read_table(spark, data_dir, "screenings")
    return describe.describe_binary(
        screenings, ["vegan_diet", "family_history"], TARGET, SITE_KEYS
    )


def site_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent smoking status, referral and note for each site."""
    screenings = read_table(spark, data_dir, "screenings")
    return describe.describe_categorical(
        screenings, ["smoker", "referral", "note"], SITE_KEYS
    )


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases and controls for each level of the categorical screening features."""
    return group_tests.contingency_table(
        read_table(spark, data_dir, "screenings"), SCREENING_CATEGORICAL, TARGET
    )


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cases and controls on each analyte using Welch's t-test."""
    return group_tests.welch_t_test(
        read_table(spark, data_dir, "blood_panels"), LAB_ANALYTES, TARGET
    )


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical screening feature and the diagnosis."""
    return group_tests.chi_square_test(
        read_table(spark, data_dir, "screenings"), SCREENING_CATEGORICAL, TARGET
    )


def site_ranked_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's screening features by the significance of their association with the diagnosis."""
    return group_tests.ranked_group_tests(
        read_table(spark, data_dir, "screenings"), SCREENING_FEATURES, TARGET, SITE_KEYS
    )
