"""Queries for cleaning, splitting, rebalancing and sampling the blood panel and screening cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortscope.catalog import LAB_ANALYTES, TARGET, read_table, get_risk_rules
from cohortscope.operators import balance, prepare, sampling
from cohortscope.plans.intake import validate_cohort
from cohortscope.storage import new_scratch_path, publish

# Maps cohort-specific column names to the shared names used when the two cohorts are unioned.
COLUMN_SYNONYMS = {
    "panel_id": "row_id",
    "screening_id": "row_id",
    "hemoglobin": "haemoglobin",
    "b12_level": "serum_b12",
    "folate_level": "folate",
}


def validate_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panels that are valid for training, quarantine the rest, and return each panel's status."""
    panels = read_table(spark, data_dir, "blood_panels")
    validation_result = validate_cohort(
        panels, LAB_ANALYTES, TARGET, new_scratch_path(spark, "validated-panels")
    )
    return validation_result.all_rows().select(
        "panel_id", "status", "y_true", "n_missing"
    )


def case_analyte_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per diagnosed case and measured analyte."""
    return prepare.class_values(
        read_table(spark, data_dir, "blood_panels"),
        LAB_ANALYTES,
        TARGET,
        1,
        ["panel_id"],
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing panel values with each analyte's median."""
    return prepare.median_impute(
        read_table(spark, data_dir, "blood_panels").select("panel_id", *LAB_ANALYTES),
        LAB_ANALYTES,
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the panels' analytes."""
    return prepare.standardize(
        read_table(spark, data_dir, "blood_panels").select("panel_id", *LAB_ANALYTES),
        LAB_ANALYTES,
    )


def rule_score_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the five risk rules each screening meets, and derive a label from that score."""
    scored = prepare.rule_score_label(
        read_table(spark, data_dir, "screenings"), get_risk_rules()
    )
    return scored.select("screening_id", "rule_score", "rule_label")


def union_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the panels and screenings under shared column names."""
    cohorts = {
        name: read_table(spark, data_dir, name)
        for name in ("blood_panels", "screenings")
    }
    return prepare.union_cohorts(cohorts, COLUMN_SYNONYMS).select(
        "cohort",
        "row_id",
        "site_id",
        "haemoglobin",
        "mcv",
        "serum_b12",
        "folate",
        "ferritin",
        "age",
        TARGET,
    )


def resample_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sites whose panels are imbalanced enough to be oversampled before training."""
    return balance.flag_imbalanced_groups(
        read_table(spark, data_dir, "blood_panels"), TARGET, ["site_id"]
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balanced class weight for each labelled screening."""
    weighted = balance.balanced_class_weights(
        read_table(spark, data_dir, "screenings"), TARGET
    )
    return weighted.select("screening_id", TARGET, "weight")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled screenings into a training set and a stratified 20% hold-out."""
    split_df = sampling.stratified_split(
        read_table(spark, data_dir, "screenings"), "screening_id", TARGET
    )
    return split_df.select("screening_id", TARGET, "split")


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the oversampled training table and return the number of copies of each labelled screening."""
    split_df = sampling.stratified_split(
        read_table(spark, data_dir, "screenings"), "screening_id", TARGET
    ).drop("fold")
    train_df = sampling.random_oversample(
        split_df.where("split = 'train'"), "screening_id", TARGET
    )
    with publish(spark, new_scratch_path(spark, "balanced-training")) as version:
        sampling.explode_copies(train_df).write.parquet(f"{version}/rows")
    test_df = split_df.where("split = 'test'").withColumn("n_copies", lit(1))
    return train_df.unionByName(test_df).select(
        "screening_id", TARGET, "split", "n_copies"
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled screening to a stratified validation fold."""
    fold_assignments = sampling.stratified_kfold(
        read_table(spark, data_dir, "screenings"), "screening_id", TARGET
    )
    return fold_assignments.select("screening_id", TARGET, "fold")


def bounded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 random panels as a background dataset for model explanations."""
    sample = sampling.bounded_sample(
        read_table(spark, data_dir, "blood_panels"), "panel_id"
    )
    return sample.select(
        "panel_id", "site_id", "haemoglobin", "mcv", "serum_b12", TARGET
    )


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each panel a position in a reproducible random order."""
    return sampling.seeded_shuffle(
        read_table(spark, data_dir, "blood_panels").select("panel_id", TARGET),
        "panel_id",
    )
