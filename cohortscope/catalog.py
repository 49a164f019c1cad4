"""Table access helpers and clinical constants for the anaemia study service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from cohortscope.functions.columns import finite_or_null

TARGET = "diagnosed"

# Blood panel analytes, in table column order: blood count, vitamin status, iron and chemistry.
LAB_ANALYTES = (
    "haemoglobin",
    "haematocrit",
    "mcv",
    "mch",
    "mchc",
    "rdw",
    "wbc",
    "platelets",
    "serum_b12",
    "folate",
    "methylmalonic_acid",
    "homocysteine",
    "serum_iron",
    "ferritin",
    "tibc",
    "transferrin_saturation",
    "ldh",
    "bilirubin",
    "creatinine",
    "alt",
    "ast",
)

# Numeric features of a screening visit, in the order that saved models expect.
SCREENING_NUMERIC = (
    "age",
    "sex",
    "mcv",
    "hemoglobin",
    "b12_level",
    "folate_level",
    "intrinsic_factor_ab",
    "fatigue_symptom",
    "autoimmune_history",
    "on_ppi",
)
SCREENING_TEXT = ("family_history", "smoker", "referral", "legacy_code", "note")
SCREENING_CATEGORICAL = ("vegan_diet", *SCREENING_TEXT)
SCREENING_FEATURES = (*SCREENING_NUMERIC, *SCREENING_CATEGORICAL)


def get_risk_rules() -> list[Column]:
    """Return the five screening risk score predicates. A visit is flagged if it matches three or more."""
    return [
        finite_or_null("b12_level") < 200,
        finite_or_null("mcv") > 100,
        finite_or_null("intrinsic_factor_ab") == 1,
        finite_or_null("fatigue_symptom") == 1,
        finite_or_null("autoimmune_history") == 1,
    ]


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
