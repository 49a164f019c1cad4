"""Check descriptive statistics and hypothesis tests against hand-computed values and brute-force references."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from cohortscope.catalog import LAB_ANALYTES, SCREENING_CATEGORICAL, SCREENING_NUMERIC
from cohortscope.functions.statistics import chi_square_tail, t_tail
from cohortscope.operators import balance, describe, group_tests, histograms, prepare
from cohortscope.operators.correlation import correlation_matrix
from cohortscope.operators.quantiles import feature_medians
from cohortscope.queries import profiling
from tests.helpers import mask_non_finite, frame, read_pandas_table

X = "lab.value (%)"
COLOUR = "it's `odd`"
LABEL = "Is Case"


@pytest.fixture(scope="module")
def mixed(spark):
    rows = zip(
        [1.0, 2.0, 3.0, 4.0, None, 6.0, 10.0, math.nan],
        ["red", "red", "blue", "blue", None, "red", "blue", "green"],
        [0, 0, 0, 0, 0, 1, 1, 1],
    )
    return (
        spark.createDataFrame(list(rows), "x double, colour string, label int")
        .toDF(X, COLOUR, LABEL)
        .cache()
    )


def integrate_tail(log_density, lower_bound: float) -> float:
    log_offsets = np.linspace(-40, 40, 20_001)
    return np.trapezoid(
        np.exp(log_density(lower_bound + np.exp(log_offsets)) + log_offsets),
        log_offsets,
    )


def reference_t_tail(t: float, dof: float) -> float:
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * integrate_tail(
        lambda x: log_norm - (dof + 1) / 2 * np.log1p(x * x / dof), abs(t)
    )


def reference_chi_square_tail(statistic: float, dof: int) -> float:
    log_norm = -dof / 2 * math.log(2) - math.lgamma(dof / 2)
    return integrate_tail(
        lambda x: log_norm + (dof / 2 - 1) * np.log(x) - x / 2, statistic
    )


def reference_welch_test(values: pd.Series, labels: pd.Series):
    groups = [values[labels == label].dropna() for label in (0, 1)]
    if min(map(len, groups)) < 2:
        return None
    if all(group.nunique() == 1 for group in groups):
        return math.nan, math.nan
    mean_variances = [group.var() / len(group) for group in groups]
    t = (groups[0].mean() - groups[1].mean()) / math.sqrt(sum(mean_variances))
    dof = sum(mean_variances) ** 2 / sum(
        var**2 / (len(group) - 1) for var, group in zip(mean_variances, groups)
    )
    return t, reference_t_tail(t, dof)


def reference_chi_square_test(values: pd.Series, labels: pd.Series):
    observed = pd.crosstab(values, labels).to_numpy()
    if min(observed.shape) < 2:
        return None
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    deviations = np.maximum(
        np.abs(observed - expected) - (0.5 if len(observed) == 2 else 0), 0
    )
    statistic = (deviations**2 / expected).sum()
    return statistic, reference_chi_square_tail(statistic, len(observed) - 1)


def assert_same_test_results(actual: pd.DataFrame, expected: dict):
    expected = {name: result for name, result in expected.items() if result}
    assert sorted(actual.feature) == sorted(expected)
    for row in actual.itertuples():
        assert row.statistic == approx(
            expected[row.feature][0], rel=1e-9, abs=1e-9, nan_ok=True
        )
        assert row.p_value == approx(
            expected[row.feature][1], rel=1e-6, abs=1e-300, nan_ok=True
        )


def test_group_tests_match_hand_computed_values(mixed):
    welch, chi_square = (
        group_tests.ranked_group_tests(mixed, [X, COLOUR], LABEL)
        .orderBy("place")
        .collect()
    )
    assert (welch.statistic, welch.p_value) == approx((-2.617070, 0.195304), abs=1e-6)
    assert (chi_square.statistic, chi_square.p_value) == approx(
        (1.555556, 0.459426), abs=1e-6
    )


def test_chi_square_applies_continuity_correction_for_two_levels(spark):
    rows = [("a", 0)] * 10 + [("a", 1)] * 20 + [("b", 0)] * 30 + [("b", 1)] * 40
    result = group_tests.chi_square_test(
        spark.createDataFrame(rows, "level string, y int"), ["level"], "y"
    ).first()
    assert (result.statistic, result.p_value) == approx((0.446429, 0.504036), abs=1e-6)


def test_tail_probabilities_are_accurate_for_tiny_values_and_large_dof(spark):
    t_cases = [(-64.9, 674.5), (1e-7, 5e4), (0.99, 1.0), (30.0, 1e7)]
    chi_cases = [(1200.0, 1), (0.001, 3), (101_000.0, 100_000)]
    actual = (
        spark.range(1)
        .selectExpr(
            *(t_tail(f"({t}D)", f"{dof}D") for t, dof in t_cases),
            *(
                chi_square_tail(f"{statistic}D", str(dof))
                for statistic, dof in chi_cases
            ),
        )
        .first()
    )
    expected = [reference_t_tail(*case) for case in t_cases] + [
        reference_chi_square_tail(*case) for case in chi_cases
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-7)


def test_welch_tests_match_brute_force(spark, odd_dir):
    panels = read_pandas_table(odd_dir, "blood_panels")
    expected = {
        name: reference_welch_test(values, panels.diagnosed)
        for name, values in mask_non_finite(panels, LAB_ANALYTES).items()
    }
    assert_same_test_results(frame(profiling.welch_t_test(spark, odd_dir)), expected)


def test_chi_square_tests_match_brute_force(spark, odd_dir):
    rows = read_pandas_table(odd_dir, "screenings").query("diagnosed in (0, 1)")
    expected = {
        name: reference_chi_square_test(rows[name], rows.diagnosed)
        for name in SCREENING_CATEGORICAL
    }
    assert_same_test_results(frame(profiling.chi_square_test(spark, odd_dir)), expected)


def test_ranked_site_tests_match_brute_force(spark, odd_dir):
    actual = frame(profiling.site_ranked_group_tests(spark, odd_dir)).fillna(
        {"site_id": -1}
    )
    screenings = (
        read_pandas_table(odd_dir, "screenings")
        .query("diagnosed in (0, 1)")
        .fillna({"site_id": -1})
    )
    for site, rows in screenings.groupby("site_id"):
        site_results, numeric_features = actual[
            actual.site_id == site
        ], mask_non_finite(rows, SCREENING_NUMERIC)
        expected = {
            name: reference_welch_test(values, rows.diagnosed)
            for name, values in numeric_features.items()
        }
        expected |= {
            name: reference_chi_square_test(rows[name], rows.diagnosed)
            for name in SCREENING_CATEGORICAL
        }
        assert_same_test_results(site_results, expected)
        ranked = site_results.assign(
            key=[float(f"{p:.8e}") for p in site_results.p_value]
        ).sort_values(["key", "feature"])
        assert list(ranked.place) == list(range(1, len(site_results) + 1))


def test_correlation_handles_offsets_outliers_and_features_constant_on_pairwise_complete_rows(
    spark,
):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(3, 400))
    is_early = np.arange(400) < 150
    pdf = pd.DataFrame(
        {
            "offset": 1e6 + noise[0],
            "related": noise[0] + noise[1],
            "early": np.where(is_early, noise[2], np.nan),
            "flat_early": np.where(is_early, 0.1, noise[1]),
            "wild_late": np.where(is_early, noise[2] + noise[1], 1e12),
            "empty": np.nan,
        }
    )
    actual = frame(
        correlation_matrix(spark.createDataFrame(pdf).repartition(5), list(pdf))
    )
    matrix = actual.pivot(
        index="feature_a", columns="feature_b", values="pearson_r"
    ).loc[list(pdf), list(pdf)]
    np.testing.assert_allclose(matrix, pdf.corr(), atol=1e-9)
    assert math.isnan(matrix.loc["early", "flat_early"])


def test_histograms_match_numpy(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"skewed": rng.lognormal(size=1024), "even": rng.random(1024), "constant": 3.0}
    )
    actual = frame(
        histograms.auto_histogram(spark.createDataFrame(pdf), list(pdf))
    ).sort_values("bin_no")
    for name, bins in actual.groupby("feature"):
        counts, edges = np.histogram(pdf[name], "auto")
        assert list(bins.n_values) == list(counts)
        np.testing.assert_allclose(bins.high_edge, edges[1:])


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_dir):
    panels = read_pandas_table(medium_dir, "blood_panels")
    subsets = {
        "all": panels,
        "class0": panels.query("diagnosed == 0"),
        "class1": panels.query("diagnosed == 1"),
    }
    actual = profiling.approx_feature_quartiles(spark, medium_dir).collect()
    assert len(actual) == 3 * len(LAB_ANALYTES)
    for row in actual:
        values = mask_non_finite(subsets[row.subset], [row.feature]).dropna().to_numpy()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_category_profile_is_close_to_exact_counts(spark, odd_dir):
    screenings = read_pandas_table(odd_dir, "screenings")
    for row in profiling.approx_category_profile(spark, odd_dir).collect():
        counts = screenings[row.feature].value_counts()
        assert row.n_values == counts.sum() and row.n_levels == approx(
            len(counts), rel=0.05, abs=1
        )
        assert (
            row.top_count == counts.get(row.top_category, 0) == max(counts, default=0)
        )


def test_approx_category_profile_returns_top_category_when_all_values_are_distinct(
    spark,
):
    df = spark.range(200_000).selectExpr(
        "string(id) AS unique", "IF(id % 100 = 0, '', string(id)) AS peaked"
    )
    unique, skewed = (
        describe.approx_category_profile(df, ["unique", "peaked"])
        .orderBy("top_count")
        .collect()
    )
    assert (
        unique.top_category.isdigit()
        and unique.top_count <= 200
        and unique.n_levels == approx(200_000, rel=0.05)
    )
    assert skewed.top_category == "" and skewed.top_count == approx(2000, abs=200)


def test_constant_and_all_null_features_standardise_to_zero(spark):
    rows = [(0.1, None, 1.0), (0.1, None, 3.0), (None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    scaled = sorted(prepare.standardize(df, df.columns).collect())
    assert scaled == [approx((0, 0, z * 1.5**0.5)) for z in (-1, 0, 1)]
    assert max(
        prepare.median_impute(df, df.columns).collect(), key=lambda row: row.n_filled
    ) == (0.1, None, 2.0, 2)


def test_entropy_threshold_alone_can_trigger_resampling(mixed):
    assert not balance.flag_imbalanced_groups(mixed, LABEL).first().resample
    assert (
        balance.flag_imbalanced_groups(mixed, LABEL, entropy_below=0.96)
        .first()
        .resample
    )


def test_missing_target_error_includes_column_name(mixed):
    with pytest.raises(ValueError, match="Target column not found: outcome"):
        prepare.validate_target(mixed, [X], "outcome")
