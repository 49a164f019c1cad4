"""Test running sums, ranks and quantiles on skewed groups."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortscope.operators import arrays, ordering
from cohortscope.operators.ordering import OrderedGroups, with_rank
from cohortscope.operators.quantiles import column_medians, exact_quantiles
from tests.helpers import frame


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame where half the rows have a null group key and most of those tie on ``score``."""
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 400)
    return spark.range(12_000).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, id % 101) AS site",
        "IF(id % 5 > 0, 0.5D, IF(id % 3 = 0, NULL, sin(id))) AS score",
    )


def test_large_group_is_split_into_balanced_blocks_despite_ties(skewed):
    ordered = OrderedGroups.plan(
        skewed, ["site"], [*ordering.ascending("score"), col("id")]
    )
    block_counts = frame(ordered.rows.groupBy("site", "_block").count())
    assert block_counts["count"].max() < 500
    assert block_counts.dropna(subset="_block").site.isna().all()


def test_running_sums_and_lead_values_span_block_boundaries(skewed):
    ordered = OrderedGroups.plan(
        skewed, ["site"], [*ordering.descending("score"), col("id")]
    )
    summed = ordered.with_next("onward", col("id")).with_running_sums(
        {"so_far": col("id")}, {"total": col("id")}
    )
    actual = frame(summed.result()).sort_values(
        ["score", "id"], ascending=[False, True]
    )
    ids_by_site = actual.groupby("site", dropna=False).id
    assert (actual.so_far == ids_by_site.cumsum()).all() and (
        actual.total == ids_by_site.transform("sum")
    ).all()
    np.testing.assert_array_equal(actual.onward, ids_by_site.shift(-1))
    assert (actual.is_first == (ids_by_site.cumcount() == 0)).all()


def test_ties_share_the_lowest_rank_and_nulls_come_last(skewed):
    actual = frame(with_rank(skewed, ["site"], "score", "place"))
    assert (
        actual.place
        == actual.groupby("site", dropna=False).score.rank(
            method="min", na_option="bottom"
        )
    ).all()


def test_quantiles_are_exact_for_continuous_clustered_and_extreme_values(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 500)
    rng = np.random.default_rng(0)
    groups = {
        "continuous": rng.normal(90, 1, 30_000),
        "crowded": 1.7e9 + rng.random(5001),
        "extreme": np.array(
            [-1.7e308, -1e300, -0.0, 5e-324, 1e-310, 1e295, 1e296, 1e297, 1.7e308]
        ),
        None: np.array([4.0, 1.0, 2.0, 3.0]),
        "single": np.array([7.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "value": values}) for name, values in groups.items()
    )
    probabilities = {"low": 0, "q10": 0.1, "median": 0.5, "q75": 0.75, "high": 1}
    actual = exact_quantiles(
        spark.createDataFrame(pdf), ["name"], probabilities
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        assert row.n_values == len(groups[row.name])
        np.testing.assert_allclose(
            row[2:],
            np.quantile(groups[row.name], list(probabilities.values())),
            rtol=1e-14,
        )


def test_median_is_null_for_feature_without_finite_values(spark):
    df = spark.createDataFrame(
        [(1.0, None), (2.0, np.nan), (np.inf, -np.inf)], "a double, b double"
    )
    assert column_medians(df, ["a", "b"]) == [1.5, None]


def test_partial_sums_are_tree_reduced_when_partitions_exceed_fan_in(
    spark, monkeypatch
):
    monkeypatch.setattr(arrays, "FAN_IN", 2)
    total = arrays.sum_over_features(
        spark.range(1000, numPartitions=7),
        ["id"],
        lambda x: np.array([len(x), x.sum()]),
    )
    assert total.tolist() == [1000, 499_500]
