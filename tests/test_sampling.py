"""Test that splits, samples and shuffles are exactly sized, random, and independent of partitioning and row order."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr

from cohortscope.operators import sampling
from cohortscope.queries import preparation
from tests.helpers import frame, read_pandas_table


def cohort(spark, n_rows: int, every: int = 7):
    return spark.range(n_rows).selectExpr("id", f"int(id % {every} = 0) AS y")


def test_split_holds_out_a_fifth_of_each_class(spark, odd_dir):
    labelled = read_pandas_table(odd_dir, "screenings").query("diagnosed in (0, 1)")
    actual = frame(preparation.stratified_split(spark, odd_dir))
    test = actual.query("split == 'test'")
    assert sorted(actual.screening_id) == sorted(labelled.screening_id)
    assert len(test) == math.ceil(len(labelled) / 5)
    assert abs(test.diagnosed.sum() - len(test) * labelled.diagnosed.mean()) <= 0.5
    assert abs(
        np.corrcoef(actual.screening_id.rank(), actual.split == "test")[0, 1]
    ) < 4 / math.sqrt(len(actual))


@pytest.mark.parametrize("rows", [0, 1, 3, 15, 5003])
def test_split_and_fold_sizes_are_exact_for_any_row_count(spark, monkeypatch, rows):
    monkeypatch.setattr(sampling, "_RADIX_BITS", 4)
    actual = frame(sampling.stratified_split(cohort(spark, rows), "id", "y", folds=5))
    train = actual.query("split == 'train'")
    assert len(actual) == rows and len(train) == rows - math.ceil(rows / 5)
    assert actual.query("split == 'test'").fold.isna().all()
    for subset in (train, train.query("y == 0"), train.query("y == 1")):
        assert np.ptp(np.bincount(subset.fold.astype(int), minlength=5)) <= 1


@given(st.integers(0, 50), st.integers(0, 50), st.integers(1, 7))
def test_fold_sizes_match_round_robin_assignment(n_first, n_second, n_folds):
    fold_ids = np.arange(n_first + n_second) % n_folds
    expected = tuple(
        np.bincount(ids, minlength=n_folds).tolist()
        for ids in (fold_ids[:n_first], fold_ids[n_first:])
    )
    assert sampling.round_robin_fold_sizes(n_first, n_second, n_folds) == expected


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, seed: sampling.stratified_split(df, "id", "y", seed=seed),
        lambda df, seed: sampling.random_oversample(df, "id", "y", seed),
        lambda df, seed: sampling.seeded_shuffle(df, "id", seed),
        lambda df, seed: sampling.bounded_sample(df, "id", seed=seed),
    ],
    ids=["split", "oversample", "shuffle", "sample"],
)
def test_result_depends_on_seed_but_not_partitioning_or_row_order(spark, operator):
    df = cohort(spark, 2000).withColumn("id", expr("'subject-' || id"))
    baseline = sorted(operator(df, 42).collect())
    assert baseline == sorted(
        operator(df.repartition(3).sortWithinPartitions(desc("id")), 42).collect()
    )
    assert baseline != sorted(operator(df, 43).collect())


def test_oversampling_balances_training_classes_by_sampling_with_replacement(
    spark, medium_dir
):
    actual = frame(preparation.random_oversample(spark, medium_dir))
    is_train_minority = (actual.split == "train") & (actual.diagnosed == 1)
    assert (
        actual.n_copies[~is_train_minority] == 1
    ).all() and actual.n_copies.min() == 1
    assert (
        actual.n_copies[is_train_minority].sum()
        == ((actual.split == "train") & (actual.diagnosed == 0)).sum()
    )
    extra_copies = actual.n_copies[is_train_minority] - 1
    assert 0.7 < extra_copies.var() / extra_copies.mean() < 1.3


@pytest.mark.parametrize("every", [1, 2])
def test_oversampling_is_noop_for_single_class_or_balanced_data(spark, every):
    assert {
        row.n_copies
        for row in sampling.random_oversample(
            cohort(spark, 10, every), "id", "y"
        ).collect()
    } == {1}


def test_explode_copies_handles_thousands_of_copies_of_one_row(spark):
    balanced_df = sampling.explode_copies(
        sampling.random_oversample(cohort(spark, 2049, every=5000), "id", "y")
    )
    assert sorted(balanced_df.groupBy("y").count().collect()) == [(0, 2048), (1, 2048)]


def test_sampled_rows_are_distinct_and_match_source(spark, odd_dir):
    actual = frame(preparation.bounded_sample(spark, odd_dir)).set_index("panel_id")
    source = read_pandas_table(odd_dir, "blood_panels").set_index("panel_id")
    assert actual.index.nunique() == len(actual) == 200
    np.testing.assert_array_equal(actual, source.loc[actual.index, actual.columns])
    assert sampling.bounded_sample(cohort(spark, 9), "id").count() == 9


def test_shuffle_is_a_permutation_uncorrelated_with_ids(spark, medium_dir):
    actual = frame(preparation.seeded_shuffle(spark, medium_dir)).sort_values(
        "panel_id"
    )
    positions = actual.row_no.to_numpy()
    max_correlation = 4 / math.sqrt(len(actual))
    assert sorted(positions) == list(range(len(actual)))
    assert abs(np.corrcoef(positions, np.arange(len(actual)))[0, 1]) < max_correlation
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < max_correlation
