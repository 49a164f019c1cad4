"""Incrementally updated monitoring queries. Each function accepts a streaming or batch DataFrame.

No watermarks are used, so lab results and duplicate records are handled correctly however late they arrive.
State is limited to a few numbers per day and feature, per run and model, or per configuration, and is never
kept per scored or measured row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortscope.functions.binning import probability_bin
from cohortscope.functions.columns import column, aliased_exprs
from cohortscope.functions.statistics import sample_variance
from cohortscope.models.fitted import Model
from cohortscope.models.scoring import score
from cohortscope.operators.calibration import BINS
from cohortscope.operators.metrics import (
    CONFUSION_COUNTS,
    PROBABILITY_LOSSES,
    filter_valid_predictions,
    filter_valid_probabilities,
)
from cohortscope.operators.prepare import rule_score_label
from cohortscope.operators.reshape import feature_name, melt_numbers
from cohortscope.operators.searches import (
    CONFIG_KEYS,
    SEARCH_KEYS,
    BEST_CONFIG_EXPR,
    with_loss,
)


def score_and_flag(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    models: Mapping[int, Model],
    rules: Sequence[Column],
) -> DataFrame:
    """Score each row with each model and add its ``rule_label``. This transformation is stateless."""
    scored = score(
        rule_score_label(df, rules), features, models, [id_column, "rule_label"]
    )
    return scored.select(
        column(id_column), "model_id", "y_prob", "y_pred", "rule_label"
    )


def daily_profile(
    df: DataFrame, features: Sequence[str], time_column: str, date_column: str
) -> DataFrame:
    """Compute row, null and zero counts, mean and standard deviation per feature and day, skipping null timestamps."""
    dated_df = df.where(column(time_column).isNotNull()).withColumn(
        date_column, column(time_column).cast("date")
    )
    agg_exprs = {
        "n_rows": "count(*)",
        "n_missing": "count(*) - count(value)",
        "n_zero": "count_if(value = 0)",
        "mean_value": "avg(value)",
        "sd_value": f"sqrt({sample_variance('value')})",
    }
    profile = (
        melt_numbers(dated_df, features, [date_column])
        .groupBy(date_column, "feature_no")
        .agg(*aliased_exprs(**agg_exprs))
    )
    return profile.select(date_column, feature_name(features), *agg_exprs)


def running_metrics(
    scored: DataFrame, by: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute confusion counts, log-loss, Brier score and expected calibration error per group.

    The streaming query allows only one aggregation, so calibration bins are state columns rather than rows.
    """
    binned_df = filter_valid_predictions(filter_valid_probabilities(scored)).withColumn(
        "bin_no", expr(probability_bin("y_prob", bins))
    )
    calibration_error_sql = " + ".join(
        f"abs(sum(IF(bin_no = {bin_no}, y_true - y_prob, 0D)))"
        for bin_no in range(1, bins + 1)
    )
    return binned_df.groupBy(*by).agg(
        *aliased_exprs(
            **CONFUSION_COUNTS,
            **PROBABILITY_LOSSES,
            ece=f"({calibration_error_sql}) / count(*)",
        )
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch. Streaming deduplication alone would shuffle them all to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def search_progress(records: DataFrame) -> DataFrame:
    """Return each search's configuration count, failure count and best configuration so far, ignoring duplicates."""
    configurations = with_loss(records).select(
        *CONFIG_KEYS, "params", "loss", "compared_loss"
    )
    searches = (
        _deduplicate_within_batches(configurations)
        .dropDuplicates(list(CONFIG_KEYS))
        .groupBy(*SEARCH_KEYS)
        .agg(
            *aliased_exprs(
                n_configs="count(*)",
                n_failed="count(*) - count(loss)",
                best=BEST_CONFIG_EXPR,
            )
        )
    )
    return searches.select(
        *SEARCH_KEYS,
        "n_configs",
        "n_failed",
        *aliased_exprs(
            best_config_no="best.config_no",
            best_params="best.params",
            best_loss="best.loss",
        ),
    )
