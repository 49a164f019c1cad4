"""Score rows with multiple models in a single scan, without a shuffle. Also supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortscope.functions.columns import double_sql, quoted
from cohortscope.functions.statistics import sigmoid
from cohortscope.models.fitted import LinearModel, Model
from cohortscope.operators.arrays import select_features, map_features
from cohortscope.operators.curves import roc_auc
from cohortscope.operators.leaderboard import rank_models
from cohortscope.operators.metrics import probability_losses
from cohortscope.operators.prepare import filter_complete_rows, filter_labelled
from cohortscope.operators.reshape import create_local_df
from cohortscope.session import spread, spread_if_narrow
from cohortscope.storage import write_scratch_table


def score_linear_models(
    df: DataFrame,
    features: Sequence[str],
    models: Mapping[int, LinearModel],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per input row and model.

    Includes ``model_id``, ``intercept``, ``weights``, ``margin`` and the features as ``_x0``, ``_x1``, etc.
    """
    if any(len(model.weights) != len(features) for model in models.values()):
        raise ValueError(
            f"Every linear model needs one weight for each of the {len(features)} features"
        )
    model_literals = ", ".join(
        f"({model_id}L, {double_sql(model.intercept)}, array({', '.join(map(double_sql, model.weights))}))"
        for model_id, model in models.items()
    )
    schema = "ARRAY<STRUCT<model_id BIGINT, intercept DOUBLE, weights ARRAY<DOUBLE>>>"
    margin_expr = " + ".join(
        [
            "intercept",
            *(
                f"weights[{position}] * _x{position}"
                for position in range(len(features))
            ),
        ]
    )
    exploded_df = select_features(df, features, keep_cols).selectExpr(
        "*", f"inline(CAST(array({model_literals}) AS {schema}))"
    )
    return exploded_df.withColumn("margin", expr(margin_expr))


def score(
    df: DataFrame,
    features: Sequence[str],
    models: Mapping[int, Model],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols``, ``model_id``, ``margin``, ``y_prob`` and ``y_pred`` for each row and model.

    Rows with a missing or non-finite feature are retained with null scores. Linear models are compiled to
    SQL expressions; tree and kernel models are evaluated on Arrow batches.
    """
    if all(isinstance(model, LinearModel) for model in models.values()):
        return score_linear_models(df, features, models, keep_cols).selectExpr(
            *map(quoted, keep_cols),
            "model_id",
            "margin",
            f"{sigmoid('margin')} AS y_prob",
            "int(y_prob > 0.5D) AS y_pred",
        )

    def predict(x: np.ndarray):
        has_missing = np.isnan(x).any(axis=1)
        filled = np.nan_to_num(x)
        for model_id, model in models.items():
            yield model_id, *(
                np.where(has_missing, np.nan, values)
                for values in model.predict(filled)
            )

    schema = "model_id bigint, margin double, y_prob double, y_pred int"
    return map_features(
        spread(df) if len(models) > 1 else spread_if_narrow(df),
        features,
        keep_cols,
        predict,
        schema,
    )


def compare_models(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    models: Mapping[str, Mapping[int, Model]],
) -> DataFrame:
    """Rank saved models, keyed by kind and ID, on the complete labelled rows of a new cohort."""
    spark = df.sparkSession
    model_keys = [
        (kind, model_id)
        for kind, models_by_id in models.items()
        for model_id in models_by_id
    ]
    models_by_number = {
        number: models[kind][model_id]
        for number, (kind, model_id) in enumerate(model_keys)
    }
    eval_df = filter_complete_rows(
        filter_labelled(df, target), features
    ).withColumnRenamed(target, "y_true")
    scores_df = score(eval_df, features, models_by_number, ["y_true"]).selectExpr(
        "model_id AS number", "y_true", "y_prob"
    )
    # Write the scores out: the metrics read them more than once, and rescoring costs far more than reading.
    scores_df = write_scratch_table(scores_df, "scores")
    lookup_df = create_local_df(
        spark,
        (
            {"number": number, "kind": kind, "model_id": model_id}
            for number, (kind, model_id) in enumerate(model_keys)
        ),
        "number bigint, kind string, model_id bigint",
    )
    metrics_df = (
        probability_losses(scores_df, ["number"])
        .join(roc_auc(scores_df, ["number"]), "number")
        .join(lookup_df, "number")
    )
    metrics_df = metrics_df.select(
        "kind", "model_id", "n_rows", "log_loss", "brier", "auc_roc"
    )
    return rank_models(metrics_df, [], ["kind", "model_id"])
