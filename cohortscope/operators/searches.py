"""Analysis of hyperparameter searches from their cross-validation records.

A record is one configuration: ``run_id``, ``model``, ``config_no``, its ``params`` as JSON, a string
column ``param_<name>`` per hyperparameter, and per-fold arrays ``test_scores``, ``train_scores``
(both negative log-loss), ``fit_times`` and ``score_times``. Duplicate records are counted once. A
configuration has failed if its ``test_scores`` are missing or contain a null or non-finite value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cohortscope.functions.columns import aliased_exprs, to_number
from cohortscope.functions.statistics import ci95, sample_variance
from cohortscope.operators.ordering import ascending, with_rank, with_row_number
from cohortscope.operators.reshape import feature_name, melt_text

SEARCH_KEYS = ("run_id", "model")
CONFIG_KEYS = (*SEARCH_KEYS, "config_no")
CV_STATISTICS = (
    "mean_loss",
    "sd_loss",
    "train_loss",
    "sd_train_loss",
    "fit_time",
    "sd_fit_time",
    "score_time",
    "sd_score_time",
)
PARAM_PREFIX = "param_"

# Round losses before comparing them so that floating-point summation order cannot break a tie.
LOSS_DECIMALS = 10

# Aggregate over ``with_loss`` rows that returns the best configuration, or null if all have failed.
BEST_CONFIG_EXPR = (
    "min(IF(isnull(loss), NULL, struct(compared_loss, config_no, params, loss)))"
)


def _fold_mean_sql(col_name: str) -> str:
    is_valid = (
        f"size({col_name}) > 0 AND forall({col_name}, x -> abs(x) < double('inf'))"
    )
    return f"IF({is_valid}, aggregate({col_name}, 0D, (total, x) -> total + x) / size({col_name}), NULL)"


def _fold_sd_sql(col_name: str, mean_expr: str) -> str:
    """Build SQL for the population standard deviation across folds, null if ``mean_expr`` is null."""
    return f"sqrt(try_divide(aggregate({col_name}, 0D, (total, x) -> total + pow(x - ({mean_expr}), 2)), size({col_name})))"


def with_loss(records: DataFrame) -> DataFrame:
    """Add the mean validation ``loss`` (null on failure) and the rounded ``compared_loss`` used for ranking."""
    losses = records.withColumn("loss", expr(f"0D - {_fold_mean_sql('test_scores')}"))
    return losses.withColumn("compared_loss", F.round("loss", LOSS_DECIMALS))


def param_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name.startswith(PARAM_PREFIX)]


def cv_results(records: DataFrame) -> DataFrame:
    """Return each configuration with its ``CV_STATISTICS`` and ``loss_rank``; failures share the last rank."""
    means = with_loss(records).select(
        "*",
        *aliased_exprs(
            mean_loss="loss",
            train_loss=f"0D - {_fold_mean_sql('train_scores')}",
            fit_time=_fold_mean_sql("fit_times"),
            score_time=_fold_mean_sql("score_times"),
        ),
    )
    statistics = means.select(
        "*",
        *aliased_exprs(
            sd_loss=_fold_sd_sql("test_scores", "-mean_loss"),
            sd_train_loss=_fold_sd_sql("train_scores", "-train_loss"),
            sd_fit_time=_fold_sd_sql("fit_times", "fit_time"),
            sd_score_time=_fold_sd_sql("score_times", "score_time"),
        ),
    )
    detail_cols = ["params", *param_columns(records), "test_scores", "train_scores"]
    configurations = statistics.select(
        *CONFIG_KEYS, *CV_STATISTICS, "compared_loss", *detail_cols
    ).distinct()
    ranked = with_rank(
        configurations, SEARCH_KEYS, "compared_loss", "loss_rank", sized_by=statistics
    )
    return ranked.select(
        *CONFIG_KEYS, *CV_STATISTICS, col("loss_rank").cast("int"), *detail_cols
    )


def max_fold_count(records: DataFrame) -> int:
    return (
        records.selectExpr(
            "max(greatest(size(test_scores), size(train_scores), 0))"
        ).first()[0]
        or 0
    )


def with_fold_columns(results: DataFrame, num_folds: int) -> DataFrame:
    """Flatten the score arrays of ``cv_results`` into one column per fold for CSV export."""
    score_exprs = {
        f"fold{fold}_{split}_score": f"get({split}_scores, {fold})"
        for split in ("test", "train")
        for fold in range(num_folds)
    }
    return results.select("*", *aliased_exprs(**score_exprs)).drop(
        "test_scores", "train_scores"
    )


def best_configuration(records: DataFrame) -> DataFrame:
    """Return the lowest-loss configuration of each search for refitting, breaking ties by grid order."""
    candidates = (
        with_loss(records)
        .select(*CONFIG_KEYS, "params", "loss", "compared_loss")
        .distinct()
    )
    tie_groups = (
        candidates.where("loss IS NOT NULL")
        .groupBy(*SEARCH_KEYS, "compared_loss")
        .agg(*aliased_exprs(first=BEST_CONFIG_EXPR, n_tied="count(*)"))
    )
    best_per_search = tie_groups.groupBy(*SEARCH_KEYS).agg(
        *aliased_exprs(best="min(struct(first, n_tied))", n_candidates="sum(n_tied)")
    )
    return best_per_search.select(
        *SEARCH_KEYS,
        *aliased_exprs(
            config_no="best.first.config_no",
            best_params="best.first.params",
            best_cv_logloss="best.first.loss",
            n_candidates="n_candidates",
            n_tied="best.n_tied",
        ),
    )


def _distinct_losses(records: DataFrame) -> DataFrame:
    return (
        with_loss(records)
        .select(*CONFIG_KEYS, "loss", *param_columns(records))
        .distinct()
    )


def _melt_params(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot the parameter columns into one row per record and ``param`` with a non-null ``setting``."""
    param_cols = param_columns(records)
    param_name = feature_name(
        [name.removeprefix(PARAM_PREFIX) for name in param_cols], alias="param"
    )
    melted = melt_text(records, param_cols, [*SEARCH_KEYS, *keep_cols]).where(
        "value IS NOT NULL"
    )
    return melted.select(
        *SEARCH_KEYS, param_name, col("value").alias("setting"), *keep_cols
    )


def param_sensitivity(records: DataFrame) -> DataFrame:
    """Compute the mean loss, standard deviation and 95% CI half-width for each parameter setting."""
    setting_stats = (
        _melt_params(_distinct_losses(records), "loss")
        .groupBy(*SEARCH_KEYS, "param", "setting")
        .agg(
            *aliased_exprs(
                n_configs="count(loss)",
                mean_loss="avg(loss)",
                sd_loss=f"sqrt({sample_variance('loss')})",
            )
        )
    )
    return setting_stats.withColumn("ci95", expr(ci95("sd_loss", "n_configs")))


def _varied_settings(records: DataFrame) -> DataFrame:
    """Return the settings of parameters with at least two values in a run, each parsed into ``number``."""
    settings = (
        _melt_params(records)
        .groupBy("run_id", "param", "setting")
        .agg(*aliased_exprs(n_models="count(DISTINCT model)"))
    )
    settings = settings.withColumn("number", to_number("setting"))
    params = settings.groupBy("run_id", "param").agg(
        *aliased_exprs(varied="count(*) > 1", is_numeric="count(number) = count(*)")
    )
    return settings.join(params.where("varied").drop("varied"), ["run_id", "param"])


def param_domain(records: DataFrame) -> DataFrame:
    """Return the settings of each run's varied parameters, with their sort position in ``place`` if all are numeric."""
    sizing_df = _melt_params(records).withColumn("number", to_number("setting"))
    sort_cols = [*ascending("number"), col("setting")]
    ranked = with_row_number(
        _varied_settings(records), ["run_id", "param"], sort_cols, "place", sizing_df
    )
    return ranked.selectExpr(
        "run_id",
        "param",
        "setting",
        "n_models",
        "is_numeric",
        "IF(is_numeric, int(place), NULL) AS place",
    )


def grid_overview(records: DataFrame) -> DataFrame:
    """Return each model's minimum loss at every setting of its run's varied parameters.

    A model without the parameter reports its overall result as a constant baseline. A model that has the
    parameter but was never evaluated at the setting reports a null loss, as a baseline would be misleading.
    """
    ci_expr = ci95(f"sqrt({sample_variance('loss')})", "count(loss)")
    summary_expr = f"struct(count(loss) AS n_configs, min(loss) AS min_loss, IF(count(loss) > 0, {ci_expr}, NULL) AS ci95)"
    losses = _distinct_losses(records)
    used_params_sql = ", ".join(
        f"IF(count(`{name}`) > 0, '{name.removeprefix(PARAM_PREFIX)}', '')"
        for name in param_columns(records)
    )
    model_stats = losses.groupBy(*SEARCH_KEYS).agg(
        *aliased_exprs(overall=summary_expr, own_params=f"array('', {used_params_sql})")
    )
    setting_stats = (
        _melt_params(losses, "loss")
        .groupBy(*SEARCH_KEYS, "param", "setting")
        .agg(*aliased_exprs(at_setting=summary_expr))
    )
    settings = _varied_settings(records).select("run_id", "param", "setting")
    return (
        settings.join(model_stats, "run_id")
        .join(setting_stats, [*SEARCH_KEYS, "param", "setting"], "left")
        .withColumn("has_param", expr("array_contains(own_params, param)"))
        .withColumn("shown", expr("IF(has_param, at_setting, overall)"))
        .selectExpr(
            "run_id",
            "param",
            "setting",
            "model",
            "has_param",
            "nvl(shown.n_configs, 0) AS n_configs",
            "shown.min_loss",
            "shown.ci95",
        )
    )
