"""The training job: from a raw cohort to a tuned, evaluated and saved model."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, NumericType

from cohortscope.embedding import pca
from cohortscope.explain.classifier import attributions, feature_importance
from cohortscope.explain.summary import shap_summary
from cohortscope.functions.columns import column
from cohortscope.models.store import Classifier
from cohortscope.models.training_set import Limits, TrainingSet, training_set
from cohortscope.models.tuning import (
    Grid,
    get_family,
    resolve_grid,
    grid_search,
    refit_best,
)
from cohortscope.operators import balance, curves, metrics, sampling, searches
from cohortscope.operators.leaderboard import SHEET_COLUMNS, comparison_table
from cohortscope.operators.prepare import fill_missing
from cohortscope.session import run_concurrently
from cohortscope.sources.cohort import Cohort, CohortSource
from cohortscope.sources.csv import write_csv
from cohortscope.storage import materialize, publish, save_table

COMPARISON = "comparison"
BY_MODEL = ["model"]

# Training adds columns of these names beside the cohort's own.
_RESERVED = (
    "split",
    "fold",
    "n_copies",
    "model",
    "model_id",
    "intercept",
    "weights",
    "margin",
    "y_prob",
    "y_pred",
    "unit",
    "base_value",
    "model_output",
)


@dataclass(frozen=True)
class TrainingOptions:
    """How a cohort is split, when it is oversampled, and any ``grids`` by family that replace the defaults.

    ``limits`` bound the rows that trees and kernels learn from. Attributions cover every test row, unless
    ``explained_rows`` asks for a random sample of them. A kernel model's are estimated to ``shap_standard_error``.
    """

    imbalance_below: float = balance.IMBALANCE_THRESHOLD
    entropy_below: float = balance.ENTROPY_THRESHOLD
    test_size: float = sampling.TEST_SIZE
    folds: int = sampling.FOLDS
    seed: int = sampling.SEED
    grids: Mapping[str, Grid] = field(default_factory=dict)
    limits: Limits = Limits()
    explained_rows: int | None = None
    shap_standard_error: float = 0.005

    def __post_init__(self) -> None:
        for family, grid in self.grids.items():
            resolve_grid(family, grid)
        if not 0 < self.test_size < 1 or self.folds < 2:
            raise ValueError(
                "Training needs a test_size between 0 and 1 and at least two folds"
            )


@dataclass(frozen=True)
class Experiment:
    """A cohort whose ``rows`` are split, with its training part cached for fitting."""

    cohort: Cohort
    rows: DataFrame
    train: TrainingSet
    resampled: bool
    options: TrainingOptions

    def part(self, split: str) -> DataFrame:
        return self.rows.where(col("split") == split)

    def score(self, classifier: Classifier, rows: DataFrame | None = None) -> DataFrame:
        keep = [self.cohort.id_column, self.cohort.target, "split"]
        return classifier.score(self.rows if rows is None else rows, keep)


def check_columns(cohort: Cohort) -> None:
    types = {entry.name: entry.dataType for entry in cohort.rows.schema}
    if text := [
        name
        for name in cohort.features
        if not isinstance(types[name], (NumericType, BooleanType))
    ]:
        raise ValueError(
            f"Models take numeric or boolean features only; encode or leave out {', '.join(text)}"
        )
    if taken := [name for name in types if name.lower() in _RESERVED]:
        raise ValueError(
            f"Rename the column {', '.join(taken)}: training writes one of that name"
        )


@contextmanager
def experiment(cohort: Cohort, options: TrainingOptions) -> Iterator[Experiment]:
    """Split a cohort and, if its classes are uneven, oversample the training rows.

    Balance is judged before the split. Test rows take no part in filling, oversampling or fitting.
    """
    check_columns(cohort)

    def is_uneven() -> bool:
        gate = balance.flag_imbalanced_groups(
            cohort.rows,
            cohort.target,
            (),
            options.imbalance_below,
            options.entropy_below,
        )
        return bool(gate.first()["resample"])

    rows, resampled = run_concurrently(
        [
            lambda: sampling.stratified_split(
                cohort.rows,
                cohort.id_column,
                cohort.target,
                options.test_size,
                options.seed,
                options.folds,
            ),
            is_uneven,
        ]
    )
    with training_set(
        rows.where("split = 'train'"),
        cohort.id_column,
        cohort.features,
        cohort.target,
        options.folds,
        resampled,
        options.seed,
        options.limits,
    ) as train:
        yield Experiment(cohort, rows, train, resampled, options)


@dataclass(frozen=True)
class TunedModel:
    """A family's refitted winner, the ``records`` of its search, and its test rows' ``attributions`` if known."""

    classifier: Classifier
    records: DataFrame
    attributions: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, version: str, family: str, explained: bool = False
    ) -> TunedModel:
        """From a published training or benchmark.

        With ``explained`` its attributions come along, which hold only for the same cohort under the same options.
        """
        classifier = Classifier.load(spark, f"{version}/models/{family}")
        known = (
            spark.read.parquet(f"{version}/attributions/{family}")
            if explained
            else None
        )
        return cls(
            classifier, spark.read.parquet(f"{version}/search_records/{family}"), known
        )


def tune_model(trial: Experiment, family: str) -> TunedModel:
    """Search a family's grid on the training folds and refit the winner on all training rows."""
    search = grid_search(trial.train, family, trial.options.grids.get(family))
    return TunedModel(
        refit_best(trial.train, search), search.records(trial.rows.sparkSession)
    )


def _projection_tables(trial: Experiment) -> dict[str, Callable[[], DataFrame]]:
    """Two components of what the model saw and was tested on: the filled training rows, copies too, and test rows."""
    cohort, train = trial.cohort, trial.train
    seen = (
        sampling.explode_copies(train.rows).select(*train.cells).toDF(*cohort.features)
    )
    tested = fill_missing(trial.part("test"), train.fills).select(
        *map(column, cohort.features)
    )
    components = pca.principal_components(
        seen.union(tested), cohort.features, fills=train.fills
    )
    return {
        "components": lambda: components.project_with_ratios(
            trial.rows, [cohort.id_column, cohort.target]
        ),
        "loadings": lambda: components.loadings(trial.rows.sparkSession).coalesce(1),
    }


def _test_attributions(trial: Experiment, classifier: Classifier) -> DataFrame:
    cohort, rows = trial.cohort, trial.part("test")
    if trial.options.explained_rows:
        rows = sampling.bounded_sample(
            rows, cohort.id_column, trial.options.explained_rows, trial.options.seed
        )
    keep = [cohort.id_column, *cohort.features]
    return attributions(
        classifier, rows, trial.part("train"), keep, trial.options.shap_standard_error
    )


def _write_explanations(trial: Experiment, tuned: TunedModel, version: str) -> None:
    spark = trial.rows.sparkSession
    cohort = trial.cohort
    classifier = tuned.classifier
    family = tuned.classifier.family
    explained = (
        _test_attributions(trial, classifier)
        if tuned.attributions is None
        else tuned.attributions
    )
    explained = save_table(explained, f"{version}/attributions/{family}")
    write_csv(
        shap_summary(explained, cohort.features).orderBy("place"),
        f"{version}/shap_summary/{family}",
    )
    importance = feature_importance(spark, classifier)
    if not importance.isEmpty():
        write_csv(importance.coalesce(1), f"{version}/importances/{family}")


def write_model(
    trial: Experiment, tuned: TunedModel, version: str, explain: bool
) -> DataFrame:
    """Write what belongs to one family, and return its stored hold-out scores."""
    spark = trial.rows.sparkSession
    classifier = tuned.classifier
    family = tuned.classifier.family

    def test_scores() -> DataFrame:
        scores = trial.score(classifier, trial.part("test")).select(
            lit(1).cast("bigint").alias("run_id"),
            lit(family.upper()).alias("model"),
            column(trial.cohort.id_column),
            column(trial.cohort.target).alias("y_true"),
            "y_prob",
            "y_pred",
            "margin",
        )
        return save_table(scores, f"{version}/test_scores/{family}")

    def cv_table() -> DataFrame:
        return searches.with_fold_columns(
            searches.cv_results(tuned.records), trial.options.folds
        ).orderBy("config_no")

    scores, *_ = run_concurrently(
        [
            test_scores,
            lambda: classifier.save(spark, f"{version}/models/{family}"),
            lambda: tuned.records.coalesce(1).write.parquet(
                f"{version}/search_records/{family}"
            ),
            lambda: write_csv(cv_table(), f"{version}/cv_results/{family}"),
            lambda: write_csv(
                searches.param_sensitivity(tuned.records),
                f"{version}/param_sensitivity/{family}",
            ),
            *([partial(_write_explanations, trial, tuned, version)] if explain else []),
        ]
    )
    return scores


def write_evaluation(
    scores: DataFrame,
    records: DataFrame,
    version: str,
    more: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    """Write the hold-out tables of one or more models, plus ``more``, and return their comparison."""

    def comparison() -> DataFrame:
        table = materialize(
            comparison_table(scores, records).withColumnRenamed("n_rows", "n_test")
        )
        write_csv(
            table.orderBy("place").select(*SHEET_COLUMNS, "n_test"),
            f"{version}/{COMPARISON}",
        )
        return table.drop("run_id")

    def writer(name: str, table: Callable[[], DataFrame]) -> Callable[[], None]:
        return lambda: table().write.parquet(f"{version}/{name}")

    operators = (
        metrics.confusion_matrix,
        metrics.classification_report,
        curves.roc_curve,
        curves.pr_curve,
    )
    tables = {
        operator.__name__: partial(operator, scores, BY_MODEL) for operator in operators
    } | dict(more)
    return run_concurrently(
        [comparison, *(writer(name, table) for name, table in tables.items())]
    )[0]


@dataclass(frozen=True)
class TrainingResult:
    """The published ``version``, its classifier, and in ``metrics`` one row about the hold-out."""

    version: str
    classifier: Classifier
    trial: Experiment
    metrics: DataFrame

    @property
    def resampled(self) -> bool:
        return self.trial.resampled

    @cached_property
    def scores(self) -> DataFrame:
        """Every labelled row with its ``split``."""
        return self.trial.score(self.classifier)


def run_training(
    spark: SparkSession,
    source: CohortSource,
    family: str,
    output_dir: str,
    options: TrainingOptions = TrainingOptions(),
    explain: bool = False,
) -> TrainingResult:
    """Split, rebalance, tune, refit and evaluate one family, and publish it in place of any earlier model.

    ``explain`` adds the ranked importances, the test rows' attributions and a two-component projection.
    """
    get_family(family)
    cohort = source.load(spark)
    with publish(spark, output_dir) as version, experiment(cohort, options) as trial:
        tuned = tune_model(trial, family)
        projection = (
            _projection_tables(trial)
            if explain and len(cohort.features) >= pca.MIN_FEATURES
            else {}
        )
        evaluated = write_evaluation(
            write_model(trial, tuned, version, explain),
            tuned.records,
            version,
            projection,
        )
    return TrainingResult(version, tuned.classifier, trial, evaluated)
