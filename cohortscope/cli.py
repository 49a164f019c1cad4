"""The command line: one subcommand per end-to-end job."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from cohortscope.catalog import TARGET
from cohortscope.models.store import Classifier
from cohortscope.models.training_set import Limits
from cohortscope.models.tuning import FAMILIES
from cohortscope.plans.benchmark import run_benchmark
from cohortscope.plans.profile import run_profile
from cohortscope.plans.report import run_report
from cohortscope.plans.search import run_search
from cohortscope.plans.study import run_study
from cohortscope.plans.training import TrainingOptions, run_training
from cohortscope.plans.workflow import STAGES, run_workflow
from cohortscope.session import session_builder
from cohortscope.sources.cohort import CohortSource, read_any
from cohortscope.sources.csv_tree import csv_file_shapes
from cohortscope.storage import get_latest_version, publish, save_table

SHOWN_ROWS, SHOWN_CHARACTERS = 50, 200


def _build_cohort_source(args: argparse.Namespace) -> CohortSource:
    return CohortSource(
        args.data, args.target, args.id_column, args.features, args.multiline
    )


def _build_training_options(args: argparse.Namespace) -> TrainingOptions:
    given = vars(args) | {
        "limits": Limits(
            **{limit.name: getattr(args, limit.name) for limit in fields(Limits)}
        )
    }
    return TrainingOptions(
        **{option.name: given[option.name] for option in fields(TrainingOptions)}
    )


def _row_bound(text: str) -> int | None:
    return None if text == "all" else int(text)


def discover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the CSV files under some folders, with their size and shape."""
    return csv_file_shapes(spark, args.roots, args.target)


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile a labelled cohort."""
    return run_profile(spark, _build_cohort_source(args), args.output, args.tsne)


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune, refit, evaluate and save one model family."""
    return run_training(
        spark,
        _build_cohort_source(args),
        args.family,
        args.output,
        _build_training_options(args),
        args.explain,
    ).metrics


def search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cross-validate one family's whole grid on all rows, and refit and save the winner."""
    fits = run_search(
        spark,
        _build_cohort_source(args),
        args.family,
        args.output,
        args.grid,
        args.folds,
    )
    return fits.orderBy("config_no", "fold")


def benchmark(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare model families on one hold-out."""
    return run_benchmark(
        spark,
        _build_cohort_source(args),
        args.output,
        _build_training_options(args),
        args.families,
    ).orderBy("place")


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank a comparison sheet and write its headline figures."""
    return run_report(spark, args.comparison, args.output, args.profile)


def study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile, benchmark and report in one run."""
    return run_study(
        spark,
        _build_cohort_source(args),
        args.output,
        _build_training_options(args),
        args.tsne,
    )


def workflow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, benchmark and report, keeping the stages that an earlier run finished."""
    return run_workflow(
        spark,
        _build_cohort_source(args),
        args.output,
        args.family,
        _build_training_options(args),
        args.stop_after,
    )


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score new rows with a model that train or benchmark published."""
    classifier = Classifier.load(
        spark, f"{get_latest_version(spark, args.trained)}/models/{args.family}"
    )
    rows = read_any(spark, args.data, args.multiline)
    with publish(spark, args.output) as version:
        return save_table(
            classifier.score(rows, args.keep or rows.columns), f"{version}/scores"
        )


def _build_parser() -> argparse.ArgumentParser:
    output, data, target, cohort, tuning = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    defaults = TrainingOptions()
    output.add_argument(
        "--output", required=True, help="folder in which the results are published"
    )
    data.add_argument(
        "--data", required=True, help="Parquet or headed CSV: a file, or a folder tree"
    )
    data.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether quoted CSV fields may hold line breaks",
    )
    target.add_argument(
        "--target", default=TARGET, help="the 0/1 label column (default: %(default)s)"
    )
    cohort.add_argument("--id-column", help="a unique row id (default: the row number)")
    cohort.add_argument(
        "--features", nargs="+", help="default: every column but the target and the id"
    )
    tuning.add_argument(
        "--imbalance-below",
        type=float,
        default=defaults.imbalance_below,
        help="oversample if the minority is under this percentage of the majority (default: %(default)s)",
    )
    tuning.add_argument(
        "--entropy-below",
        type=float,
        default=defaults.entropy_below,
        help="oversample if the labels carry fewer bits than this (default: %(default)s)",
    )
    for name, default, meaning in (
        (
            "--search-rows",
            defaults.limits.search_rows,
            "rows that the trial models of a tree search learn from",
        ),
        (
            "--tree-rows",
            defaults.limits.tree_rows,
            "rows in the bootstrap of a forest's tree",
        ),
    ):
        tuning.add_argument(
            name,
            type=_row_bound,
            default=default,
            help=f"{meaning}, or 'all' (default: {default or 'all'})",
        )
    for name, default, meaning in (
        (
            "--landmarks",
            defaults.limits.landmarks,
            "rows through which the RBF kernel is approximated",
        ),
        (
            "--shap-standard-error",
            defaults.shap_standard_error,
            "precision of a kernel model's attributions",
        ),
    ):
        tuning.add_argument(
            name,
            type=type(default),
            default=default,
            help=f"{meaning} (default: %(default)s)",
        )
    tuning.add_argument(
        "--explained-rows",
        type=int,
        help="explain a sample of the test rows (default: all)",
    )
    tuning.add_argument("--test-size", type=float, default=defaults.test_size)
    tuning.add_argument("--folds", type=int, default=defaults.folds)
    tuning.add_argument("--seed", type=int, default=defaults.seed)
    tuning.add_argument(
        "--grids",
        type=json.loads,
        default={},
        help='JSON, such as {"rf": {"max_depth": [5, null]}}',
    )

    parser = argparse.ArgumentParser(prog="cohortscope", description=__doc__)
    parser.add_argument(
        "--log-level", default="ERROR", help="Spark's log level (default: %(default)s)"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        own = commands.add_parser(
            job.__name__, parents=parents, help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        return own

    modelling = (data, target, cohort, tuning, output)
    command(discover, target).add_argument(
        "roots", nargs="+", help="folders to search; absent ones are skipped"
    )
    command(profile, data, target, cohort, output).add_argument(
        "--tsne", action="store_true", help="add a t-SNE map"
    )
    own = command(train, *modelling)
    own.add_argument("--family", choices=FAMILIES, default="logistic")
    own.add_argument(
        "--explain",
        action="store_true",
        help="add importances, attributions and a projection",
    )
    own = command(search, data, target, cohort, output)
    own.add_argument("--family", choices=FAMILIES, default="logistic")
    own.add_argument("--folds", type=int, default=defaults.folds)
    own.add_argument(
        "--grid", type=json.loads, help='JSON, such as {"max_depth": [5, null]}'
    )
    command(benchmark, *modelling).add_argument(
        "--families", nargs="+", choices=FAMILIES, default=list(FAMILIES)
    )
    own = command(report, output)
    own.add_argument(
        "--comparison",
        required=True,
        help="the comparison sheet, as Parquet or headed CSV",
    )
    own.add_argument("--profile", help="output folder of a profile to include")
    command(study, *modelling).add_argument(
        "--tsne", action="store_true", help="add a t-SNE map to the profile"
    )
    own = command(workflow, *modelling)
    own.add_argument("--family", choices=FAMILIES, default="rf")
    own.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    own = command(score, data, output)
    own.add_argument(
        "--trained", required=True, help="output folder of train or benchmark"
    )
    own.add_argument("--family", choices=FAMILIES, required=True)
    own.add_argument(
        "--keep",
        nargs="+",
        help="input columns to keep beside the scores (default: all)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        result = args.job(spark, args)
    except (ValueError, OSError) as error:
        raise SystemExit(f"cohortscope: {error}") from error
    result.show(SHOWN_ROWS, truncate=SHOWN_CHARACTERS)
