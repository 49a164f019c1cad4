"""Test the end-to-end jobs and their published outputs, using small grids instead of the defaults."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from cohortscope import cli
from cohortscope.catalog import SCREENING_NUMERIC, read_table
from cohortscope.models.tuning import FAMILIES
from cohortscope.plans.training import TrainingOptions
from cohortscope.storage import list_current_versions, get_latest_version
from tests.helpers import frame, read_pandas_table

FAST_TRAINING_OPTIONS = TrainingOptions(
    grids={
        "logistic": {"C": [0.1, 1]},
        "rf": {"n_estimators": [10, 20], "max_depth": [3, None]},
        "xgb": {"n_estimators": [5, 10], "max_depth": [2], "learning_rate": [0.3]},
        "svm": {"C": [1, 10], "gamma": ["scale"]},
    }
)


def read_csv_output(directory: str, **options) -> pd.DataFrame:
    return pd.concat(
        [
            pd.read_csv(part, **options)
            for part in sorted(Path(directory).glob("*.csv"))
        ],
        ignore_index=True,
    )


def read_json_output(directory: str) -> dict:
    return json.loads(
        "".join(part.read_text() for part in Path(directory).glob("*.json"))
    )


def list_output_dirs(directory: str) -> set[str]:
    return {path.name for path in Path(directory).iterdir() if path.is_dir()}


@pytest.mark.parametrize(
    "grids",
    [{"logstic": {}}, {"rf": {"max_depth": 3}}, {"svm": {"kernel": ["linear"]}}],
)
def test_invalid_grid_raises_value_error(grids):
    with pytest.raises(ValueError):
        TrainingOptions(grids=grids)


@pytest.fixture
def quick_default_grids(monkeypatch):
    for name, grid in FAST_TRAINING_OPTIONS.grids.items():
        monkeypatch.setitem(
            FAMILIES,
            name,
            FAMILIES[name]._replace(grid={**FAMILIES[name].grid, **grid}),
        )


def test_cli_trains_on_csv_and_scores_with_saved_model(
    spark, small_dir, tmp_path, capsys
):
    path = str(tmp_path / "cohort.csv")
    cohort = read_pandas_table(small_dir, "screenings")[
        [*SCREENING_NUMERIC, "diagnosed"]
    ].rename(columns={"diagnosed": "Case"})
    cohort.to_csv(path, index=False)
    common_args = ["--data", path, "--family", "xgb"]
    grids = json.dumps(FAST_TRAINING_OPTIONS.grids)
    cli.main(
        [
            "train",
            *common_args,
            "--target",
            "Case",
            "--grids",
            grids,
            "--search-rows=500",
            "--output",
            f"{tmp_path}/model",
        ]
    )
    assert "XGB" in capsys.readouterr().out
    cli.main(
        [
            "search",
            "--data",
            path,
            "--target",
            "Case",
            "--grid",
            '{"C": [1]}',
            "--output",
            f"{tmp_path}/search",
        ]
    )
    assert (
        len(read_csv_output(f"{get_latest_version(spark, f'{tmp_path}/search')}/fits"))
        == 5
    )
    cli.main(
        [
            "score",
            *common_args,
            "--trained",
            f"{tmp_path}/model",
            "--output",
            f"{tmp_path}/new",
        ]
    )
    scores = pd.read_parquet(f"{get_latest_version(spark, f'{tmp_path}/new')}/scores")
    assert len(scores) == len(cohort) and scores.y_prob.between(0, 1).all()
    assert scores.mcv.isna().sum() == cohort.mcv.isna().sum() > 0
