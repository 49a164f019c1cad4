"""Save classifiers as Parquet, and load individual classifiers or entire model tables."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from cohortscope.functions.columns import fill_non_finite, string_array_literal
from cohortscope.models.fitted import (
    KernelModel,
    LinearModel,
    Model,
    Record,
    TreeEnsemble,
)
from cohortscope.models.scoring import score
from cohortscope.models.tree_table import TreeTable, pack_trees
from cohortscope.models.trees import NODE
from cohortscope.session import get_parallelism
from cohortscope.storage import exists, write_scratch_table

# Models are sent to every task, so a model table must be within these limits to be loaded.
MAX_MODELS = 1000
MAX_MODEL_BYTES = 512 * 2**20

# SQL expressions for the in-memory size of each large model column, in bytes.
_SIZE_EXPRS = {
    "weights": "8L * size(weights)",
    "nodes": f"{NODE.itemsize}L * size(nodes)",
    "vectors": "8L * size(flatten(vectors.coords))",
    "background": "8L * size(flatten(background))",
}


def _read_records(models_df: DataFrame) -> Iterator[Record]:
    """Yield one record per ``model_id``. An ensemble may span several rows, such as one per tree."""
    size_expr = " + ".join(
        sql for name, sql in _SIZE_EXPRS.items() if name in models_df.columns
    )
    n_models, n_bytes = models_df.selectExpr(
        "count(DISTINCT model_id)", f"nvl(sum({size_expr}), 0)"
    ).first()
    if n_models > MAX_MODELS or n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"At most {MAX_MODELS} models or {MAX_MODEL_BYTES} bytes load at once; filter the table"
        )
    arrow_table = models_df.toArrow()
    for model_id in arrow_table["model_id"].unique():
        rows = arrow_table.filter(pc.field("model_id") == model_id)
        record = {name: rows[name][0] for name in rows.column_names}
        yield (
            record | {"nodes": pc.list_flatten(rows["nodes"])}
            if "nodes" in record
            else record
        )


def _model_from_record(record: Record) -> Model:
    model_class = (
        TreeEnsemble
        if "nodes" in record
        else KernelModel if "vectors" in record else LinearModel
    )
    return model_class.from_record(record)


def load_models(models_df: DataFrame) -> dict[int, Model]:
    """Load the linear, tree or kernel models in a model table, keyed by ``model_id``."""
    return {
        record["model_id"].as_py(): _model_from_record(record)
        for record in _read_records(models_df)
    }


@dataclass(frozen=True)
class Classifier:
    """A fitted model with the metadata needed to score raw rows.

    ``fills`` maps each feature to its imputation value, in model order.
    """

    family: str
    params: Mapping
    fills: Mapping[str, float]
    model: LinearModel | KernelModel | TreeTable

    @property
    def features(self) -> list[str]:
        return list(self.fills)

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` unchanged, plus ``margin``, ``y_prob`` and ``y_pred``.

        Missing feature values are imputed with their training medians.
        """
        inputs = {
            f"_input{position}": fill_non_finite(*entry)
            for position, entry in enumerate(self.fills.items())
        }
        if isinstance(self.model, TreeTable):
            return self.model.score(df.withColumns(inputs), list(inputs), keep_cols)
        return score(
            df.withColumns(inputs), list(inputs), {0: self.model}, keep_cols
        ).drop("model_id")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write Parquet in the model table schema, one row per tree, plus the family, params, features and fills."""
        if isinstance(self.model, TreeTable):
            model_df = self.model.as_model_table()
        else:
            model_df = spark.createDataFrame(pa.table(self.model.to_record()))
        model_df.select(
            lit(self.family).alias("family"),
            lit(json.dumps(dict(self.params), sort_keys=True)).alias("params"),
            string_array_literal(self.features).alias("features"),
            lit(list(map(float, self.fills.values()))).alias("fills"),
            "*",
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved classifier. Trees stay in a distributed table, so an ensemble can be of any size."""
        if not exists(spark, path):
            raise FileNotFoundError(f"No saved model at {path}")
        model_df = spark.read.parquet(path)
        family, params, features, fills = model_df.select(
            "family", "params", "features", "fills"
        ).first()
        if "nodes" in model_df.columns:
            nodes_df = model_df.select(inline("nodes")).withColumn(
                "part", col("tree_no")
            )
            trees_df = write_scratch_table(
                pack_trees(nodes_df, get_parallelism(spark)), "trees"
            )
            model = TreeTable.of(model_df.select("boosted").first().boosted, trees_df)
        else:
            model = load_models(model_df.withColumn("model_id", lit(0)))[0]
        return cls(family, json.loads(params), dict(zip(features, fills)), model)
