"""A five-stage pipeline that turns raw documents into training tokens.

A corpus folder contains ``documents``, their quality ``labels`` and the ``benchmark`` to decontaminate against. Each
stage consumes the previous stage's output. All but the last preserve their input columns, including any
extra ones, and empty input produces empty output. Cheap filters run first, and boilerplate is removed before
the similarity join, where it would make unrelated documents look alike. Every stage processes the full text
without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cohortscope.catalog import read_table
from cohortscope.llm import bpe
from cohortscope.llm.decontamination import decontaminate
from cohortscope.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from cohortscope.llm.line_dedup import TemplateTreeConfig, drop_recurring_lines
from cohortscope.llm.quality_rules import MIN_WORDS, drop_rejected
from cohortscope.llm.tables import read_documents
from cohortscope.storage import materialize_step

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig()


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows get the same result, and a metric exactly at its threshold passes.
    """
    return drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines, drop rows left with fewer than ``MIN_WORDS`` words, and recompute ``n_chars``.

    A template is kept in the first text containing it and in its near-duplicates, which the similarity join drops later.
    Null and empty texts are dropped. Duplicate rows are kept and lose the same lines; a hash breaks ties on id.
    """
    cleaned_df = drop_recurring_lines(
        docs,
        TemplateTreeConfig(
            keep_first=True, spare_near_copies=NEAR_DUPLICATE_SIMILARITY.threshold
        ),
    )
    cleaned_df = cleaned_df.where(
        col("text").rlike(rf"\A\s*+(?:\S++\s++){{{MIN_WORDS - 1}}}\S")
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near-duplicates and duplicate rows, keeping the lowest id in each group.

    Ties are broken arbitrarily. Null and blank texts are never grouped.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains an n-gram from a benchmark item. Null and empty texts never match.

    Rows are checked independently of each other and of their ids, so duplicate rows get the same result.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and whether decoding reproduces the text.

    Null and empty texts have no tokens. Duplicate rows and rows with duplicate ids are preserved.
    """
    return bpe.encode_and_decode(docs, bpe.Vocabulary.read()).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_recurring_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result as Parquet to the shared folder and reading it back.

    Once a stage's output is written, its input and intermediate scratch tables are deleted.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_documents(spark, sf_dir)
        name, stage = STAGES[n_stages - 1]
        return materialize_step(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir),
            name,
            release_shuffles=True,
        )

    return run_stages(len(STAGES))
