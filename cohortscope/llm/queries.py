"""Queries that apply the text operators to a corpus directory. Each takes ``(spark, data_dir)``.

They return audit tables: one row per document or conversation, with counts and SHA-256 digests for
comparing results across runs or with other tools without transferring the full outputs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortscope.catalog import read_table
from cohortscope.llm import bpe, pii_labelers, secret_scan
from cohortscope.llm.batches import iter_slices
from cohortscope.llm.chat import (
    MAX_PART_BYTES,
    format_conversations,
    parse_tagged_turns,
    unescape,
)
from cohortscope.llm.decontamination import find_contamination
from cohortscope.llm.filter_audit import (
    REPEAT_FILTER,
    TEXT_FILTERS,
    audit_filter_orders,
    evaluate_standard_filters,
)
from cohortscope.llm.infilling import fill_in_middle, restore_original_text
from cohortscope.llm.jaccard_join import find_near_duplicate_groups
from cohortscope.llm.language_id import fit_language_models, identify_language
from cohortscope.llm.line_dedup import dedup_lines
from cohortscope.llm.mixing import MixtureConfig, cyclic_weights, plan_mix
from cohortscope.llm.pii import find_personal_data, fit_span_classifiers
from cohortscope.llm.quality_classifier import fit_quality_model, score_quality
from cohortscope.llm.quality_rules import evaluate_documents
from cohortscope.llm.spans import format_spans
from cohortscope.llm.tables import read_documents

QUALITY_CUTOFF = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE = MixtureConfig(budget=1.5, max_epochs=2)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _summarise_spans(scanned_docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    counts = [
        expr(f"bigint(size(filter(base_spans, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in base_kinds
    ]
    digest = sha2(format_spans(col("base_spans")), 256).alias("base_sha256")
    return scanned_docs.select(
        "doc_id", *counts, digest, format_spans(col("spans")).alias("spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good. Labels in the 20% ``held_out`` fold are not trained on."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and whether it passes the quality rules, with cutoffs certified per language."""
    evaluated_docs = evaluate_documents(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    measure_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_docs.select(
        "doc_id", *measure_cols, "base_failed", "kept", "failed_rules"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and the items they match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, using classifiers trained on weak labels from the same corpus."""
    docs = read_documents(spark, data_dir)
    return _summarise_spans(
        find_personal_data(docs, fit_span_classifiers(docs)), pii_labelers.BASE_KINDS
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Texts and labels in the 25% ``held_out`` fold are not trained on."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    predictions = identify_language(docs, fit_language_models(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials and other high-entropy strings in each document."""
    return _summarise_spans(
        secret_scan.find_secrets(read_documents(spark, data_dir)),
        secret_scan.BASE_KINDS,
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids (little-endian 32-bit) and decoded text."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), bpe.Vocabulary.read(), packed=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in parse_tagged_turns(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def audit_formatting(
    turns: DataFrame, max_part_bytes: int = MAX_PART_BYTES
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the formatted output alone.

    Single-part conversations are hashed without a further shuffle. Hashing is sequential, so multi-part
    conversations are repartitioned by ``conv_id`` and each streams through one task, a part at a time.
    """
    schema = StructType.fromDDL(
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in batches
            for row_slice in iter_slices(batch["formatted"])
            for row in batch[row_slice].to_pylist()
        )
        conversations = (
            _digest_conversation(*group)
            for group in groupby(parts, lambda part: part["conv_id"])
        )
        for rows in batched(conversations, 4096):
            yield pa.RecordBatch.from_pylist(list(rows), to_arrow_schema(schema))

    formatted = format_conversations(turns, max_part_bytes=max_part_bytes)
    sorted_parts = (
        formatted.where("in_parts")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted.where("NOT in_parts")
        .union(sorted_parts)
        .mapInArrow(compute_digests, schema)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across the corpus."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mixture 1.5x the corpus size, capped at two epochs per source."""
    mix_plan = plan_mix(
        read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS), MIXTURE
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals (total, good and toxic) per language at each step of every ordering of the five standard filters."""
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(
            expr("bool_or(quality = 1) AS is_good"),
            expr("bool_or(toxic = 1) AS is_toxic"),
        )
    )
    filter_results = evaluate_standard_filters(
        read_documents(spark, data_dir), col("lang")
    ).join(labels, "doc_id", "left")
    failures = {
        filter_id: col(filter_id) for filter_id in (*TEXT_FILTERS, REPEAT_FILTER)
    }
    tracked_labels = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    return audit_filter_orders(
        filter_results, failures, col("part"), tracked_labels
    ).selectExpr("* EXCEPT (`filter`)", "`filter`")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the text restored from it."""
    return fill_in_middle(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_original_text(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )
