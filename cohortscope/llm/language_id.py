"""Language identification using character language models, with calibrated rejection of unknown languages."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cohortscope.functions.columns import column
from cohortscope.llm.batches import broadcast, sliced_udf, iter_slices
from cohortscope.llm.frames import (
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from cohortscope.llm.kneser_ney import (
    ALL_CONTEXTS,
    SYMBOL_BITS,
    Alphabet,
    CharacterModel,
    NgramCounts,
    compute_surprisal_bits,
)
from cohortscope.llm.model_blocks import (
    ModelBlocks,
    iter_order_stats,
    ngram_counts_to_numpy,
    ngram_suffix,
)
from cohortscope.llm.network import fit_temperature, softmax
from cohortscope.storage import write_scratch_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
BLOCK_NGRAMS = 4_000_000
MAX_CALIBRATION_ROWS = 10_000

# Distinct texts a language needs before up to 10% of them are held out for calibration.
_MIN_CALIBRATION_TEXTS = 30
# The standard error of a mean over n symbols scales as 1 / sqrt(n), until topic and style variance dominates.
_SATURATION_LENGTH = 400


@dataclass(frozen=True)
class LanguageModels:
    """One model per language, with its baseline in-language entropy (``usual``) and the calibration parameters.

    Large models are held in memory only for ``contexts``; the remaining blocks are in ``stored``. Their methods then
    require the ``stored_bits`` of the texts, which ``identify_language`` supplies.
    """

    alphabet: Alphabet
    languages: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    temperature: float = 1.0
    max_excess: float = math.inf
    contexts: range = ALL_CONTEXTS
    stored: ModelBlocks | None = None

    def cross_entropies(
        self, texts: pa.Array, stored_bits: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per symbol of each text under each model, and the text lengths in symbols."""
        bits, lengths = compute_surprisal_bits(
            self.alphabet, self.models, self.contexts, texts
        )
        if stored_bits is not None:
            bits += stored_bits.flatten().to_numpy().reshape(bits.shape)
        elif self.contexts != ALL_CONTEXTS:
            raise ValueError(
                "These models are stored in blocks, so apply them with identify_language"
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def excess(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's excess cross-entropy over its best model's baseline, normalised for text length."""
        deviation = entropies.min(axis=1) - self.usual[entropies.argmin(axis=1)]
        return deviation / np.sqrt(1 / np.maximum(lengths, 1) + 1 / _SATURATION_LENGTH)

    def identify(self, texts: pa.Array, stored_bits: pa.Array | None = None) -> tuple:
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                [0.0] * len(texts),
                [None] * len(texts),
                [True] * len(texts),
            )
        entropies, lengths = self.cross_entropies(texts, stored_bits)
        has_no_letters = np.array(
            [not any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
        )
        return (
            np.where(
                has_no_letters,
                UNDETERMINED,
                np.array(self.languages, object)[entropies.argmin(axis=1)],
            ),
            np.where(
                has_no_letters,
                0,
                softmax(_entropy_logits(entropies, lengths) / self.temperature).max(
                    axis=1
                ),
            ),
            pa.array(entropies.min(axis=1), mask=has_no_letters),
            has_no_letters | (self.excess(entropies, lengths) > self.max_excess),
        )


def _entropy_logits(entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return -entropies * np.sqrt(lengths)[:, None]


def _calibration_predicate(examples: DataFrame, max_rows: int) -> Column:
    """Return a predicate that selects the holdout by text hash, so that duplicates land in the same split."""
    text_counts = (
        examples.groupBy("language")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name over {MAX_LANGUAGES} languages")
    fractions = {
        name: min(0.1, max_rows / len(text_counts) / count)
        for name, count in text_counts
        if count >= _MIN_CALIBRATION_TEXTS
    }
    if not fractions:
        return lit(False)
    holdout_fraction = map_from_arrays(
        lit(list(fractions)), lit(list(fractions.values()))
    )[col("language")]
    return pmod(xxhash64("text"), lit(2**52)) / 2**52 < coalesce(
        holdout_fraction, lit(0)
    )


def _group_by_language(df: DataFrame) -> dict[str, pa.Table]:
    table = df.toArrow()
    return {
        name: table.filter(pc.equal(table["language"], name))
        for name in table["language"].unique().to_pylist()
    }


def _select_top_ngrams(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Select up to ``max_ngrams`` four-grams by in-language relative frequency. Ties are kept or dropped together."""
    # A language with n training symbols has at most sqrt(2n) distinct counts, so these windows process few rows.
    histogram = counts.groupBy("language", "n").agg(F.count("*").alias("size"))
    histogram = histogram.withColumn(
        "share", expr("n / sum(n * size) OVER (PARTITION BY language)")
    )
    histogram = histogram.withColumn(
        "needed", expr("sum(size) OVER (ORDER BY share DESC)")
    )
    cutoffs = (
        histogram.where(col("needed") <= max_ngrams)
        .groupBy("language")
        .agg(F.min("n").alias("cutoff"))
    )
    return (
        counts.join(F.broadcast(cutoffs), "language")
        .where("n >= cutoff")
        .select("language", "ngram")
    )


def _build_pruned_models(
    counts: DataFrame, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Build models of the most frequent four-grams and their suffixes, with statistics from the unpruned ``counts``."""
    top_ngrams = write_scratch_table(
        _select_top_ngrams(counts, max_ngrams), "kept-ngrams"
    )
    stats_by_language = {}
    for order, order_counts, counts_of_counts in iter_order_stats(counts):
        ngrams = order_counts.withColumn(
            "context", shiftrightunsigned("ngram", SYMBOL_BITS)
        )
        totals = ngrams.groupBy("language", "context").agg(F.sum("n").alias("total"))
        ngrams = ngrams.join(top_ngrams, ["language", "ngram"], "left_semi").join(
            totals, ["language", "context"]
        )
        for language, table in _group_by_language(ngrams.drop("context")).items():
            pruned_counts = NgramCounts(
                *ngram_counts_to_numpy(table),
                table["total"].to_numpy(),
                *counts_of_counts[language],
            )
            stats_by_language.setdefault(language, []).insert(0, pruned_counts)
        top_ngrams = top_ngrams.select("language", ngram_suffix(order - 1)).distinct()
    return {
        language: CharacterModel.of(counts_by_order)
        for language, counts_by_order in stats_by_language.items()
    }


def _estimate_models(
    examples: DataFrame, max_ngrams: int | None, block_ngrams: int
) -> LanguageModels:
    alphabet = Alphabet.build()
    alphabet_bc = broadcast(examples.sparkSession, alphabet)

    def count_ngrams(texts: pa.Array, language: str) -> pa.Table:
        ngrams, counts = np.unique(
            alphabet_bc.value.ngrams(texts)[0], return_counts=True
        )
        return pa.table(
            {
                "language": pa.repeat(language, len(ngrams)),
                "ngram": ngrams.view(np.int64),
                "n": counts,
            }
        )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for row_slice in iter_slices(texts):
                    yield from count_ngrams(texts[row_slice], language).to_batches()

    partial_counts = examples.mapInArrow(
        count_partition_ngrams, "language string, ngram bigint, n bigint"
    )
    counts = write_scratch_table(
        partial_counts.groupBy("language", "ngram").agg(F.sum("n").alias("n")),
        "ngram-counts",
    )
    n_ngrams = counts.count()
    contexts = ALL_CONTEXTS
    stored_blocks = None
    if max_ngrams is not None and n_ngrams > max_ngrams:
        fitted_models = _build_pruned_models(counts, max_ngrams)
    elif n_ngrams <= block_ngrams:
        fitted_models = {
            name: CharacterModel.estimate(*ngram_counts_to_numpy(table))
            for name, table in _group_by_language(counts).items()
        }
    else:
        model_blocks = ModelBlocks.cut(counts, block_ngrams)
        contexts, *remaining_blocks = model_blocks.blocks
        fitted_models = dict(zip(model_blocks.languages, model_blocks.models(contexts)))
        stored_blocks = (
            replace(model_blocks, blocks=remaining_blocks) if remaining_blocks else None
        )
    languages = sorted(fitted_models)
    models = [fitted_models[language] for language in languages]
    baselines = np.full(len(languages), math.inf)
    return LanguageModels(
        alphabet, languages, models, baselines, contexts=contexts, stored=stored_blocks
    )


def _apply_models(
    docs: DataFrame, models: LanguageModels, score_fn: Callable[..., tuple], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``score_fn`` with the models, the texts and any stored bits."""
    models_bc = broadcast(docs.sparkSession, replace(models, stored=None))
    score_udf = sliced_udf(lambda *columns: score_fn(models_bc.value, *columns), schema)
    if models.stored is None:
        return with_struct_fields(docs, score_udf(sanitized_text()))
    bits_col = unique_column_name(docs, "stored_bits")
    return with_struct_fields(
        models.stored.beside_bits(docs, models.alphabet, bits_col),
        score_udf(sanitized_text(), bits_col),
    ).drop(bits_col)


def _calibrate(
    models: LanguageModels, holdout: DataFrame, false_rejection: float
) -> LanguageModels:
    """Fit the temperature and set the rejection threshold to a split-conformal quantile of holdout excess entropy."""

    def compute_entropies(language_models: LanguageModels, *columns: pa.Array) -> tuple:
        entropies, lengths = language_models.cross_entropies(*columns)
        return list(entropies), lengths

    holdout = holdout.where(col("language").isin(models.languages)).distinct()
    scored = _apply_models(
        holdout, models, compute_entropies, "entropies array<double>, length bigint"
    )
    table = scored.where("length > 0").drop("text").toArrow()
    if not len(table):
        return models
    entropies = np.stack(table["entropies"].to_numpy())
    lengths = table["length"].to_numpy()
    labels = pc.index_in(table["language"], pa.array(models.languages)).to_numpy()
    baselines = [
        np.median(entropies[labels == idx, idx]) if idx in labels else math.inf
        for idx in range(len(models.models))
    ]
    models = replace(
        models,
        usual=np.array(baselines),
        temperature=fit_temperature(_entropy_logits(entropies, lengths), labels),
    )
    excess = np.append(np.sort(models.excess(entropies, lengths)), math.inf)
    return replace(
        models, max_excess=excess[math.ceil(len(excess) * (1 - false_rejection)) - 1]
    )


def fit_language_models(
    docs: DataFrame,
    language_col: str = "lang",
    false_rejection: float = 0.01,
    max_ngrams: int | None = None,
    calibration_rows: int = MAX_CALIBRATION_ROWS,
    block_ngrams: int = BLOCK_NGRAMS,
) -> LanguageModels:
    """Fit one model for each non-null value of ``language_col``.

    Up to about ``calibration_rows`` texts are held out, and the models include every four-gram of the rest. The
    holdout calibrates a threshold that rejects about ``false_rejection`` of texts in a known language. A language
    with too few texts to calibrate still gets a model but is never rejected.

    ``block_ngrams`` limits the size of each broadcast and does not affect results: larger models are stored as a
    table and need one scan per block. Set ``max_ngrams`` to trade exactness for a single scan; the rarest
    four-grams beyond that limit are then pruned and scored by backing off to their suffixes.
    """
    if not 0 < false_rejection < 1:
        raise ValueError("false_rejection must lie in (0, 1)")
    if block_ngrams < 1 or not 0 <= (max_ngrams or 0) <= block_ngrams:
        raise ValueError(
            "block_ngrams must be positive, and max_ngrams must fit into one block"
        )
    examples = docs.select(
        column(language_col).cast("string").alias("language"),
        sanitized_text().alias("text"),
    )
    examples = examples.where("language IS NOT NULL")
    is_holdout = _calibration_predicate(examples, calibration_rows)
    models = _estimate_models(examples.where(~is_holdout), max_ngrams, block_ngrams)
    return _calibrate(models, examples.where(is_holdout), false_rejection)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, its ``cross_entropy`` and a ``rejected`` flag.

    The prediction is the language with the lowest cross-entropy, with ties broken alphabetically. It is rejected
    if its excess entropy exceeds the calibrated threshold. Texts without letters, or all texts if no model was
    fitted, are rejected and labelled ``und`` with score 0 and null cross-entropy.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return _apply_models(docs, models, LanguageModels.identify, schema)
