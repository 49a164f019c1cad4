"""Remove lines whose template recurs across documents, such as banners, footers, licence and log lines.

Lines are parsed with a fixed-depth tree, as in log mining (Drain, He et al. 2017). Aggregations replace
Drain's incremental tree updates, so the templates do not depend on row order.

1. Variable values (runs of ASCII containing a digit, ``@`` or ``://``) are masked with wildcards.
2. Each line is assigned to a leaf by its token count and leading tokens.
3. The rest of the line is split into fields. A field's support is the number of lines in the leaf with the
   same content at the same position. The template keeps the fields with the highest support as constants
   and replaces the others with wildcards. Wildcards always cover less than half of a line's bytes.
4. A template is recurring if it appears in enough distinct texts. Longer lines have a lower threshold.

Everything runs as Spark SQL expressions. Only 64-bit hashes are shuffled until the lines are removed
or texts are compared for near-duplicate detection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from cohortscope.llm.frames import (
    TEXT_SQL,
    let,
    once,
    row_key,
    materialize_for_join,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from cohortscope.operators.reshape import broadcast_if_small
from cohortscope.session import get_parallelism
from cohortscope.storage import write_scratch_table, materialize_step

_VALUE_PATTERN = r"(?<![!-~])(?=[!-~]*?(?:[0-9@]|://))[!-~]+"
# Masking removes every digit, so a digit is safe to use as the wildcard.
_WILDCARD = "0"
# Without ranges, Java's regex engine matches a character class with a single table lookup.
_NEEDS_NORMALISATION_PATTERN = r"[0123456789:@\t\x0B\f\r]"
_UNSPACED_LETTER = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
_SHINGLE_WORDS = 5
_PARTITIONS_PER_SUBTOTAL = 16


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Line parsing settings and removal thresholds.

    The first ``depth`` tokens determine the leaf. The rest are split into at most ``max_fields`` fields: single
    tokens in a short line, evenly sized token groups in a long one. ``similarity`` is the minimum fraction of leading
    tokens and fields that must be constant. A template must occur in ``min_documents`` distinct texts, so exact
    duplicate documents count once. Lines without a letter, such as ``}``, repeat naturally and are always kept.

    Long lines rarely repeat by chance, so their threshold is lower: two texts for a line of over ``paragraph_words``
    words, three for one of over two thirds of that, and so on up to ``min_documents``. None disables this scaling.
    A line long enough for a lower threshold is treated as content and kept in the text with the lowest id. With
    ``keep_first``, that text keeps its shorter lines too.

    Short lines such as ``Yes.`` often repeat by chance. Lines of one, two, ... tokens are matched exactly, using the
    corresponding entry of ``short_counts`` as the threshold. If such a line is in a script without spaces, two letters
    count as one word. None of these thresholds depends on corpus size.

    A text also keeps lines shared with the first text containing them if the Jaccard similarity of the two texts'
    five-word shingles is at least ``spare_near_copies``. A later similarity join can then still match the pair and
    drop the whole near duplicate.
    """

    depth: int = 2
    max_fields: int = 8
    similarity: float = 0.7
    min_documents: int = 10
    short_counts: tuple[int, ...] = (100, 20)
    keep_first: bool = False
    paragraph_words: int | None = 50
    spare_near_copies: float | None = None

    def __post_init__(self) -> None:
        if (
            min(self.depth, self.max_fields) < 1
            or min([self.min_documents, *self.short_counts]) < 2
        ):
            raise ValueError(
                "depth and max_fields must be positive, and min_documents and short_counts at least 2"
            )
        if not all(
            threshold is None or 0 < threshold <= 1
            for threshold in (self.similarity, self.spare_near_copies)
        ):
            raise ValueError("similarity and spare_near_copies must lie in (0, 1]")
        if self.paragraph_words is not None and self.paragraph_words < 1:
            raise ValueError("paragraph_words must be positive or None")
        if self.spare_near_copies and not self.keep_first:
            raise ValueError("spare_near_copies needs keep_first")


def _min_document_frequency(config: TemplateTreeConfig) -> Column:
    """Return the number of distinct texts a template of ``n_words`` words must appear in to count as recurring."""
    min_frequency = lit(config.min_documents)
    if config.paragraph_words:
        min_frequency = least(
            min_frequency,
            expr(f"greatest({2 * config.paragraph_words} DIV n_words + 1, 2)"),
        )
    for n_words, n_texts in enumerate(config.short_counts, start=1):
        min_frequency = when(col("n_words") == n_words, n_texts).otherwise(
            min_frequency
        )
    return min_frequency


def _mask_line_sql(config: TemplateTreeConfig) -> str:
    """Build SQL that normalises whitespace in ``line`` and masks its variable values.

    The result is a struct of the masked ``text`` and its ``size`` in bytes before masking. Short lines and lines
    that are mostly values are not masked. Most lines need no rewriting at all.
    """
    is_short = rf"plain RLIKE r'\A(?:\S++ ?){{0,{len(config.short_counts)}}}\z'"
    normalised = let(
        f"""struct(IF({is_short} OR 2 * octet_length(masked) <= octet_length(plain), plain, masked) AS text,
                   octet_length(plain) AS size)""",
        plain=r"trim(regexp_replace(line, r'\s+', ' '))",
        masked=f"regexp_replace(plain, r'{_VALUE_PATTERN}', '{_WILDCARD}')",
    )
    trimmed = "struct(trim(line) AS text, octet_length(trim(line)) AS size)"
    return f"IF(line RLIKE r'{_NEEDS_NORMALISATION_PATTERN}' OR contains(line, '  '), {normalised}, {trimmed})"


def _parse_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Parse lines into ``key``, ``line_no``, ``shape`` (a line hash), ``fields``, ``n_words`` and ``n_constants``.

    The number of variable fields is capped so that most of the line stays constant even if the longest fields vary.
    """
    lines = docs.select(row_key().alias("key"), "text")
    lines = lines.select(
        "key", posexplode(split(sanitized_text(), "\n")).alias("line_no", "line")
    )
    n_unspaced = f"IF(size(tokens) <= {len(config.short_counts)}, regexp_count(line, r'{_UNSPACED_LETTER}'), 0)"
    variable_bytes = (
        "aggregate(slice(longest, 1, n_free), 0, (so_far, bytes) -> so_far + bytes)"
    )
    variable_counts = f"filter(sequence(0, most_free), n_free -> 2 * (octet_length(tidy.text) - {variable_bytes}) > tidy.size)"
    line_struct = let(
        f"""struct(xxhash64(fields, n_constants) AS shape, fields AS fields,
                   greatest(size(tokens), int({n_unspaced} DIV 2)) AS n_words, n_constants AS n_constants)""",
        n_leading=f"least({config.depth}, size(tokens) - 1)",
        width=f"least({config.max_fields}, size(tokens) - n_leading)",
        leaf="xxhash64(size(tokens), slice(tokens, 1, n_leading))",
        cuts="transform(sequence(0L, width), i -> int(n_leading + i * (size(tokens) - n_leading) DIV width))",
        runs="""transform(sequence(1, width),
                          i -> concat_ws(' ', slice(tokens, cuts[i - 1] + 1, cuts[i] - cuts[i - 1])))""",
        fields="transform(runs, (run, i) -> xxhash64(leaf, i, run))",
        longest="sort_array(transform(runs, run -> octet_length(run)), false)",
        most_free=f"least(n_leading + width - int(ceil({config.similarity}BD * (n_leading + width))), width - 1)",
        n_constants=f"width - array_max({variable_counts})",
    )
    has_letter = r"tidy.text RLIKE r'\p{L}'"
    parsed = let(
        f"IF({has_letter}, array({line_struct}), NULL)",
        tidy=_mask_line_sql(config),
        tokens="split(tidy.text, ' ')",
    )
    return lines.select("key", "line_no", inline(expr(parsed)))


def _extract_templates(lines: DataFrame, min_support: Column) -> DataFrame:
    """Return the ``template`` of each ``shape`` that has enough frequent fields to be a recurring candidate.

    Fields whose support ties with the last constant are also constants, so a line that only ever repeats
    exactly is its own template.
    """
    shapes = lines.groupBy("shape", "fields", "n_words", "n_constants").agg(
        count("*").alias("n_lines")
    )
    fields = write_scratch_table(
        shapes, "line-shapes", release_shuffles=True
    ).withColumn("field", explode("fields"))
    supports = fields.groupBy("field", "n_words").agg(F.sum("n_lines").alias("support"))
    supports = materialize_for_join(
        supports.where(col("support") >= min_support).drop("n_words"), "field-supports"
    )
    ranked = (
        fields.join(supports.hint("shuffle_hash"), "field")
        .groupBy("shape", "n_constants")
        .agg(
            sort_array(collect_list(struct("support", "field")), asc=False).alias(
                "ranked"
            )
        )
    )
    constants = (
        "filter(ranked, cell -> cell.support >= ranked[n_constants - 1].support).field"
    )
    eligible = ranked.where("size(ranked) >= n_constants")
    return eligible.selectExpr(
        "shape", f"xxhash64(sort_array({constants})) AS template"
    )


def _shingle_hashes_sql(text: str) -> str:
    window = ", ".join(f"get(words, i + {offset})" for offset in range(_SHINGLE_WORDS))
    hashes = f"transform(sequence(0, greatest(size(words) - {_SHINGLE_WORDS}, 0)), i -> xxhash64({window}))"
    return let(
        f"array_distinct({hashes})",
        words=rf"array_remove(split(lower({text}), r'\s'), '')",
    )


def _find_near_duplicate_pairs(
    docs: DataFrame, lines: DataFrame, recurring_lines: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``text_hash``, ``first_text``) pairs in ``recurring_lines`` that meet the Jaccard ``threshold``.

    Compares shingles rather than lines because a near duplicate may have an edit in almost every line. Pairs whose
    word counts differ by more than a factor of two are skipped.
    """
    # Rows with the same id and text share a key, so count their lines only once.
    word_counts = lines.groupBy("key").agg(
        expr("round(avg(n_words) * size(collect_set(line_no))) AS size")
    )
    first_docs = word_counts.groupBy("key.text_hash").agg(
        F.max("size").alias("size"), F.min("key").alias("key")
    )
    first_docs = materialize_for_join(first_docs, "text-holders")
    pairs = materialize_for_join(
        recurring_lines.select("text_hash", "first_text").distinct(), "line-sharers"
    )
    pairs = pairs.join(first_docs, "text_hash").join(
        first_docs.toDF("first_text", "first_size", "first_key"), "first_text"
    )
    pairs = pairs.where(
        "greatest(size, first_size) <= 2 * least(size, first_size)"
    ).select("key", "first_key")
    pairs = materialize_for_join(pairs.hint("rebalance"), "copy-candidates")
    # Read each text from its first document only, so a large group of exact duplicates does not create a hot key.
    candidate_keys = materialize_for_join(
        pairs.selectExpr("explode(array(key, first_key)) AS key").distinct(),
        "wanted-texts",
    )
    texts = docs.select(row_key().alias("key"), sanitized_text().alias("copy"))
    texts = texts.join(
        broadcast_if_small(candidate_keys, candidate_keys.count()), "key", "left_semi"
    ).dropDuplicates(["key"])
    texts = materialize_for_join(texts, "compared-texts")
    text_pairs = pairs.join(texts.toDF("first_key", "original"), "first_key")
    # The comparison is far more expensive than the data size suggests, so set the partition count explicitly.
    text_pairs = text_pairs.repartition(get_parallelism(docs.sparkSession), "key").join(
        texts, "key"
    )
    is_similar = let(
        f"shared >= {threshold}BD * (size(own) + size(theirs) - shared)",
        own=_shingle_hashes_sql("copy"),
        theirs=_shingle_hashes_sql("original"),
        shared="size(array_intersect(own, theirs))",
    )
    similar_pairs = text_pairs.select(
        "key", "first_key", once(expr(is_similar)).alias("is_alike")
    ).where("is_alike")
    return materialize_for_join(
        similar_pairs.selectExpr("key.text_hash", "first_key.text_hash AS first_text"),
        "near-copies",
    )


def _count_texts_per_template(templated_lines: DataFrame) -> DataFrame:
    """Compute ``n_texts`` and ``first_text`` per template, pre-aggregating to avoid skew on frequent templates."""
    texts = templated_lines.groupBy("template", "n_words", "key.text_hash").agg(
        F.min("key").alias("first")
    )
    texts = texts.withColumn(
        "lane", expr(f"spark_partition_id() DIV {_PARTITIONS_PER_SUBTOTAL}")
    )
    subtotals = texts.groupBy("template", "n_words", "lane").agg(
        count("*").alias("n"), F.min("first").alias("first")
    )
    return subtotals.groupBy("template", "n_words").agg(
        F.sum("n").alias("n_texts"), F.min("first")["text_hash"].alias("first_text")
    )


def find_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return the lines to drop: document ``key``, zero-based ``line_no``, ``template`` hash and its ``n_texts``."""
    lines = write_scratch_table(_parse_lines(docs, config), "parsed-lines")
    min_frequency = _min_document_frequency(config)
    templated_lines = lines.join(
        _extract_templates(lines, min_frequency), "shape"
    ).select("key", "line_no", "template", "n_words")
    # Rebalance because very frequent templates leave the join output skewed.
    templated_lines = write_scratch_table(
        templated_lines.hint("rebalance"), "templated-lines", release_shuffles=True
    )
    recurring_templates = (
        _count_texts_per_template(templated_lines)
        .where(col("n_texts") >= min_frequency)
        .drop("n_words")
    )
    recurring_lines = templated_lines.join(
        materialize_for_join(recurring_templates, "recurring-templates"), "template"
    )
    keep_first = lit(config.keep_first) | (min_frequency < config.min_documents)
    recurring_lines = recurring_lines.withColumn("text_hash", col("key.text_hash"))
    recurring_lines = recurring_lines.where(
        ~keep_first | (col("text_hash") != col("first_text"))
    )
    if config.spare_near_copies:
        near_duplicates = _find_near_duplicate_pairs(
            docs, lines, recurring_lines, config.spare_near_copies
        )
        recurring_lines = recurring_lines.join(
            near_duplicates, ["text_hash", "first_text"], "left_anti"
        )
    return recurring_lines.select("key", "line_no", "template", "n_texts")


def _with_lines_to_drop(
    docs: DataFrame, drops_col: str, config: TemplateTreeConfig
) -> DataFrame:
    """Add the struct column ``drops_col`` with the ``line_nos`` to drop, or null if there are none."""

    def collect_line_numbers() -> DataFrame:
        return (
            find_recurring_lines(docs, config)
            .groupBy("key")
            .agg(collect_set("line_no").alias("line_nos"))
        )

    drops = materialize_step(
        collect_line_numbers, "dropped-lines", release_shuffles=True
    ).select(struct("*").alias(drops_col))
    # A shuffle hash join built on the small side avoids sorting the texts.
    return docs.join(
        drops.hint("shuffle_hash"), row_key() == col(drops_col)["key"], "left"
    )


def _remaining_text(drops_col: str) -> Column:
    retained_lines = f"transform(array_except(sequence(0, size(lines) - 1), {drops_col}.line_nos), i -> lines[i])"
    cleaned_text = let(
        rf"array_join({retained_lines}, '\n')", lines=rf"split({TEXT_SQL}, '\n')"
    )
    return expr(f"IF({drops_col} IS NULL, text, {cleaned_text})")


def dedup_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove recurring lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped_lines``.

    No rows are dropped. Text is split on line feeds, and the remaining lines keep their order and content. A null
    text has no lines and stays null; a text with all lines removed becomes empty. Identical texts have the same
    lines removed, and ties between texts with the same id are broken by hash.
    """
    drops_col = unique_column_name(docs, "drops")
    result = struct(
        _remaining_text(drops_col).alias("text"),
        expr(rf"IF({TEXT_SQL} = '', 0L, size(split(text, '\n'))) AS n_lines"),
        expr(
            f"bigint(coalesce(array_size({drops_col}.line_nos), 0)) AS n_dropped_lines"
        ),
    )
    return with_struct_fields(
        _with_lines_to_drop(docs, drops_col, config), result
    ).drop(drops_col)


def drop_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove recurring lines like ``dedup_lines``, but add no columns and drop documents left blank by the removal."""
    drops_col = unique_column_name(docs, "drops")
    cleaned = _with_lines_to_drop(docs, drops_col, config).withColumn(
        "text", once(_remaining_text(drops_col))
    )
    return cleaned.where(col(drops_col).isNull() | col("text").rlike(r"\S")).drop(
        drops_col
    )
