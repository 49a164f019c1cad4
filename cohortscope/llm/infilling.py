"""The fill-in-the-middle (FIM) transformation (Bavarian et al. 2022) and its inverse.

Each text is split at two random positions and its middle is moved to the end, so that a left-to-right model learns
infilling. Splits fall on unit boundaries: code points, words or lines. For each slice of texts, the units' starting
byte offsets are stored in one ``BoundarySet``. Its rank operation counts the units per text, and select converts the
split points to byte offsets, so no text is decoded. The UDF returns offsets rather than text, and no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, substring_index, when

from cohortscope.functions.columns import quoted, text_sql
from cohortscope.llm.batches import WHITESPACE, sliced_udf, get_text_buffers
from cohortscope.llm.boundary_set import BoundarySet
from cohortscope.llm.frames import (
    TEXT_SQL,
    let,
    once,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)


def _code_point_starts(data: np.ndarray) -> np.ndarray:
    return data >> 6 != 0b10


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_space = np.isin(data, list(WHITESPACE))
    return np.roll(is_space, 1) & ~is_space


def _line_starts(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


# Words include their trailing whitespace and lines their line feed. A text's first byte always starts a unit.
UNIT_BOUNDARY_FINDERS = {
    "code_point": _code_point_starts,
    "word": _word_starts,
    "line": _line_starts,
}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of texts are transformed, and ``spm_percent`` of those use suffix-prefix-middle order.

    Sampling is determined by ``seed`` and the ``key`` columns. Add a data mix's ``copy_no`` to the key to split
    each copy independently.
    """

    unit: str = "code_point"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"
    key: tuple[str, ...] = ("doc_id",)

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BOUNDARY_FINDERS:
            raise ValueError(
                f"unit must be one of {', '.join(UNIT_BOUNDARY_FINDERS)}, not {self.unit!r}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100")
        if isinstance(self.key, str) or not self.key:
            raise ValueError("key must be a tuple of at least one column name")
        for (i, first), (j, second) in product(enumerate(self.markers), repeat=2):
            overlaps = any(
                second.startswith(first[start:]) for start in range(1, len(first))
            )
            if overlaps or (i != j and first in second):
                raise ValueError(
                    f"The markers {first!r} and {second!r} can overlap, so texts could not be restored"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix_marker, self.suffix_marker, self.middle_marker


def cut_offsets(
    unit: str, texts: pa.Array, *draws: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's unit count n and two sorted byte offsets, each located after ``draw % (n + 1)`` units."""
    data, bounds = get_text_buffers(texts)
    is_unit_start = np.append(UNIT_BOUNDARY_FINDERS[unit](data), True)
    is_unit_start[bounds] = True
    boundaries = BoundarySet(is_unit_start)
    unit_offsets = boundaries.rank(bounds)
    n_units = np.diff(unit_offsets)
    split_points = np.sort([draw.to_numpy() % (n_units + 1) for draw in draws], axis=0)
    low, high = (
        boundaries.select((unit_offsets[:-1] + split_points).ravel()).reshape(
            split_points.shape
        )
        - bounds[:-1]
    )
    return n_units, low, high


def _hash_random_values(seed: int, key_cols: tuple[str, ...]) -> Column:
    """Derive four unsigned 32-bit integers from the SHA-256 of the colon-separated seed and key values."""
    key_sql = " || ':' || ".join(
        f"nvl(string({quoted(name)}), '')" for name in key_cols
    )
    return expr(
        let(
            "transform(sequence(1, 25, 8), start -> bigint(conv(substr(digest, start, 8), 16, 10)))",
            digest=f"sha2('{seed:d}:' || {key_sql}, 256)",
        )
    )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n_units``, ``form`` ('plain', 'psm' or 'spm'), ``output``, ``prefix_chars`` and ``middle_chars``.

    The form gives the order of prefix, suffix and middle in the output, each preceded by its marker. Plain rows
    keep their text and have null lengths. Null and empty texts are plain and produce an empty output. Texts that
    contain a marker also stay plain, so that ``restore_original_text`` is always exact. The random values behind
    the split points and form depend only on the seed and key: duplicate rows get the same result, and all null ids
    share the same values. Equal split points produce an empty middle.
    """
    draws_col = unique_column_name(docs, "draws")
    splits_col = unique_column_name(docs, "cuts")
    offsets_udf = sliced_udf(
        partial(cut_offsets, config.unit), "n_units bigint, low int, high int"
    )
    with_draws = docs.withColumn(
        draws_col, once(_hash_random_values(config.seed, config.key))
    )
    with_splits = with_draws.withColumn(
        splits_col,
        once(offsets_udf(sanitized_text(), col(draws_col)[0], col(draws_col)[1])),
    )

    markers = prefix_marker, suffix_marker, middle_marker = list(
        map(text_sql, config.markers)
    )
    skip_condition = " OR ".join(
        ["body = ''", *(f"contains(body, {marker})" for marker in markers)]
    )
    result_sql = let(
        f"""struct(
            {splits_col}.n_units AS n_units,
            layout AS form,
            CASE layout WHEN 'plain' THEN body
                WHEN 'psm' THEN {prefix_marker} || head || {suffix_marker} || tail || {middle_marker} || gap
                ELSE {suffix_marker} || tail || {prefix_marker} || head || {middle_marker} || gap END AS output,
            IF(layout = 'plain', NULL, bigint(length(head))) AS prefix_chars,
            IF(layout = 'plain', NULL, bigint(length(gap))) AS middle_chars)""",
        body=TEXT_SQL,
        layout=f"""CASE WHEN {skip_condition} OR {draws_col}[2] % 100 >= {config.percent} THEN 'plain'
                        WHEN {draws_col}[3] % 100 < {config.spm_percent} THEN 'spm' ELSE 'psm' END""",
        octets="binary(body)",
        head=f"string(substr(octets, 1, {splits_col}.low))",
        gap=f"string(substr(octets, {splits_col}.low + 1, {splits_col}.high - {splits_col}.low))",
        tail=f"string(substr(octets, {splits_col}.high + 1))",
    )
    return with_struct_fields(with_splits, expr(result_sql)).drop(draws_col, splits_col)


def restore_original_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` produced by ``fill_in_middle``."""
    prefix_marker, suffix_marker, middle_marker = config.markers
    context = substring_index(output, middle_marker, 1)

    def extract_segment(start_marker: str, end_marker: str) -> Column:
        return substring_index(
            substring_index(context, start_marker, -1), end_marker, 1
        )

    middle = substring_index(output, middle_marker, -1)
    restored = concat(
        extract_segment(prefix_marker, suffix_marker),
        middle,
        extract_segment(suffix_marker, prefix_marker),
    )
    return when(form == "plain", output).otherwise(restored)
