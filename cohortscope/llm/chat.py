"""Format conversations for training: one text per conversation, plus the spans that contribute to the loss."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)

from cohortscope.functions.columns import aliased_exprs
from cohortscope.llm.batches import sliced_udf
from cohortscope.llm.frames import (
    materialize_for_join,
    sanitized_text,
    with_struct_fields,
)
from cohortscope.llm.template_compiler import PartialListView, compile_template
from cohortscope.operators.ordering import OrderedGroups, ascending
from cohortscope.operators.reshape import broadcast_if_small, null_safe_join
from cohortscope.storage import materialize, write_scratch_table

MAX_PART_BYTES = 8 << 20
_BYTES_PER_TURN = 64
_TURNS_PER_SLICE = 2048
# Conversation metadata attached to each part: preceding turn count, total turn count, and first and last messages.
_CONVERSATION_SUMMARY_SCHEMA = "struct<n_before bigint, n_all bigint, ends array<struct<role string, content string>>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template (see ``template_syntax``) with its constants and reserved control strings.

    The template receives ``messages``, each with an escaped ``role`` and ``content``.
    """

    source: str
    control_strings: Sequence[str]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each control string."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


# Also escapes the instruction markers of other chat formats, which a tokenizer may treat as special tokens.
TAGGED_TURNS = ChatTemplate(
    """
    {{- bos }}
    {%- for message in messages %}
        {{- '<|role|>' ~ message.role ~ '<|text|>' }}
        {%- if message.role == 'assistant' %}
            {%- generation %}{{ message.content }}{% endgeneration %}
        {%- else %}
            {{- message.content }}
        {%- endif %}
        {{- eos ~ '\\n' }}
    {%- endfor %}
    {%- if add_generation_prompt %}<|role|>assistant<|text|>{% endif -%}
    """,
    control_strings=("<s>", "</s>", "<|role|>", "<|text|>", "[INST]", "[/INST]"),
    constants={"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
)


def parse_tagged_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered with ``TAGGED_TURNS`` back into (role, text) pairs."""
    for turn in re.finditer(
        r"<\|role\|>(.*?)<\|text\|>(.*?)</s>\n", formatted, re.DOTALL
    ):
        yield unescape(turn[1]), unescape(turn[2])


def _group_full_conversations(turns: DataFrame) -> DataFrame:
    messages_sql = "sort_array(collect_list(struct(isnull(turn), turn, struct(role, content) AS message))).message"
    return turns.groupBy("conv_id").agg(
        *aliased_exprs(
            part="0L",
            in_parts="false",
            messages=messages_sql,
            whole=f"CAST(NULL AS {_CONVERSATION_SUMMARY_SCHEMA})",
        )
    )


def _split_conversations(turns: DataFrame, max_part_bytes: int) -> DataFrame:
    """Split conversations at turn boundaries using a running sum of sizes, computed in parallel blocks."""
    # Collapse duplicate rows into a count, so the ordering has no ties and duplicates cannot skew a single task.
    turns = turns.groupBy(*turns.columns).agg(count("*").alias("copies"))
    order = [*ascending("turn"), col("role"), col("content")]
    weight = col("size") * col("copies")
    plan = OrderedGroups.plan(
        write_scratch_table(turns, "long-conversations"), ["conv_id"], order
    )
    indexed = plan.with_running_sums(
        {"reached": weight, "counted": col("copies")}
    ).result()
    indexed = (
        write_scratch_table(indexed, "placed-turns")
        .selectExpr("*", "explode(sequence(1L, copies)) AS back")
        .selectExpr(
            "conv_id",
            f"(reached - size * back) DIV {max_part_bytes} AS part",
            "struct(counted - back AS place, struct(role, content) AS message) AS turn",
        )
    )
    parts = indexed.groupBy("conv_id", "part").agg(
        expr("sort_array(collect_list(turn)) AS turns")
    )
    summaries = indexed.groupBy("conv_id").agg(
        *aliased_exprs(n_all="count(*)", ends="array(min(turn), max(turn)).message")
    )
    return null_safe_join(
        parts, materialize_for_join(summaries, "outlines"), ["conv_id"]
    ).selectExpr(
        "conv_id",
        "part",
        "true AS in_parts",
        "turns.message AS messages",
        "struct(turns[0].place AS n_before, n_all, ends) AS whole",
    )


def _build_template_messages(
    messages: list[dict], summary: dict | None, template: ChatTemplate
) -> list[dict] | PartialListView:
    """Return the escaped messages as a list, or as a partial view if a conversation ``summary`` is given."""

    def escape_message(message: dict) -> dict:
        return {name: template.escape(text) for name, text in message.items()}

    if summary is None:
        return list(map(escape_message, messages))
    indices = range(summary["n_all"])
    part_indices = range(summary["n_before"], summary["n_before"] + len(messages))
    indexed_messages = zip(
        [indices[0], indices[-1], *part_indices],
        map(escape_message, summary["ends"] + messages),
    )
    return PartialListView(
        indices,
        part_indices,
        dict(indexed_messages),
        is_last=part_indices.stop == indices.stop,
    )


def _assemble_conversations(turns: DataFrame, max_part_bytes: int) -> DataFrame:
    """Collect each conversation's ``messages`` in order, checking sizes first to bound the data per task."""
    role = make_valid_utf8(coalesce(col("role").cast("string"), lit("")))
    df = turns.select(
        "conv_id", "turn", role.alias("role"), sanitized_text().alias("content")
    )
    df = df.withColumn(
        "size", octet_length("role") + octet_length("content") + _BYTES_PER_TURN
    )
    sizes = df.groupBy("conv_id").agg(F.sum("size").alias("size"))
    long_ids = materialize(sizes.where(col("size") > max_part_bytes).drop("size"))
    if not (n_long := long_ids.count()):
        return _group_full_conversations(df)
    short_df, long_df = (
        null_safe_join(df, broadcast_if_small(long_ids, n_long), ["conv_id"], how)
        for how in ("anti", "semi")
    )
    return _group_full_conversations(short_df).unionByName(
        _split_conversations(long_df, max_part_bytes)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TAGGED_TURNS,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    The result has ``conv_id``, ``part``, ``in_parts``, ``n_turns``, ``formatted`` and ``loss_spans`` (start and
    exclusive end in code points). Each conversation produces one row with part 0, unless it exceeds
    ``max_part_bytes``. In that case it is split, flagged with ``in_parts`` and rendered in parallel; concatenating
    the parts in order gives the same text. For split conversations, the template may only loop over the messages
    once and access the first and last message; otherwise rendering fails.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are all rendered. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    render = compile_template(template.source, template.constants)

    def render_batch(
        conversations: pa.Array, summaries: pa.Array
    ) -> tuple[list, list, list]:
        n_turns, texts, spans = [], [], []
        for messages, summary in zip(conversations.to_pylist(), summaries.to_pylist()):
            output = render(
                {"messages": _build_template_messages(messages, summary, template)}
            )
            n_turns.append(len(messages))
            texts.append("".join(output.pieces))
            spans.append(output.marked)
        return n_turns, texts, spans

    schema = "n_turns bigint, formatted string, loss_spans array<struct<start bigint, end bigint>>"
    input_cols = ("messages", "whole")
    render_udf = sliced_udf(render_batch, schema, _TURNS_PER_SLICE)
    return with_struct_fields(
        _assemble_conversations(turns, max_part_bytes), render_udf(*input_cols)
    ).drop(*input_cols)
