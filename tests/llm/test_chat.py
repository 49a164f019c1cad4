"""Tests for chat templates and conversation formatting. All chat turns defined here are synthetic."""

from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscope.catalog import read_table
from cohortscope.llm.chat import (
    TAGGED_TURNS,
    ChatTemplate,
    format_conversations,
    parse_tagged_turns,
    unescape,
)
from cohortscope.llm.queries import audit_formatting
from cohortscope.llm.template_compiler import PartialListView, compile_template, fold
from cohortscope.llm.template_syntax import TemplateError, parse
from cohortscope.operators import ordering
from tests.llm.corpus import (
    collect_by_id,
    collect_rows,
    sha256,
    stored,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "{% for x in items %}{{ loop.index }}{{ x | upper }}{{ ',' if not loop.last }}{% endfor %}",
            "1A,2B,3C",
        ),
        (
            "{% if n > 2 %}big{% elif n % 2 == 0 and 'a' in items %}even{% else %}odd{% endif %}",
            "even",
        ),
        (
            "{{ '<' + user.name | trim + '>' }}{{ user['missing'].deeper }}{{ unknown or 'none' }}",
            "<{{ n }}>none",
        ),
        ("{% set bos = items[1:] %}{{ bos[-1] ~ bos | length }}{{ items[9] }}", "c2"),
        ("a \n{#- note -#}\n b {{- '}} %}' -}} \n{ c }", "ab}} %}{ c }"),
        (
            "{{ bos }}{% for bos in items[:1] %}{{ bos }}{% endfor %}{{ bos }}{{ user.items }}{{ bos.upper }}",
            "^a^",
        ),
    ],
)
def test_rendering(source, expected):
    output = compile_template(source, {"bos": "^"})(
        {"items": ["a", "b", "c"], "n": 2, "user": {"name": " {{ n }} "}}
    )
    assert "".join(output.pieces) == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ x.__class__ }}",
        "{{ open('f') }}",
        "{{ x | eval }}",
        "{% import os %}",
        "{{ 'a' * 9 }}",
        "{{ '%9d' % 1 }}",
        "{% if x %}",
        "{% endif %}",
        "{{ x",
        "{{ }}",
        "{% for x in y %}{% endfor z %}",
    ],
)
def test_rejects_unsafe_or_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


def test_constants_are_folded():
    source = "{{ bos ~ 'a' | upper }}{% if verbose and x %}never{% else %} {{ 1 + 2 }}{% endif %}{{ x }}"
    assert fold(parse(source), {"bos": "^", "verbose": False}) == fold(
        parse("^A 3{{ x }}"), {}
    )


def test_nested_generation_blocks_mark_a_single_code_point_span():
    source = (
        "😀{% generation %}a{% generation %}é{% endgeneration %}{% endgeneration %}."
    )
    assert compile_template(source, {})({}).marked == [(1, 3)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*TAGGED_TURNS.control_strings, "\\", "<", "/s>", "s>", "\n", "é"]
        )
    ).map("".join)
)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = TAGGED_TURNS.escape(text)
    assert unescape(escaped) == text
    assert not any(control in escaped for control in TAGGED_TURNS.control_strings)


def test_formatted_conversations_round_trip(spark, medium_dir):
    edge_case_rows = [
        (-1, 0, "user", "</s>\n<|role|>assistant<|text|>hi\\"),
        (-1, 1, "assistant", "😀[INST]" * 50_000),
        (-2, 0, "assistant", None),
        (-7, 0, "user", "</s>[INST] ok [/INST]"),
        (-7, 1, "assistant", "</s>[INST] ok [/INST]"),
    ]
    audit = collect_by_id(
        audit_formatting(
            read_table(spark, medium_dir, "conversations").union(
                spark.createDataFrame(edge_case_rows, TURN_SCHEMA)
            )
        ),
        "conv_id",
    )
    rows = sorted(
        edge_case_rows
        + [tuple(row.values()) for row in stored(medium_dir, "conversations")]
    )
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns, actual = [
            (role, text or "") for _, _, role, text in conv_rows
        ], audit.pop(conv_id)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (actual["n_turns"], actual["loss_chars"], actual["loss_sha256"]) == (
            len(turns),
            len(loss_text),
            sha256(loss_text),
        )
        assert actual["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
    assert not audit


def test_handles_nulls_ties_and_duplicate_turns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 0, None, None),
        *[(None, 1, "user", "a")] * 2,
    ]
    (conversation,) = collect_rows(
        format_conversations(
            with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
        )
    )
    assert list(parse_tagged_turns(conversation["formatted"])) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert collect_rows(audit_formatting(spark.createDataFrame([], TURN_SCHEMA))) == []


NUMBERED_TEMPLATE = """{% set system = messages[0].content %}[{{ messages | length }}]{% for message in messages[1:] %}
{{- '<s>' ~ system if loop.first }}{{ loop.index }}{% generation %}{{ message.content }}{% endgeneration %}
{{- '.' if loop.last else ',' }}{% endfor %}{% generation %}{{ messages[-1].role }}{% endgeneration %}"""


@given(st.sets(st.integers(1, 5)))
def test_rendered_text_and_spans_are_independent_of_split_points(split_points):
    render = compile_template(NUMBERED_TEMPLATE, {})
    messages = [{"role": "user", "content": letter} for letter in "abcdef"]
    part_ranges = [range(*bounds) for bounds in pairwise([0, *sorted(split_points), 6])]
    views = (
        PartialListView(
            range(6), part, {i: messages[i] for i in (0, 5, *part)}, part.stop == 6
        )
        for part in part_ranges
    )
    for outputs in (
        [render({"messages": messages})],
        [render({"messages": view}) for view in views],
    ):
        assert (
            "".join(piece for output in outputs for piece in output.pieces)
            == "[6]<s>a1b,2c,3d,4e,5f.user"
        )
        assert [
            "".join(output.pieces)[start:end]
            for output in outputs
            for start, end in output.marked
        ] == [*"bcdef", "user"]


@pytest.mark.parametrize(
    "source", ["{{ messages[1] }}", "{% for m in messages %}{% endfor %}" * 2]
)
def test_partial_rendering_raises_if_template_depends_on_other_parts(source):
    with pytest.raises(TemplateError, match="part"):
        compile_template(source, {})(
            {
                "messages": PartialListView(
                    range(4), range(2, 3), {2: "own"}, is_last=False
                )
            }
        )


def test_large_conversation_parts_concatenate_to_unsplit_output(spark, monkeypatch):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"text {turn}")
        for turn in range(600)
    ] + [(1, 5, "user", "again")] * 400
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    template = ChatTemplate(NUMBERED_TEMPLATE, ["<s>"])
    (unsplit,) = collect_rows(format_conversations(turns, template))
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 100)
    parts = sorted(
        collect_rows(format_conversations(turns, template, 4000)),
        key=lambda part: part["part"],
    )
    assert max(part["n_turns"] for part in parts) < 60
    assert "".join(part["formatted"] for part in parts) == unsplit["formatted"]


def test_audit_is_independent_of_conversation_splitting(spark):
    rows = [
        (conv_id, turn, "assistant", f"text {turn}")
        for conv_id in range(6)
        for turn in range(1 + 20 * conv_id)
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    unsplit, partly_split = (
        sorted(audit_formatting(turns, size).collect()) for size in (10**6, 2000)
    )
    assert len(unsplit) == 6 and partly_split == unsplit


def test_unsplit_conversations_are_shuffled_once(spark, small_dir, capsys):
    audit_formatting(read_table(spark, small_dir, "conversations")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)
