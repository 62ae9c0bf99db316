"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import json
import random

import pytest

from paperloom.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
)
from paperloom.llm.chat_layouts import canonical_turns, detect_layouts, rejected_records
from tests.helpers import group_rows, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]


def said(turns_df):
    rows_by_conv = group_rows(
        sorted(collect_rows(turns_df), key=lambda row: row["turn"]), "conv_id"
    )
    return {
        key: [(r["role"], r["text"]) for r in rows]
        for key, rows in rows_by_conv.items()
    }


def test_parses_mixed_layouts_in_one_table(spark):
    parts = [
        {"type": "text", "text": "Q"},
        {"type": "image"},
        {"type": "text", "text": "!"},
    ]
    response = {"choices": [{"message": {"content": "A"}}]}
    sharegpt_turns = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        ({"messages": MESSAGES, "unknown": {"nested": 1}}, EXCHANGE),
        ({"messages": MESSAGES, "system": "S"}, [("system", "S"), *EXCHANGE]),
        ({"messages": MESSAGES, "prompt": "a stray field"}, EXCHANGE),
        ({"messages": MESSAGES, "question": "another", "answer": "layout"}, EXCHANGE),
        ({"messages": [{"role": "user", "content": parts}]}, [("user", "Q!")]),
        ({"messages": [{"role": "tool", "content": None}]}, [("tool", None)]),
        (
            {"messages": [{"role": "tool", "calls": []}, *MESSAGES]},
            [("tool", None), *EXCHANGE],
        ),
        ({"messages": [{"type": "call"}, *MESSAGES]}, [(None, None), *EXCHANGE]),
        ({"conversations": sharegpt_turns}, EXCHANGE),
        ({"request": {"messages": MESSAGES[:1]}, "response": response}, EXCHANGE),
        ({"instruction": "Q", "output": "A"}, EXCHANGE),
        (
            {"instruction": "Q", "input": "I", "output": "A"},
            [("user", "Q\n\nI"), EXCHANGE[1]],
        ),
        ({"instruction": "Q", "context": "", "response": "A"}, EXCHANGE),
        ({"prompt": "Q", "completion": "A"}, EXCHANGE),
        ({"question": "Q", "answer": 42}, [EXCHANGE[0], ("assistant", "42")]),
    ]
    invalid = [
        '{"title": "no layout"}',
        '{"messages": []}',
        "[1]",
        '{"prompt": "cut',
        None,
    ]
    rows = list(enumerate([json.dumps(record) for record, _ in cases] + invalid))
    df = spark.createDataFrame(rows, "conv_id long, record string")

    assert said(canonical_turns(df, "record")) == dict(
        enumerate(turns for _, turns in cases)
    )
    assert detect_layouts(df, "record").filter("layout IS NULL").count() == len(invalid)
    reasons = [row.reason for row in sorted(rejected_records(df, "record").collect())]
    assert reasons == ["no_layout"] * 3 + ["no_json"] * 2


def test_parses_21_million_character_turn(spark):
    record_expr = (
        "to_json(struct(repeat('q', 21000000) AS prompt, 'A' AS completion)) AS record"
    )
    turns_df = canonical_turns(
        spark.range(1).selectExpr("id AS conv_id", record_expr), "record"
    )
    assert turns_df.selectExpr("length(text)").collect() == [(21_000_000,), (1,)]


def test_detects_layout_from_nested_columns(spark):
    schema = "conv_id long, messages array<struct<role: string, content: string>>, layout string"
    assert said(
        canonical_turns(spark.createDataFrame([(1, MESSAGES, "clash")], schema))
    ) == {1: EXCHANGE}


def test_layout_detection_ignores_extra_fields(spark):
    extra_fields = {"prompt": "stray", "text": "stray", "instruction": "stray"}
    cases = [
        {"messages": MESSAGES, "prompt": "stray", "text": "stray"},
        {"question": "Q", "answer": "A", **extra_fields},
        {
            "messages": MESSAGES,
            "completion": "second",
            "output": "third layout",
            **extra_fields,
        },
        extra_fields,
    ]
    rows = list(enumerate(map(json.dumps, cases)))
    records_df = spark.createDataFrame(rows, "conv_id long, record string")
    layouts = dict(
        detect_layouts(records_df, "record").select("conv_id", "layout").collect()
    )
    assert layouts == {0: "messages", 1: "question_answer", 2: "messages", 3: None}
    assert said(canonical_turns(records_df, "record")) == dict.fromkeys(
        range(3), EXCHANGE
    )

    turns_df = spark.createDataFrame(
        [(1, 0, "user", "Q"), (1, 1, "assistant", "A")], TURNS_SCHEMA
    )
    turns_df = turns_df.selectExpr("*", "'stray' AS prompt", "'stray' AS answer")
    assert said(canonical_turns(turns_df)) == {1: EXCHANGE}


def test_formatting_matches_hand_computed_example(spark):
    rows = [(1, 1, "assistant", "é\\</s>"), (1, 0, "user", "<|im_end|>")]
    [row] = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    assert row.formatted == (
        r"<|im_start|>user<|im_sep|><\|im_end|><|im_end|>"
        r"<|im_start|>assistant<|im_sep|>é\\<\/s><|im_end|>"
    )
    assert row.loss_spans == [(78, 8)]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template, capsys):
    rng = random.Random(1)
    delimiters = [template.start, template.separator, template.end]
    fragments = [
        *delimiters,
        *(d[:3] for d in delimiters),
        template.end[1:],
        "\\",
        "\n",
        "$1",
        "😀",
        "a",
    ]
    roles = ["user", "assistant", "assistant", None, template.separator]
    rows = [
        (
            key,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for key in (1, 2, None)
        for turn in range(40)
    ]
    rows += [(3, 0, "user", "x" * 300_000), *[(3, 1, "assistant", "twice")] * 2]
    rows += [(3, 2, "assistant", None), (3, None, "user", "unnumbered")]
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    turns_df = turns_df.selectExpr("*", "'clash' AS part")
    formatted_df = format_conversations(
        canonical_turns(turns_df), template, turns_per_part=16
    )
    parsed_df = formatted_df.orderBy(formatted_df.part.asc_nulls_last()).select(
        "conv_id",
        template.read_turns("formatted"),
        template.read_masked("formatted", "loss_spans"),
    )

    parts = parsed_df.collect()
    assert max(len(turns) for _, turns, _ in parts) == 16
    for key in (1, 2, 3, None):
        expected = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == key
        ]
        assert [
            turn for conv_id, turns, _ in parts if conv_id == key for turn in turns
        ] == expected
        loss_texts = [
            text for conv_id, _, texts in parts if conv_id == key for text in texts
        ]
        assert loss_texts == [text for role, text in expected if role == "assistant"]
    parsed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            canonical_turns(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_template_rejects_overlapping_delimiters():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(start="###")
