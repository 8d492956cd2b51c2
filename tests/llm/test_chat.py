"""Test chat layout normalization and template round trips. All chats are synthetic."""

import json
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.llm.chat_layouts import TurnSpec, normalize_turns, build_layout_catalog
from shelfcast.llm.chat_template import ChatTemplate, format_conversations
from shelfcast.scaling.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import get_physical_plan, values

EXPECTED_TURNS = [("user", "q"), ("assistant", "a")]
MESSAGES = [
    {"role": "user", "content": "q"},
    {"content": "a", "role": "assistant", "id": 1},
]
SHAREGPT_MESSAGES = [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]
RECORDS = [
    ({"messages": MESSAGES, "prompt": "unused"}, "messages", EXPECTED_TURNS),
    (
        {"conversations": SHAREGPT_MESSAGES, "system": "s"},
        "speakers",
        [("system", "s"), *EXPECTED_TURNS],
    ),
    (
        {"instruction": "q", "input": "", "output": "a"},
        "instruction_output",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "q", "context": "c", "response": 7},
        "instruction_response",
        [("user", "q\n\nc"), ("assistant", "7")],
    ),
    (
        {"prompt": "q", "completion": "a", "system": None},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"question": "q", "answer": "a", "meta": {"tags": [1]}},
        "question_answer",
        EXPECTED_TURNS,
    ),
    ({"role": None, "text": None}, "role_text", [("", "")]),
    ({"role": "tool", "content": "t"}, "role_content", [("tool", "t")]),
    (
        {"message": {"author": {"role": "user"}, "text": "q"}},
        "authored_message",
        EXPECTED_TURNS[:1],
    ),
    ({"message": {"author": "user", "text": "q"}}, None, []),
    ({"messages": []}, None, []),
    ("{not json", None, []),
    (None, None, []),
]


def make_records_df(spark, rows):
    json_rows = [
        (*keys, json.dumps(record) if isinstance(record, dict) else record)
        for *keys, record in rows
    ]
    schema = "conv_id long, position long, record string"
    return with_clashing_columns(create_small_df(spark, json_rows, schema))


def make_single_turn_chats(spark, rows):
    records = [(*keys, {"role": role, "text": text}) for *keys, role, text in rows]
    return normalize_turns(make_records_df(spark, records))


def test_normalizes_all_layouts_and_keeps_unrecognized_records(spark):
    input_df = make_records_df(
        spark, [(n, 0, record) for n, (record, _, _) in enumerate(RECORDS)]
    )
    actual = normalize_turns(input_df).orderBy("conv_id").collect()
    assert [(r.layout, list(map(tuple, r.turns))) for r in actual] == [
        case[1:] for case in RECORDS
    ]


def test_fingerprint_depends_only_on_json_paths(spark):
    same_layout = [{"a": [{"b": 1}], "c": 2}, {"c": "x", "a": [{"b": None}, {"b": 3}]}]
    catalog_df = build_layout_catalog(
        make_records_df(
            spark, [(0, 0, record) for record in [*same_layout, {"a": {"b": 1}}]]
        )
    )
    assert sorted(values(catalog_df, "n_records", "paths")) == [
        (1, ["a", "a.b"]),
        (2, ["a", "a[]", "a[].b", "c"]),
    ]


def test_applies_custom_layout_when_catalog_is_not_broadcast(spark, as_if_huge):
    layouts = {
        "tickets": [TurnSpec(["body"], role_field="by.kind", each="ticket.posts")]
    }
    record = {"ticket": {"posts": [{"by": {"kind": "user"}, "body": "q"}]}}
    [row] = normalize_turns(make_records_df(spark, [(0, 0, record)]), layouts).collect()
    assert (row.layout, list(map(tuple, row.turns))) == ("tickets", [("user", "q")])


def test_formats_conversation_with_loss_mask(spark):
    turns_df = make_single_turn_chats(
        spark, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "a & b")]
    )
    [row] = format_conversations(turns_df).collect()
    assert row.formatted == "<s>user\na & b</s><s>assistant\né&#60;/s></s>"
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["é&#60;/s>"]
    assert not re.search(
        "Python|Arrow", get_physical_plan(format_conversations(turns_df))
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")]
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    parts = [
        "</s>",
        "<s>",
        "[INST]",
        "<|im_end|>",
        "&#",
        "&",
        "#60;",
        "&#10;",
        "<",
        "/s>",
        "\n",
    ]
    parts += ["﻿", "\U0001f34e", "assistant", "&#38;"]
    rng = Random(0)

    def make_fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(600)
        ]
    ]
    chats += [[("assistant", text or "")] for text in EDGE_CASE_TEXTS]
    rows = [
        (n, pos, *turn) for n, chat in enumerate(chats) for pos, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(
        make_single_turn_chats(spark, rows), template
    ).orderBy("conv_id")
    text = F.col("formatted")
    mask = F.col("loss_mask")
    parsed_df = formatted_df.select(
        text, template.parse(text), template.masked_texts(text, mask)
    )
    for chat, (formatted_text, turns, masked_texts) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert list(map(tuple, turns)) == chat
        assert masked_texts == [
            content for role, content in chat if role == "assistant"
        ]
        assert (
            formatted_text.count(template.closing) == len(chat)
            and "[INST]" not in formatted_text
        )


def test_orders_ties_duplicates_and_nulls_deterministically(spark):
    rows = [(None, None, "a", "last"), (None, 1, "b", "y"), *[(None, 1, "b", "x")] * 2]
    [row] = format_conversations(
        make_single_turn_chats(spark, [*rows, (None, 0, None, None)])
    ).collect()
    assert row.formatted == "<s>\n</s><s>b\nx</s><s>b\nx</s><s>b\ny</s><s>a\nlast</s>"


def test_parts_concatenate_to_full_conversation(spark):
    turns_df = make_single_turn_chats(
        spark, [(1, n, "assistant", str(n)) for n in range(25)]
    )
    parts = values(
        format_conversations(turns_df, positions_per_part=10).orderBy("part"),
        "formatted",
    )
    assert len(parts) == 3 and ["".join(parts)] == values(
        format_conversations(turns_df), "formatted"
    )


def test_handles_empty_input_and_conversations_without_turns(spark):
    assert format_conversations(make_single_turn_chats(spark, [])).collect() == []
    unrecognized_df = normalize_turns(make_records_df(spark, [(1, 0, None)]))
    assert values(format_conversations(unrecognized_df)) == [(1, 0, "", [])]


@pytest.mark.parametrize("closing", ["", "<<END>>", "&end", "1st"])
def test_rejects_markers_that_cannot_be_escaped(closing):
    with pytest.raises(ConfigurationError):
        ChatTemplate(closing=closing)
