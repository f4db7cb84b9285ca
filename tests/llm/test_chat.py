"""Test chat layout normalization and chat template round trips. All turns are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dyadlake.llm.chat_layouts import (
    MessageList,
    canonical_turns,
    fingerprint,
    parse_json_records,
)
from dyadlake.llm.chat_template import (
    CONTROL_STRINGS,
    escape_control_strings,
    format_conversations,
    format_in_parts,
    extract_loss_texts,
    parse_turns,
)
from dyadlake.llm.queries import chat_round_trip, read_table
from tests.llm.corpus import read_sample_rows
from tests.support import column, explain_plan, records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BASIC_TURNS = [("user", "hi"), ("assistant", "yo")]
TURNS_WITH_SYSTEM = [("system", "be"), *BASIC_TURNS]
MESSAGES = [{"role": role, "content": text} for role, text in TURNS_WITH_SYSTEM]
RECORDS = [
    ({"prompt": "hi", "completion": "yo", "id": 7, "meta": {"text": "x"}}, BASIC_TURNS),
    ({"response": "yo", "prompt": "hi", "system": ""}, BASIC_TURNS),
    ({"question": "hi", "answer": None}, [("user", "hi"), ("assistant", "")]),
    (
        {"system": "be", "instruction": "add", "input": "1 2", "output": 3},
        [("system", "be"), ("user", "add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {
            "messages": [
                {"role": role, "content": text, "name": "n"}
                for role, text in BASIC_TURNS
            ]
        },
        BASIC_TURNS,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "yo"},
            ]
        },
        BASIC_TURNS,
    ),
    (
        {
            "dialog": {
                "turns": [{"author": {"role": r}, "text": t} for r, t in BASIC_TURNS]
            }
        },
        BASIC_TURNS,
    ),
    ({"messages": MESSAGES[1:], "system": "be"}, TURNS_WITH_SYSTEM),
    ({"messages": MESSAGES, "system": "be"}, TURNS_WITH_SYSTEM),
    ({"messages": MESSAGES[1:], "prompt": "hi"}, BASIC_TURNS),
    ({"instruction": "hi", "input": "", "output": "yo", "text": "hi yo"}, BASIC_TURNS),
]
MALFORMED_RECORDS = [None, "", "{cut", "[1]", '{"messages": "hi"}', '{"prompt": "hi"}']


def to_role_text_pairs(turns):
    assert [turn["turn"] for turn in turns] == list(range(len(turns)))
    return [(turn["role"], turn["text"]) for turn in turns]


def test_mixed_json_layouts_parse_to_canonical_turns(spark):
    texts = [json.dumps(record) for record, _ in RECORDS] + MALFORMED_RECORDS
    df = spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")
    rows = records(parse_json_records(df), "conv_id")
    assert [to_role_text_pairs(row["turns"]) for row in rows[: len(RECORDS)]] == [
        turns for _, turns in RECORDS
    ]
    assert [row["turns"] for row in rows[len(RECORDS) :]] == [None] * len(
        MALFORMED_RECORDS
    )
    assert rows[0]["fingerprint"] == fingerprint(["prompt", "completion"])


@pytest.mark.parametrize(("record", "turns"), RECORDS)
def test_layout_is_inferred_from_schema(spark, record, turns):
    text = F.lit(json.dumps({"conv_id": 1, "record": "clashes", **record}))
    df = spark.range(1).select(
        F.inline(F.array(F.from_json(text, F.schema_of_json(text))))
    )
    assert to_role_text_pairs(records(canonical_turns(df), "turn")) == turns


def test_report_matches_digests_of_input_turns(spark, small_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    chats = defaultdict(list)
    for row in sorted(
        read_sample_rows(small_dir, "conversations"), key=lambda row: row["turn"]
    ):
        chats[row["conv_id"]].append((row["role"], row["text"] or ""))
    report_df = chat_round_trip(
        canonical_turns(read_table(spark, small_dir, "conversations"))
    )
    rows = [list(row.values())[:5] for row in records(report_df, "conv_id")]
    for row, (conv_id, turns) in zip(rows, sorted(chats.items()), strict=True):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row == [
            conv_id,
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        ]


def test_unknown_layout_raises_unless_declared(spark):
    df = spark.sql("SELECT 1 conv_id, array(struct('bot' AS who, 'yo' AS says)) AS log")
    with pytest.raises(ValueError, match=r"log\[\].says"):
        canonical_turns(df)
    turns_df = canonical_turns(df, [MessageList("log", "who", "says")])
    assert to_role_text_pairs(records(turns_df)) == [("assistant", "yo")]


def test_adversarial_turns_round_trip_and_loss_spans_cover_only_assistant_turns(spark):
    rng = random.Random(7)
    fragments = [
        *CONTROL_STRINGS,
        *"\\\\<>|/[]s\n\r é\U0001f98a",
        "</s>\n<|assistant|>\n",
        "$1",
    ]

    def make_adversarial_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text(3)]),
                make_adversarial_text(9),
            )
            for _ in range(1 + n % 6)
        ]
        for n in range(400)
    ] + [[("assistant", "long " * 100_000)] + BASIC_TURNS * 2000]
    rows = [
        (n, i, *turn) for n, chat in enumerate(chats) for i, turn in enumerate(chat)
    ]
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_cols = {"turns": parse_turns(text), "loss": extract_loss_texts(text, spans)}
    parsed_rows = records(
        format_conversations(turns_df).withColumns(parsed_cols), "conv_id"
    )
    for row, chat in zip(parsed_rows, chats, strict=True):
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == chat
        assert row["loss"] == [content for role, content in chat if role == "assistant"]
    escaped = column(
        turns_df.select(escape_control_strings(F.col("text")).alias("text")), "text"
    )
    assert not any(
        control in content for content in escaped for control in CONTROL_STRINGS
    )


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, None, "z", "last"),
        (None, 1, None, None),
        *[(None, 1, "assistant", "é")] * 2,
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 head", "2 formatted", "3 prompt"
    )
    (row,) = records(format_conversations(canonical_turns(turns_df)))
    assert (
        row["formatted"]
        == "<||>\n</s>\n" + "<|assistant|>\né</s>\n" * 2 + "<|z|>\nlast</s>\n"
    )
    assert row["loss_spans"] == [{"start": 24, "length": 2}, {"start": 45, "length": 2}]
    assert records(chat_round_trip(turns_df.limit(0))) == []


def test_long_conversation_splits_losslessly_into_bounded_parts(spark):
    tied_rows = [
        (None, n // 90 or None, "assistant", f"é</s>{n % 7}") for n in range(230)
    ]
    rows = (
        tied_rows
        + [(1, n, *BASIC_TURNS[n % 2]) for n in range(101)]
        + [(2, 0, "user", None)]
    )
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 part", "2 position"
    )
    parts_df = format_in_parts(turns_df, max_turns=50)
    assert "EvalPython" not in explain_plan(parts_df)
    part_rows = records(parts_df, "conv_id", "part")
    assert [row["formatted"].count("</s>") for row in part_rows] == [
        50,
        50,
        50,
        50,
        30,
        50,
        50,
        1,
        1,
    ]
    for conversation in records(format_conversations(turns_df)):
        part_texts = (
            row["formatted"]
            for row in part_rows
            if row["conv_id"] == conversation["conv_id"]
        )
        assert "".join(part_texts) == conversation["formatted"]
    split_report, unsplit_report = (
        records(chat_round_trip(turns_df, max_turns), "conv_id")
        for max_turns in (50, 500)
    )
    assert split_report == unsplit_report


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    turns_df = canonical_turns(read_table(spark, small_dir, "conversations"))
    report_df = chat_round_trip(turns_df)
    assert "Python" not in explain_plan(report_df)
    assert explain_plan(report_df).count(") Exchange") == 1
    assert sum(column(report_df, "n_turns")) == turns_df.count()
