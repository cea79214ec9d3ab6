"""Tests for chat layouts, escaping and loss masking. All chat turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from gradeflow.llm.chat import ChatTemplate, format_chats
from gradeflow.llm.chat_layouts import FixedTurn, extract_field_paths
from gradeflow.llm.chat_turns import group_turns
from gradeflow.llm.queries import chat_report
from tests.compare import index_by_key, collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS


def create_records_df(spark, values: list):
    rows = [
        (value if value is None or isinstance(value, str) else json.dumps(value),)
        for value in values
    ]
    return spark.createDataFrame(rows, "record string")


def test_all_layouts_render_the_same_text(spark):
    parts = [
        {"type": "text", "text": "Hi\n"},
        {"type": "image"},
        {"type": "text", "text": "\nyou"},
    ]
    messages = [
        {"author": {"role": "user"}, "content": parts},
        {"author": {"role": "assistant"}, "content": "Yes"},
    ]
    layouts = [
        {
            "messages": [
                {"role": "user", "content": parts},
                {"content": "Yes", "role": "assistant", "weight": 1.5},
            ]
        },
        {"messages": messages},
        {
            "conversations": [
                {"from": "human", "value": "Hi\n\nyou"},
                {"from": "gpt", "value": "Yes"},
            ]
        },
        {"instruction": "Hi", "input": "you", "output": "Yes"},
        {"prompt": "Hi\n\nyou", "completion": "Yes", "system": None},
        {"prompt": "Hi\n\nyou", "response": "Yes", "meta": {"completion": "no"}},
        {"question": "Hi\n\nyou", "context": "", "answer": "Yes"},
    ]
    rows = collect_records(format_chats(create_records_df(spark, layouts)))
    assert (
        len({row["layout"] for row in rows})
        == len({row["schema_fingerprint"] for row in rows})
        == len(layouts)
    )
    assert {row["text"] for row in rows} == {
        "<turn>user\nHi\n\nyou</turn>\n<turn>assistant\nYes</turn>\n"
    }
    assert all(row["loss_spans"] == [{"start": 42, "length": 3}] for row in rows)


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    values = [
        {"a": 1, "b": [{"c": "x"}]},
        {"b": [{"c": None}, {"c": 2.5}], "a": "y"},
        {"a": 1, "b": {"c": "x"}},
    ]
    first, second, third = [
        row["schema_fingerprint"]
        for row in collect_records(format_chats(create_records_df(spark, values)))
    ]
    assert first == second != third
    assert extract_field_paths(
        "OBJECT<`a> b`: ARRAY<OBJECT<c: DECIMAL(2,1)>>, d: VOID>"
    ) == {"`a> b`", "`a> b`[].c", "d"}


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")],
    ids=["own", "other"],
)
def test_turns_and_target_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [template.turn_start, template.turn_end, template.turn_end[:-1], ">"]
    fragments += ["\\", "\\1", "0", "2", "\n", "\U0001f600"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turn_counts = rng.choices(range(1, 6), k=300)
    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(n)
        ]
        for n in turn_counts
    ]
    chats.append(
        [("assistant", text) for text in EDGE_CASE_TEXTS] + [(None, "no role")]
    )
    df = create_records_df(
        spark,
        [
            {"messages": [{"role": role, "content": text} for role, text in chat]}
            for chat in chats
        ],
    )
    text, spans = F.col("text"), F.col("loss_spans")
    parsed_df = format_chats(df, template).select(
        text, template.parse(text), template.trained_texts(text, spans)
    )
    for chat, (rendered, turns, targets) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert list(map(tuple, turns)) == [
            (role or "", text or "") for role, text in chat
        ]
        assert targets == [text or "" for role, text in chat if role == "assistant"]
        assert (
            rendered.count(template.turn_start)
            == rendered.count(template.turn_end)
            == len(chat)
        )


def test_invalid_records_are_flagged_and_retained(spark):
    df = create_records_df(
        spark,
        [
            None,
            "",
            "{broken",
            "[1, 2]",
            {"prompt": "alone"},
            {"prompt": "alone"},
            {"messages": []},
        ],
    )
    rows = collect_records(
        format_chats(df.withColumns(dict.fromkeys(["text", "parsed"], F.lit("mine"))))
    )
    assert [(row["layout"], row["turns"], row["text"]) for row in rows] == [
        (None, None, None)
    ] * 7
    assert [row["problem"] for row in rows] == ["unreadable"] * 3 + [
        "unknown_layout"
    ] * 4
    assert all(row["schema_fingerprint"] and row["parsed"] == "mine" for row in rows)
    assert format_chats(df.limit(0)).isEmpty()


def test_group_turns_limits_part_size_regardless_of_turn_numbering(spark):
    chats = {
        1: [(0, "user", "hi"), (10**6, "assistant", None)],
        2: [(7, "user", text) for text in "aaaaaabcde"],
        None: [
            (-3, None, "first"),
            (5, "user", "next"),
            *[(None, "user", text) for text in "xyz"],
        ],
    }
    rows = [
        (conv_id, *turn, "mine") for conv_id, turns in chats.items() for turn in turns
    ]
    df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn int, role string, text string, count string"
    )
    parts = collect_records(
        format_chats(group_turns(df, turns_per_part=4)).orderBy("part")
    )
    for conv_id, part_sizes in {1: [2], 2: [4, 4, 2], None: [4, 1]}.items():
        conv_parts = [row for row in parts if row["conv_id"] == conv_id]
        assert [(row["part"], len(row["turns"])) for row in conv_parts] == list(
            enumerate(part_sizes)
        )
        assert {row["n_parts"] for row in conv_parts} == {len(part_sizes)}
        expected_turns = [
            f"<turn>{role or ''}\n{text or ''}</turn>\n"
            for _, role, text in chats[conv_id]
        ]
        assert "".join(row["text"] for row in conv_parts) == "".join(expected_turns)
    assert group_turns(df.limit(0)).isEmpty()


@pytest.mark.parametrize("as_json", [False, True])
def test_supports_text_of_21_million_characters(spark, as_json):
    answer = F.repeat(F.col("id").cast("string"), 21_000_000)
    record = F.struct(F.lit("Count").alias("prompt"), answer.alias("completion"))
    record = F.to_json(record) if as_json else record
    (row,) = collect_records(
        format_chats(
            spark.range(1, numPartitions=1).select(record.alias("record"))
        ).select("loss_spans")
    )
    assert row["loss_spans"] == [{"start": 40, "length": 21_000_000}]


def test_short_and_large_conversations_round_trip(spark):
    def sha256(texts) -> str:
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    large_df = spark.range(200).select(
        F.lit(1), "id", role, F.rpad(F.col("id").cast("string"), 700_000, "x")
    )
    chats = {
        1: [
            (("user", "assistant")[turn % 2], str(turn).ljust(700_000, "x"))
            for turn in range(200)
        ]
    }
    chats[2] = [("user", "\\1 </turn>"), ("assistant", "é\n<turn>"), ("assistant", "")]
    short_rows = [(2, turn, *message) for turn, message in enumerate(chats[2])]
    df = spark.createDataFrame(
        short_rows, "conv_id long, turn long, role string, text string"
    ).union(large_df)
    report = index_by_key(chat_report(group_turns(df)), "conv_id")
    for conv_id, turns in chats.items():
        targets = [text for role, text in turns if role == "assistant"]
        turns_hash = sha256(f"{role}\n{text}\n" for role, text in turns)
        assert list(report[conv_id].values())[1:5] == [
            len(turns),
            turns_hash,
            sum(map(len, targets)),
            sha256(targets),
        ]
    assert chat_report(group_turns(df.limit(0))).isEmpty()


def test_supports_custom_layouts(spark):
    layouts = {
        "ticket": (
            FixedTurn("system", "rules", optional=True),
            FixedTurn("user", "ticket.body"),
        )
    }
    df = create_records_df(spark, [{"ticket": {"body": "Help"}, "rules": "Be brief"}])
    (row,) = collect_records(format_chats(df, layouts=layouts))
    assert row["turns"] == [
        {"role": "system", "text": "Be brief"},
        {"role": "user", "text": "Help"},
    ]


@pytest.mark.parametrize(
    "markers",
    [("##", "</t>"), ("<a>", "<a>"), ("<a>", ""), ("\\a", "</t>"), ("<t", "t>")],
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(*markers)
