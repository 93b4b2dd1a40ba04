"""All chat turns in these tests are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, spark_partition_id

from termwatch.llm import chat
from termwatch.llm.queries import chat_digests
from tests.llm.corpora import make_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan


def make_chat_log_df(spark, events):
    schema = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
    return with_conflicting_columns(make_df(spark, schema, events))


def test_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 1, 0, 7, "delta", None, "ur"),
        (1, 0, 0, 1, "message", "user", "2+3?"),
        (1, 1, 0, 2, "message", "assistant", ""),
        (1, 1, 0, 3, "delta", None, "five"),
        (1, 0, 0, 4, "edit", None, "2+2?"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "fo"),
        (1, 1, 0, 6, "delta", None, "fo"),
        (1, 2, 0, 8, "message", "user", "never mind"),
        (1, 2, 0, 9, "delete", None, None),
        (1, 1, 0, 10, "rating", None, "good"),
    ]
    [row] = chat.format_chats(make_chat_log_df(spark, events)).collect()
    assert (
        row.text
        == "<|im_start|>user\n2+2?<|im_end|><|im_start|>assistant\nfour<|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["four"]


def test_fold_events_matches_sequential_replay(spark, random, scattered):
    events, messages = [], {}
    for seq in range(600):
        key, kind = (
            random.randrange(4),
            random.randrange(20),
            random.randrange(2),
        ), random.choice(chat.KINDS)
        events.append((*key, seq, kind, "user", f"{seq} "))
        text, deleted = messages.get(key, ("", False))
        messages[key] = (
            (f"{text}{seq} ", deleted)
            if kind == chat.DELTA
            else (f"{seq} ", kind == chat.DELETE)
        )
    folded_df = chat.fold_events(
        make_chat_log_df(spark, random.sample(events * 2, 1200)), turns_per_part=3
    )
    expected = [
        (*key, text) for key, (text, deleted) in messages.items() if not deleted
    ]
    assert_same_rows(
        folded_df.select("conv_id", "turn", "message_id", "text"), expected
    )


@pytest.mark.parametrize(
    "template", [chat.CHAT_ML, chat.ChatTemplate("[INST]", "</s>", ("[/INST]",))]
)
def test_arbitrary_text_round_trips_without_turn_injection(spark, random, template):
    fragments = [
        *chat.CHAT_ML.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "|im_end|>",
        "INST]",
        "\n",
        " ",
        "é",
        "😀",
        "$1",
        "%",
    ]
    roles = ["assistant", "user", "", "two\nlines <|im_end|>"]
    turns = [
        (
            random.choice(roles),
            "".join(random.choices(fragments, k=random.randrange(8))),
        )
        for _ in range(400)
    ]
    events = [
        (1, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)
    ]
    parts_df = chat.format_chats(
        make_chat_log_df(spark, events), template, turns_per_part=50
    ).orderBy("part")
    text = col("text")
    rows = parts_df.select(
        text,
        template.parse(text),
        chat.extract_loss_texts(text, col("loss_spans"), template),
    ).collect()
    assert len(rows) == 8
    assert [tuple(turn) for row in rows for turn in row[1]] == turns
    assert [content for row in rows for content in row[2]] == [
        content for role, content in turns if role == "assistant"
    ]
    full_text = "".join(row.text for row in rows)
    assert [full_text.count(control) for control in template.controls] == [400, 400] + [
        0
    ] * len(template.reserved)


@pytest.mark.parametrize("conv_id", [None, 5])
def test_digest_handles_nulls_ties_and_long_conversations(spark, conv_id):
    long_text = "é" * 1_000_000
    turns = [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (1, None, None),
        (900, "assistant", long_text),
    ]
    turns.append((None, "assistant", "last"))
    events = [
        (conv_id, turn, -i, None, "message", role, text)
        for i, (turn, role, text) in enumerate(turns)
    ]
    [row] = chat_digests(
        make_chat_log_df(spark, [*events, (conv_id, 2, 0, 0, None, "user", "no kind")])
    ).collect()
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = f"b{long_text}last"
    assert row[:5] == (
        conv_id,
        6,
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_skewed_part_is_split_across_tasks_without_changing_results(
    spark, random, scattered
):
    texts = ["", "a", "a b", "é", "</s>", None]
    skewed_events = [
        (
            conv_id,
            random.choice([0, 1, None]),
            message_id,
            0,
            "message",
            random.choice(["user", "assistant"]),
            text,
        )
        for conv_id in (None, 1)
        for message_id, text in enumerate(random.choices(texts, k=90))
    ]
    deltas = [(*event[:3], 1, "delta", None, "!") for event in skewed_events[::4]]
    unskewed_events = [
        (conv_id, turn, 0, 0, "message", "user", "hi")
        for conv_id in (1, 2)
        for turn in (300, 301)
    ]
    events_df = make_chat_log_df(spark, skewed_events + deltas + unskewed_events)

    split_df = chat.format_chats(events_df, messages_per_section=2, max_part_events=10)
    rows = split_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        chat.format_chats(events_df, messages_per_section=2), [row[:-1] for row in rows]
    )
    skewed_part_rows = [row for row in rows if (row.conv_id, row.part) == (None, 0)]
    message_count = sum(
        conv_id is None and turn is not None for conv_id, turn, *_ in skewed_events
    )
    section_sizes = [
        min(2, message_count - start) for start in range(0, message_count, 2)
    ]
    assert sorted(
        (row.section, row.text.count("<|im_end|>")) for row in skewed_part_rows
    ) == list(enumerate(section_sizes))
    assert len({row.task for row in skewed_part_rows}) == 5
    assert_same_rows(
        chat_digests(events_df, per_section=4),
        map(tuple, chat_digests(events_df).collect()),
    )


def test_format_chats_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        chat.format_chats(
            make_chat_log_df(spark, [(1, 0, 0, 0, "message", "user", "hi")])
        )
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_log_returns_no_chats(spark):
    assert chat_digests(make_chat_log_df(spark, [])).collect() == []


@pytest.mark.parametrize("marker", ["", "<", "Human:", "<a<b>", "<a\\b>"])
def test_rejects_markers_that_cannot_be_escaped_unambiguously(marker):
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_start=marker)
