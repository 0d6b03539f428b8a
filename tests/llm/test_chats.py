"""All chat turns in these tests are synthetic."""

import random

import pytest

from spend_outlook.llm.chats import ChatTemplate, chat_transcripts, format_chats
from tests.llm.corpus import (
    collect_sorted,
    has_python_udf,
    table,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
PLAIN_TEMPLATE = ChatTemplate("", ":", ";")


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(0)
    chats = [
        [(rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randint(1, 5))]
        for _ in range(300)
    ]
    rows = [
        (i, (i % 3 + 1) * n, *turn)
        for i, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    expected = {
        (i, chats.count(chat)): "".join(f"{role}:{text};" for role, text in chat)
        for i, chat in enumerate(chats)
        if chats.index(chat) == i
        and not any(other[: len(chat)] == chat != other for other in chats)
    }
    formatted_df = format_chats(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA),
        PLAIN_TEMPLATE,
        part_turns=part_turns,
    )
    assert collect_sorted(formatted_df, "conv_id", "copies", "text") == [
        (*key, text) for key, text in expected.items()
    ]
    assert not has_python_udf(formatted_df)


def test_trained_spans_cover_assistant_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Café?"),
        ("assistant", "Oui 🙂"),
        ("user", "Two?"),
        ("assistant", "2"),
    ]
    chat = format_chats(
        table(spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA)
    ).first()
    assert chat.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "Oui 🙂<|im_end|>\n",
        "2<|im_end|>\n",
    ]


def test_one_transcript_per_conversation_regardless_of_length_or_turn_numbering(spark):
    turn_numbers = {
        1: [0, 1000],
        2: [511, 512],
        3: [-(2**62), 1_700_000_000_000],
        4: range(2000),
    }
    rows = [
        (i, turn, "ua"[n % 2], f"{i}.{n}")
        for i, turns in turn_numbers.items()
        for n, turn in enumerate(turns)
    ]
    rows += [(5, *row[1:]) for row in rows[6:1506]] + [
        (6, None, "a", f"{n:05}") for n in range(40_000)
    ]
    *numbered_chats, tied_chat = sorted(
        format_chats(
            table(spark, rows, TURNS_SCHEMA), ChatTemplate("", ":", ";", "a")
        ).collect()
    )
    assert {chat.conv_id: chat.text for chat in numbered_chats} == {
        i: "".join(f"{'ua'[n % 2]}:{i}.{n};" for n in range(len(turns)))
        for i, turns in turn_numbers.items()
    }
    assert sorted(
        tied_chat.text[start:end] for start, end in tied_chat.trained_spans
    ) == [f"{n:05};" for n in range(40_000)]


def test_handles_edge_case_rows(spark):
    long_text = "long " * 200_000
    rows = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, 1, None, None),
        (1, None, "system", ""),
    ]
    rows += [(2, 0, "user", long_text), (2, 0, "bot", "tie"), (3, 5, "bot", "tie")]
    rows += [(4, 0, "bot", "tie"), (4, 1, "user", "l"), (None, 0, "user", "whose?")]
    formatted_df = format_chats(
        with_clashing_columns(table(spark, rows, TURNS_SCHEMA)), PLAIN_TEMPLATE
    )
    assert collect_sorted(formatted_df, "conv_id", "n_turns", "text") == [
        (1, 3, "system:;user:hi;unknown:;"),
        (2, 2, f"bot:tie;user:{long_text};"),
        (4, 2, "bot:tie;user:l;"),
    ]


def test_partial_snapshots_do_not_change_sample_transcripts(spark, small_tables):
    turns_df = spark.read.parquet(f"{small_tables}/conversations.parquet")
    snapshots_df = turns_df.filter(turns_df.turn == 0).withColumn(
        "conv_id", turns_df.conv_id + 1000
    )
    expected = collect_sorted(
        chat_transcripts(spark, small_tables), "conv_id", "n_turns", "text"
    )
    assert (
        collect_sorted(
            format_chats(turns_df.union(snapshots_df)), "conv_id", "n_turns", "text"
        )
        == expected
    )
    assert sum(n_turns for _, n_turns, _ in expected) == turns_df.count()


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [], TURNS_SCHEMA)).collect() == []
