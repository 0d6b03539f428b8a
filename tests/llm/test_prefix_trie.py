"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spend_outlook.llm import prefix_trie
from spend_outlook.llm.prefix_trie import (
    NodeTable,
    PerfectHash,
    build_trie,
    conversation_trie,
)
from spend_outlook.llm.turns import number_turns
from tests.llm.corpus import (
    write_input_tables,
    sort_nulls_last,
    collect_sorted,
    table,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) turns for each conversation ID."""
    chats = defaultdict(list)
    normalized_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        chats[conv_id].append((role, text))
    return dict(chats)


def build_reference_trie(chats, depth=0, parent=None, last_text=""):
    """Return, in preorder, the subtree rows for the node shared by exactly these conversations."""
    branches = defaultdict(dict)
    for conv_id, turns in chats.items():
        if len(turns) > depth:
            branches[turns[depth]][conv_id] = turns
    subtrees = [
        build_reference_trie(members, depth + 1, min(chats), text)
        for (_, text), members in branches.items()
    ]
    n_leaves = sum(rows[0][5] for rows in subtrees) or 1
    saved_chars = sum(rows[0][6] for rows in subtrees) + (len(chats) - 1) * len(
        last_text
    )
    terminal_ids = [
        str(conv_id) for conv_id in sorted(chats) if len(chats[conv_id]) == depth
    ]
    digest = hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()
    root_row = (
        min(chats),
        depth,
        parent,
        len(chats),
        len(subtrees),
        n_leaves,
        saved_chars,
        len(terminal_ids),
        digest,
    )
    return [root_row, *(row for rows in subtrees for row in rows)]


@pytest.mark.parametrize(("shard_turns", "part_turns"), [(20, 3), (10**6, 512)])
def test_nodes_match_reference_trie_regardless_of_shard_and_part_size(
    spark, shard_turns, part_turns
):
    rng = random.Random(0)
    rows = [
        (conv_id, 7 * turn, rng.choice("ua"), rng.choice(["x", "é🙂", ""]))
        for conv_id in range(-20_000, 20_000, 97)
        for turn in range(rng.randint(1, 7))
    ]
    rows += [
        (conv_id, turn, "u", f"long {turn}")
        for conv_id, n_turns in [(1, 300), (2, 200)]
        for turn in range(n_turns)
    ]
    rows += [
        (2, 200, "u", "fork"),
        (3, None, None, None),
        (3, -5, "u", "x"),
        (4, 0, "", ""),
        (None, 0, "u", "whose?"),
    ]
    rows += [
        (5, 1, "u", "tie"),
        (5, 1, "a", "tie"),
        (5, 1, "a", "tie"),
        (6, 1, "at", "ie"),
        (2**63 - 1, 0, "u", "x"),
    ]
    rows += [(conv_id, 0, "u", "word " * 200_000) for conv_id in (7, 8)]
    ids_df = table(spark, [(9,), (9,), (-10,), (1,), (None,)], "conv_id BIGINT")
    turns_df = with_clashing_columns(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    trie_df = build_trie(
        turns_df, ids_df, shard_turns=shard_turns, part_turns=part_turns
    )
    assert collect_sorted(trie_df) == sort_nulls_last(
        build_reference_trie({**group_turns_by_conversation(rows), 9: [], -10: []})
    )


def test_sorts_only_texts_needed_for_tie_breaking(spark, monkeypatch):
    sorted_texts = []

    def spy_number_turns(turns_df, *args):
        sorted_texts.extend(
            row.text for row in turns_df.dropna(subset="text").collect()
        )
        return number_turns(turns_df, *args)

    monkeypatch.setattr(prefix_trie, "number_turns", spy_number_turns)
    rows = [
        (1, None, "u", "b"),
        (1, None, "u", "a"),
        (1, 1, "u", "twice"),
        (1, 1, "u", "twice"),
        (1, 1, "a", "other"),
    ]
    rows += [(2, 0, "u", "a"), (2, 1, "u", "b")]
    assert collect_sorted(
        build_trie(table(spark, rows, TURNS_SCHEMA), part_turns=1)
    ) == sort_nulls_last(build_reference_trie(group_turns_by_conversation(rows)))
    assert sorted(sorted_texts) == ["a", "b"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        conversation_trie(
            spark,
            write_input_tables(tmp_path, conversations=table(spark, [], TURNS_SCHEMA)),
        ).collect()
        == []
    )


@given(
    st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 3)), unique=True),
    st.integers(0, 30),
)
def test_perfect_hash_assigns_unique_slots_to_known_keys_only(pairs, n_unknown):
    keys = np.array(pairs, np.uint64).reshape(-1, 2)
    slots = PerfectHash(keys[n_unknown:]).slots_of(keys)
    assert sorted(slots[n_unknown:]) == list(range(len(keys[n_unknown:])))
    assert (slots[:n_unknown] == -1).all()


def test_detects_digest_collision_between_prefixes():
    digests = pa.array([5, 5], pa.decimal128(38, 0))
    node_visits = pa.table(
        {
            "node": digests,
            "parent": digests,
            "depth": [1, 2],
            "part": [0, 0],
            "chars": [3, 3],
        }
    )
    with pytest.raises(RuntimeError, match="same digest"):
        NodeTable(node_visits)
