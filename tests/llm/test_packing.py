import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spend_outlook.llm import packing
from spend_outlook.llm.packing import (
    DEFAULT_VOCABULARY,
    Vocabulary,
    encode_by_word,
    first_fit,
    pack_documents,
    packed_pieces,
)
from tests.llm.corpus import (
    write_input_tables,
    sort_nulls_last,
    generate_prose,
    collect_sorted,
    table,
    with_clashing_columns,
)

# Synthetic inputs designed to expose errors in word-by-word tokenization.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's 2024's\tΟΔΟΣ ΟΔΟΣ.",
    "e \u0301 e\u0301\u00a0x\x1cy\x00",
    "a<|endoftext|> b",
    "İ 日本語 🙂\r\n'll",
]


def reference_token_ids(vocabulary, texts):
    tokenizer = vocabulary.load()
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_picks_first_bin_with_enough_capacity(lengths):
    remaining_capacity = [20] * len(lengths)
    expected = []
    for length in lengths:
        expected.append(
            next(
                bin_id
                for bin_id, available in enumerate(remaining_capacity)
                if available >= length
            )
        )
        remaining_capacity[expected[-1]] -= length
    assert first_fit(lengths, 20) == expected


@pytest.mark.parametrize("remembered", [0, 10**6])
def test_encode_by_word_matches_reference_token_ids(monkeypatch, remembered):
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", remembered)
    tokenizer, cache = DEFAULT_VOCABULARY.load(), {}
    for texts in (
        [""],
        EDGE_CASE_TEXTS,
        [generate_prose(1, 3000), *EDGE_CASE_TEXTS],
        EDGE_CASE_TEXTS,
    ):
        encoded = encode_by_word(tokenizer, pa.array(["skipped", *texts])[1:], cache)
        assert encoded.to_pylist() == reference_token_ids(DEFAULT_VOCABULARY, texts)


def test_plain_words_use_fast_path_and_match_reference_token_ids():
    # Synthetic inputs: plain words, and near misses that need the full tokenizer.
    plain_words = ["Word", "WORDS.", "what?!", "a,;:", "Unheardofness..."]
    fallback_words = [
        "it's",
        "a.b",
        ".a",
        "x1.",
        "Über,",
        "\u212aelvin",
        "end.'s",
        "?!",
    ]
    tokenizer = Mock(wraps=DEFAULT_VOCABULARY.load())
    encoded = encode_by_word(
        tokenizer,
        pa.array(plain_words + fallback_words),
        {},
        DEFAULT_VOCABULARY.plain_words,
    )
    assert encoded.to_pylist() == reference_token_ids(
        DEFAULT_VOCABULARY, plain_words + fallback_words
    )
    assert [call.args[0] for call in tokenizer.encode.call_args_list] == fallback_words


@pytest.mark.parametrize(
    "vocabulary", [DEFAULT_VOCABULARY, Vocabulary("byte_bpe_50k.json", end_id=70_000)]
)
def test_all_tokens_round_trip_for_edge_case_rows(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (10, None),
        (11, generate_prose(1, 30_000)),
        *[(12, generate_prose(2, 40))] * 3,
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    sequences = pack_documents(
        docs_df, vocabulary, capacity=64, group_tokens=20_000
    ).collect()
    actual = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            actual[
                piece.doc_id, piece.start, piece.doc_tokens, *ids[piece.offset : offset]
            ] += 1
        assert offset == len(ids) <= 64
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(vocabulary, [text for _, text in rows]), strict=True
    ):
        ids.append(vocabulary.end_id)
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_report_has_correct_checksums_and_low_padding(spark, medium_tables):
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    expected = []
    for doc_id, ids in zip(
        docs["doc_id"],
        reference_token_ids(DEFAULT_VOCABULARY, docs["text"]),
        strict=True,
    ):
        ids = np.array([*ids, 2], "<u4")
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 4096]))
            for start in range(0, len(ids), 4096)
        ]
    pieces = packed_pieces(spark, medium_tables).collect()
    assert sort_nulls_last(
        (piece.doc_id, piece.start, piece.ids_crc32) for piece in pieces
    ) == sort_nulls_last(expected)
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs_df = table(spark, [(i, "one two three") for i in range(200)])
    baseline_df, repartitioned_df = (
        pack_documents(df, DEFAULT_VOCABULARY, 16, group_tokens=150)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert collect_sorted(baseline_df) == collect_sorted(repartitioned_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        packed_pieces(
            spark, write_input_tables(tmp_path, documents=table(spark, []))
        ).collect()
        == []
    )
