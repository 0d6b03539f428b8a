import hashlib
import os
import random
import re
from collections import Counter
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spend_outlook.llm import repeats
from spend_outlook.llm.repeats import cut_repeats, remove_repeats, repeated_passages
from tests.llm.corpus import (
    edited,
    write_input_tables,
    generate_prose,
    collect_sorted,
    table,
    with_clashing_columns,
)


def brute_force(texts, window_size, keep_first):
    """Yield the kept bytes and removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    seen = set()
    for text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - window_size + 1):
            window = text[start : start + window_size]
            if counts[window] > 1:
                if window in seen or not keep_first:
                    keep_mask[start : start + window_size] = bytes(window_size)
                seen.add(window)
        yield bytes(compress(text, keep_mask)), [
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ]


def make_edge_case_texts():
    rng = random.Random(0)
    passage = generate_prose(1, 40)
    long_text = generate_prose(2, 25_000)
    forty_chars = "0123456789" + "abcdefghijklmnopqrstuvwxyzABCD"
    return [
        *(
            f"{generate_prose(seed, 9)}{passage[seed % 7 : -1 - seed % 11]}{generate_prose(-seed - 500, 9)}"
            for seed in range(10, 60)
        ),
        *(edited(generate_prose(3, 80), seed, 3) for seed in range(8)),
        *("".join(rng.choices("ab\0", [30, 1, 1], k=300)) for _ in range(4)),
        *(
            f"<{forty_chars}>",
            f"[{forty_chars}]",
            f"({forty_chars[1:]})",
            forty_chars[:20],
            forty_chars[20:],
            "z" * 40,
            "y" * 41,
            "tick " * 400,
        ),
        *(long_text + long_text[70_000:70_100], long_text[60_000:68_000], "", None),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket_suffixes", [25, 10**6])
def test_spans_match_brute_force(spark, keep_first, bucket_suffixes):
    texts = make_edge_case_texts()
    docs_df = table(spark, list(enumerate(texts))[::-1])
    actual = (
        cut_repeats(docs_df, 40, keep_first, bucket_suffixes=bucket_suffixes)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, list(map(tuple, row.spans))) for row in actual] == list(
        brute_force(texts, 40, keep_first)
    )


@pytest.mark.parametrize(
    ("bucket_suffixes", "min_bytes", "passage_bytes"), [(25, 70, 30), (10**6, 30, 70)]
)
def test_single_search_handles_both_length_thresholds(
    spark, tmp_path, monkeypatch, bucket_suffixes, min_bytes, passage_bytes
):
    monkeypatch.setattr(repeats, "_BUCKET_SUFFIXES", bucket_suffixes)
    zero_padded_texts = ["q" * 35 + "\0" * n_zeros for n_zeros in (60, 0, 20, 60, 5)]
    texts = [
        text and text.encode("ascii", "replace").decode()
        for text in make_edge_case_texts()
    ] + zero_padded_texts
    input_dir = write_input_tables(
        tmp_path, documents=table(spark, list(enumerate(texts))[::-1])
    )
    report = sorted(
        repeated_passages(spark, input_dir, min_bytes, passage_bytes).collect()
    )

    assert [(row.kept_sha256, row.n_spans) for row in report] == [
        (hashlib.sha256(kept_bytes).hexdigest(), len(spans))
        for kept_bytes, spans in brute_force(texts, min_bytes, False)
    ]
    assert [row.text.encode() for row in report] == [
        kept_bytes for kept_bytes, _ in brute_force(texts, passage_bytes, True)
    ]
    non_passage_sizes = [
        len(kept_bytes) for kept_bytes, _ in brute_force(texts, passage_bytes, False)
    ]
    assert [row.n_bytes - row.n_in_passages for row in report] == non_passage_sizes


def test_report_matches_brute_force_on_sample_documents(spark, small_tables):
    docs = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    sizes = [len(text.encode()) for text in docs["text"]]
    expected = brute_force(docs["text"], 400, keep_first=False)
    report = sorted(repeated_passages(spark, small_tables).collect())
    assert [row[:5] for row in report] == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (kept_bytes, spans) in zip(
            docs["doc_id"], sizes, expected, strict=True
        )
    ]

    for row, text, (_, spans) in zip(
        report, docs["text"], brute_force(docs["text"], 200, True), strict=True
    ):
        byte_ranges = pairwise(
            accumulate((len(character.encode()) for character in text), initial=0)
        )
        keep_mask = [
            not any(start <= char_start and char_end <= end for start, end in spans)
            for char_start, char_end in byte_ranges
        ]
        cleaned_text = "".join(compress(text, keep_mask))
        assert (row.text, row.n_cut) == (
            cleaned_text,
            row.n_bytes - len(cleaned_text.encode()),
        )
    assert any(
        row.n_removed and not row.n_cut for row in report
    ), "first copies stay in the cleaned text"


def test_preserves_columns_and_valid_utf8_for_edge_case_rows(spark):
    passage = "a passage that is here more than once"
    duplicate_text = "a row that was delivered two times"
    # In UTF-8, é and è share their first byte, and é and ũ share their last.
    rows = [
        (1, f"é{passage}é"),
        (2, f"ũ{passage}è"),
        (3, f" {passage}\n"),
        (None, f"last: {passage}"),
    ]
    docs_df = with_clashing_columns(
        table(
            spark, [*rows, (4, duplicate_text), (4, duplicate_text), (5, None), (6, "")]
        )
    )
    cleaned_df = remove_repeats(docs_df, 20)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        rows[0],
        (2, "ũè"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, None),
        (6, ""),
        (None, "last:"),
    ]
    assert collect_sorted(cleaned_df, "doc_id", "text", "spans") == [
        (*row, "extra") for row in expected
    ]


def test_report_handles_edge_case_rows(spark, tmp_path):
    passage = "a passage that is here more than once"
    rows = [(1, passage), (1, passage), (2, None), (3, ""), (None, f"{passage}!")]
    input_dir = write_input_tables(
        tmp_path, documents=with_clashing_columns(table(spark, rows))
    )
    report_df = repeated_passages(spark, input_dir, min_bytes=38, passage_bytes=37)
    assert collect_sorted(
        report_df, "doc_id", "n_bytes", "n_removed", "text", "n_cut", "n_in_passages"
    ) == [
        *[(1, 37, 0, passage, 0, 37)] * 2,
        (2, 0, 0, "", 0, 0),
        (3, 0, 0, "", 0, 0),
        (None, 38, 0, "!", 37, 37),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cut_repeats(table(spark, [])).collect() == []


@given(st.text("ab", max_size=30))
def test_longest_previous_factors(text):
    def compute_lcp_length(left, right):
        return len(os.path.commonprefix([text[left:], text[right:]]))

    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_array = [
        compute_lcp_length(suffix_array[rank - 1], start) if rank else 0
        for rank, start in enumerate(suffix_array)
    ]
    for start, factor, source in zip(
        suffix_array,
        *repeats.longest_previous_factors(suffix_array, lcp_array),
        strict=True,
    ):
        assert factor == max(
            (compute_lcp_length(earlier, start) for earlier in range(start)), default=0
        )
        assert factor == 0 or (
            source < start and compute_lcp_length(source, start) == factor
        )


@pytest.mark.parametrize("shortest", [20, 12])
def test_large_suffix_bucket_is_sorted_in_chunks(monkeypatch, shortest):
    monkeypatch.setattr(repeats, "_SORTED_BYTES", 200)
    data = bytes(random.Random(0).choices(b"\0b", [20, 1], k=3000))
    suffixes = [data[start : start + 20] for start in range(len(data) - shortest + 1)]
    starts = np.arange(len(suffixes))
    sizes = np.array(list(map(len, suffixes)))
    earlier_match_lengths, any_match_lengths = repeats.compute_match_lengths(
        data + bytes(20), starts, sizes, shortest, 20
    )
    for start, suffix in enumerate(suffixes):
        prefixes = [suffix[:size] for size in range(shortest, len(suffix) + 1)]
        assert earlier_match_lengths[start] == max(
            (len(prefix) for prefix in prefixes if data.index(prefix) < start),
            default=0,
        )
        assert any_match_lengths[start] == max(
            (
                len(prefix)
                for prefix in prefixes
                if data.index(prefix) < data.rindex(prefix)
            ),
            default=0,
        )
