import random
from itertools import combinations

import numpy as np
import pytest

from spend_outlook.crosscheck import sql_for
from spend_outlook.llm import near_duplicates
from spend_outlook.llm.near_duplicates import (
    MinHashConfig,
    UnionFind,
    connected_components,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    edited,
    generate_prose,
    collect_sorted,
    table,
    with_clashing_columns,
)


def brute_force(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    group_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            min_id, merged_id = sorted((group_ids[left], group_ids[right]))
            group_ids = [
                min_id if group_id == merged_id else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingles[i]), group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]


def make_edge_case_texts():
    base = generate_prose(1, 200)
    chain = [generate_prose(2, 200)]
    for step in range(12):
        chain.append(edited(chain[-1], step, 4))
    words = [f"w{i}" for i in range(104)]
    return [
        # Edited copies near the similarity threshold; the base text itself is excluded.
        *(edited(base, seed, 2 + seed % 5) for seed in range(70)),
        *chain[::-1],
        # The first pair shares 75 of 100 shingles, and the second shares 74 of 100.
        *(
            " ".join(tokens)
            for tokens in (words, words[:79], words[::-1], words[::-1][:78])
        ),
        *(
            f"{generate_prose(3, 90)} {generate_prose(seed, 60)}"
            for seed in range(100, 130)
        ),
        *(
            "one two",
            "ONE\ttwo\n",
            "one two three",
            "Élan",
            "élan",
            "a " * 5,
            "a " * 50,
            "a " * 4,
            "",
            " \n",
        ),
    ]


@pytest.mark.parametrize("limits", [{}, {"tile_side": 4, "cell_shingles": 2000}])
def test_groups_match_brute_force(spark, limits):
    texts = make_edge_case_texts()
    assert collect_sorted(
        near_duplicate_groups(table(spark, list(enumerate(texts))), **limits)
    ) == brute_force(texts)


def test_recall_on_thousands_of_pairs_exactly_at_the_threshold(spark):
    # Pairs alternately share 75 and 74 of 100 shingles, and share no words with any other pair.
    rows, expected = [], []
    for pair in range(6000):
        words = [f"p{pair}w{i}" for i in range(104)]
        is_near_duplicate = pair % 2 == 0
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 79 if is_near_duplicate else 78])),
        ]
        expected += [
            (2 * pair, 2 * pair),
            (2 * pair + 1, 2 * pair if is_near_duplicate else 2 * pair + 1),
        ]
    assert (
        collect_sorted(
            near_duplicate_groups(table(spark, rows)), "doc_id", "component_id"
        )
        == expected
    )


def test_tiled_comparison_alone_finds_all_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_central_pairs",
        lambda _: table(spark, [], "visitor LONG, resident LONG"),
    )
    texts = make_edge_case_texts()
    assert collect_sorted(
        near_duplicate_groups(table(spark, list(enumerate(texts))))
    ) == brute_force(texts)


def test_documents_sharing_only_a_passage_skip_pairwise_comparison(spark, monkeypatch):
    original_sieve = near_duplicates._sieve
    tile_counts = []

    def spy_sieve(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_sieve(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_sieve", spy_sieve)
    texts = [
        f"{generate_prose(3, 100)} {generate_prose(seed, 40)}"
        for seed in range(100, 300)
    ]
    assert collect_sorted(
        near_duplicate_groups(table(spark, list(enumerate(texts))))
    ) == brute_force(texts)
    assert tile_counts == [0]


def test_report_matches_reference_sql(spark, medium_tables):
    query = near_duplicates.near_duplicates
    assert_same_rows(
        query(spark, medium_tables), run_sql(sql_for(query), medium_tables)
    )


def test_handles_edge_case_rows(spark):
    text = generate_prose(1, 50)
    long_text = generate_prose(2, 100_000)
    rows = [
        (1, None),
        (2, None),
        (None, text),
        (3, text),
        (3, text),
        (4, text),
        (4, "other"),
        (5, "other"),
    ]
    rows += [
        (6, long_text),
        (7, edited(long_text, 0, 500)),
        (8, long_text[: len(long_text) // 2]),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (6,),
        (8,),
        (None,),
    ]


def test_id_with_multiple_texts_merges_their_groups(spark):
    text_a, text_b, text_c = (generate_prose(seed, 200) for seed in range(3))
    rows = [
        (1, text_a),
        (2, text_b),
        (3, edited(text_b, 0, 1)),
        (5, text_a),
        (5, text_b),
        (5, text_c),
        (6, text_c),
        (7, generate_prose(7, 200)),
    ]
    groups_df = near_duplicate_groups(table(spark, rows))
    assert collect_sorted(groups_df, "doc_id", "component_id") == [
        *((doc_id, 1) for doc_id, _ in rows[:-1]),
        (7, 7),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, tmp_path, links_per_task
):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (400, 401),
        (401, 402),
        (402, 400),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in (*range(201, 260), 300)),
    ]
    components_df = connected_components(
        table(spark, edges, "one BIGINT, other BIGINT"), str(tmp_path), links_per_task
    )
    assert collect_sorted(components_df) == [*expected, (401, 400), (402, 400)]


def test_union_find_root_is_smallest_member():
    union_find = UnionFind()
    for node in range(9, 0, -1):
        union_find.join(node, node + 1)
    assert [union_find.find(node) for node in (10, 5, 1, 11)] == [1, 1, 1, 11]


def test_posterior_matches_beta_distribution_tail():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 25, 30, 40):
        density = similarity**matches * (1 - similarity) ** (40 - matches)
        assert MinHashConfig().posterior(40)[matches] == pytest.approx(
            density[75_000:].sum() / density.sum(), rel=1e-4
        )


@pytest.mark.parametrize(("shared", "survive"), [(300, 500), (160, 0)])
def test_minhash_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(shared, survive):
    minhash = MinHashConfig()
    n_unique = (400 - shared) // 2
    unions = np.random.default_rng(0).integers(2**64, size=(500, 400), dtype=np.uint64)
    signatures = minhash.stack(
        [
            minhash.signature(shingles)
            for union in unions
            for shingles in (union[n_unique:], union[:-n_unique])
        ]
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = shared / 400
    assert agreement.mean() == pytest.approx(similarity, abs=0.005)
    assert agreement.var() == pytest.approx(
        similarity * (1 - similarity) / minhash.hashes, rel=0.2
    )
    assert (
        len(
            minhash.survivors(signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2))[
                0
            ]
        )
        == survive
    )
