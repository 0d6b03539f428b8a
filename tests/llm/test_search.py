import random

import pytest

from spend_outlook.crosscheck import sql_for
from spend_outlook.errors import SettingsError
from spend_outlook.llm.search import Tiling, best_matches, top_inner_products
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    write_input_tables,
    collect_sorted,
    table,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize(
    ("largest", "tiling"), [(3, Tiling(7, 40, 4)), (2**28, Tiling(bins=2**15))]
)
def test_top_inner_products_match_brute_force(spark, largest, tiling):
    rng = random.Random(0)
    # A third of the vectors are identical, and some have fewer dimensions.
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(3 + i % 2)])
        for i in range(200)
    ]
    rows += [
        *((i, [largest - 1] * 4) for i in range(200, 300)),
        (300, [0, 0]),
        (310, []),
    ]
    queries = [row for row in rows if row[0] % 10 == 0]
    result_df = top_inner_products(
        table(spark, queries, VECTORS_SCHEMA),
        table(spark, rows[::-1], VECTORS_SCHEMA),
        5,
        tiling,
    )
    assert collect_sorted(result_df) == list(brute_force(queries, rows, 5))


def test_best_matches_agrees_with_reference_sql(spark, medium_tables):
    assert_same_rows(
        best_matches(spark, medium_tables),
        run_sql(sql_for(best_matches), medium_tables),
    )


def test_handles_duplicate_ids_nulls_and_non_finite_values(spark, tmp_path):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.0]),
        (1, [0.5, 0.0]),
        (2, [-1.0, 1.0]),
        (2, [9.0, 9.0]),
    ]
    rows += [
        (None, [1.0]),
        (100, None),
        (200, [None, 1.0]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
    ]
    result_df = best_matches(
        spark,
        write_input_tables(
            tmp_path,
            embeddings=with_clashing_columns(table(spark, rows, EMBEDDINGS_SCHEMA)),
        ),
    )
    assert collect_sorted(result_df) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, -1024 * 1024 - 1024),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    assert (
        best_matches(
            spark,
            write_input_tables(
                tmp_path, embeddings=table(spark, rows, EMBEDDINGS_SCHEMA)
            ),
        ).collect()
        == []
    )


def test_rejects_vectors_whose_scores_could_overflow(spark):
    vectors_df = table(spark, [(0, [2**40]), (1, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(SettingsError, match="too long"):
        top_inner_products(vectors_df, vectors_df)
