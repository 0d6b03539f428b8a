import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spend_outlook.errors import SettingsError
from spend_outlook.llm.mixing import MixConfig, mix_sources, plan_mix, source_mix
from tests.llm.corpus import (
    write_input_tables,
    generate_prose,
    collect_sorted,
    has_python_udf,
    table,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_weights_df(spark, *rows):
    return table(spark, list(rows), "source STRING, weight DOUBLE")


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.collect():
        groups[row.source].append(row)
    return groups


def test_excess_budget_from_capped_sources_is_redistributed(spark, tmp_path):
    # Sources B, a, é and null split 1500 words with weights 3, 1, 2 and 3. B hits its cap immediately,
    # and null hits its cap once B's excess is redistributed.
    sizes = {"a": 450, "é": 300, None: 240, "B": 10}
    docs = [
        (10 * i + j, "w " * (size // 10), name)
        for i, (name, size) in enumerate(sizes.items())
        for j in range(10)
    ]
    plan_df = source_mix(
        spark, write_input_tables(tmp_path, documents=table(spark, docs, DOCS_SCHEMA))
    )
    targets = {
        name: (rows[0].source_size, rows[0].target)
        for name, rows in group_by_source(plan_df).items()
    }
    assert targets == {
        "B": (10, 20),
        None: (240, 480),
        "é": (300, 600),
        "a": (450, pytest.approx(400)),
    }
    assert not has_python_udf(plan_df)


def test_sampled_source_sizes_are_within_one_document_of_target(spark, small_tables):
    rows_by_source = group_by_source(source_mix(spark, small_tables))
    for rows in rows_by_source.values():
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1.001
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert sum(row.size for row in rows) == rows[0].source_size
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        1.5 * sum(row.source_size for row in first_rows)
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = table(spark, [(i, "same size", "a") for i in range(400)], DOCS_SCHEMA)
    weights_df = make_weights_df(spark, ("a", 1.0))
    baseline, repartitioned, reseeded = (
        collect_sorted(
            plan_mix(df, weights_df, MixConfig(share=0.25, seed=seed)),
            "doc_id",
            "copies",
        )
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded
    assert sum(copies for _, copies in baseline) == 100


def test_mixing_edge_case_rows_preserves_all_columns(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, generate_prose(3, 100_000), "a"),
        (None, "x\ty\vz", None),
    ]
    rows += [
        *[(4, "twice", "a")] * 2,
        (5, "unweighted", "b"),
        (6, "negative", "c"),
        (7, " ", "blank"),
    ]
    docs_df = with_clashing_columns(table(spark, rows, DOCS_SCHEMA))
    weights_df = make_weights_df(
        spark,
        ("a", 1.0),
        (None, 1.0),
        ("b", None),
        ("c", -1.0),
        ("blank", 5.0),
        ("absent", 1.0),
    )
    mixed_df = mix_sources(docs_df, weights_df, MixConfig(share=5))
    assert mixed_df.schema.simpleString() == docs_df.schema.simpleString()
    assert Counter(mixed_df.collect()) == Counter(
        2 * [row for row in docs_df.collect() if row.source in ("a", None)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        source_mix(
            spark, write_input_tables(tmp_path, documents=table(spark, [], DOCS_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_negative_share():
    with pytest.raises(SettingsError):
        MixConfig(share=-1)


def test_copies_match_reference_systematic_sampling_per_source(spark):
    rows = [(i, "w " * (i * i % 23), "abc"[i % 7 % 3]) for i in range(900)]
    weights_df = make_weights_df(spark, ("a", 1.0), ("b", 2.0), ("c", 9.0))
    plan_df = plan_mix(
        table(spark, rows, DOCS_SCHEMA),
        weights_df,
        MixConfig(share=1.2, max_repeats=2, seed=5),
    )
    hash_columns = {
        "draw": F.xxhash64("doc_id", F.lit(5)),
        "offset": F.xxhash64(F.struct("source"), F.lit(5)),
    }
    rows_by_source = group_by_source(plan_df.withColumns(hash_columns))

    sizes = {
        name: sum(len(text.split()) for _, text, source in rows if source == name)
        for name in "abc"
    }
    remaining_budget = 1.2 * sum(sizes.values()) - 2 * sizes["c"]
    for name, target in {
        "a": remaining_budget / 3,
        "b": 2 * remaining_budget / 3,
        "c": 2 * sizes["c"],
    }.items():
        sorted_rows = sorted(
            rows_by_source[name], key=lambda row: (row.size, row.draw % 256, row.draw)
        )
        running_sum = sorted_rows[0].offset % 2**24 / 2**24
        for row in sorted_rows:
            previous_sum = running_sum
            running_sum = running_sum + target / sizes[name]
            assert (row.target, row.copies) == (
                pytest.approx(target),
                math.floor(running_sum) - math.floor(previous_sum),
            )
