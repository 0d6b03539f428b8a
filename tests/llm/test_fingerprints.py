import pytest
from pyspark.sql import functions as F

from spend_outlook.llm import fingerprints
from spend_outlook.llm.__main__ import main
from spend_outlook.llm.fingerprints import (
    compare_versions,
    with_difference,
    with_fingerprint,
    with_successor,
)
from tests.llm.corpus import (
    collect_sorted,
    has_python_udf,
    table,
    with_clashing_columns,
)

VERSIONS_SCHEMA = "number BIGINT, old STRING, new STRING"


def paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compared(versions_df):
    sketched_df = with_fingerprint(
        with_fingerprint(versions_df, "old", "before"), "new", "after"
    )
    return with_difference(sketched_df, "before", "after")


def test_peeling_recovers_changed_paragraphs_and_cell_count_scales_with_diff_size(
    spark,
):
    cases = [
        (3, 0, 0),
        (20_000, 2, 1),
        (0, 1, 1),
        (5, 0, 40),
        (5, 2000, 2000),
        (5, 3000, 2000),
    ]
    cases += [(10, n, n + 1) for n in range(60)]
    rows = [
        (
            case_id,
            paragraphs(range(-n_removed, n_shared)),
            paragraphs(range(n_shared + n_added)),
        )
        for case_id, (n_shared, n_removed, n_added) in enumerate(cases)
    ]
    digest = F.xxhash64(F.format_string("paragraph %d", "id"))
    digests = dict(spark.range(-3000, 20_010).select("id", digest).collect())
    differences_df = compared(
        table(spark, rows, VERSIONS_SCHEMA).repartition(4)
    ).select("number", "difference.*")
    actual = sorted(differences_df.collect())
    for (n_shared, n_removed, n_added), row in zip(cases, actual, strict=True):
        assert row.removed == sorted(digests[number] for number in range(-n_removed, 0))
        assert row.added == sorted(
            digests[number] for number in range(n_shared, n_shared + n_added)
        )
        assert row.likeness == pytest.approx(
            n_shared / (n_shared + n_removed + n_added)
        )
    # Peeling needs about five sketch cells for every four differences.
    assert [row.cells for row in actual[:6]] == [24, 24, 24, 96, 6144, 24_576]
    assert not has_python_udf(differences_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, ""),
        (2, " \n", "a"),
        (3, "a\r\n\n b\nb", "b\na"),
        (3, "a\r\n\n b\nb", "b\na"),
        (None, "a", "A"),
    ]
    versions_df = with_clashing_columns(table(spark, rows, VERSIONS_SCHEMA)).withColumn(
        "before", F.lit(0)
    )
    actual = compared(versions_df).orderBy("number").collect()
    assert [
        (row.before.fingerprint == row.after.fingerprint, row.difference.likeness)
        for row in actual
    ] == [
        (False, 0),
        (True, 1),
        (False, 0),
        (True, 1),
        (True, 1),
    ]


def test_difference_is_null_for_missing_version(spark):
    sketched_df = with_fingerprint(table(spark, [(1, "a")])).withColumn(
        "gone", F.when(F.lit(False), F.col("sketch"))
    )
    assert with_difference(sketched_df, "sketch", "gone").first().difference is None


def test_cli_writes_one_fingerprint_per_document(spark, small_tables, tmp_path):
    main(["document_fingerprints", small_tables, str(tmp_path / "out")])
    docs_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    joined_df = docs_df.join(spark.read.parquet(str(tmp_path / "out")), "doc_id")
    assert joined_df.count() == docs_df.count()
    assert (
        joined_df.select("text", "fingerprint").distinct().count()
        == docs_df.select("text").distinct().count()
    )


def test_empty_input_returns_no_rows(spark):
    assert compared(table(spark, [], VERSIONS_SCHEMA)).collect() == []


def test_every_row_has_one_successor_despite_null_or_duplicate_ids(spark):
    rows = [
        (3, "three\nshared"),
        (2, "two\nshared"),
        (2, "two\nshared"),
        (2, "two\nshared"),
        (1, None),
        (None, "none"),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    paired_df = with_successor(docs_df, F.length("text") / 3)
    result_df = compare_versions(
        paired_df.withColumn(
            "edited_text", F.concat("text", F.lit("\n"), "next_opening")
        )
    )
    assert collect_sorted(
        result_df, "doc_id", "n_chars", "near_edited", "near_next", "paragraphs_added"
    ) == [
        (1, 0, 1, 0, 0),
        (2, 10, 1, 0, 0),
        (2, 10, 1, 1, 0),
        (2, 10, 1, 1, 0),
        (3, 12, 2 / 3, 1 / 3, 1),
        (None, 4, 1 / 2, 0, 1),
    ]
    assert not has_python_udf(result_df)


def test_distinct_texts_with_same_id_each_appear_once_as_successor(spark):
    texts = ["a", "b", "c", "long " * 100_000]
    paired_rows = with_successor(
        table(spark, [(7, text) for text in texts]), F.lit(10**6)
    ).collect()
    assert (
        sorted(row.text for row in paired_rows)
        == sorted(row.next_opening for row in paired_rows)
        == texts
    )
    assert with_successor(table(spark, []), F.lit(1)).collect() == []


def test_with_successor_shuffles_texts_once(spark, small_tables, large_tables):
    paired_df = with_successor(
        spark.read.parquet(f"{small_tables}/documents.parquet"), F.lit(10)
    )
    paired_df.collect()
    plan = (
        paired_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    # One exchange each for the texts, the successor keys, and the successor payloads.
    assert plan.count("- Exchange hashpartitioning(has_id") == 3
    assert plan.count("FileScan") == 1


def test_difference_exceeding_sketch_capacity_raises_instead_of_returning_partial_result(
    spark, monkeypatch
):
    monkeypatch.setattr(fingerprints, "_WIDTHS", [8])
    with pytest.raises(Exception, match="could not be peeled"):
        compared(
            table(spark, [(1, paragraphs(range(100)), "")], VERSIONS_SCHEMA)
        ).collect()
