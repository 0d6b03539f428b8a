import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spend_outlook.llm.quality import (
    BoostingParams,
    drop_low_quality,
    fit_boosted_trees,
    quality_scores,
    statistics,
    train_quality_model,
    with_quality_score,
)
from tests.llm.corpus import (
    write_input_tables,
    generate_prose,
    collect_sorted,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def ring():
    samples = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (np.hypot(samples[:, 0], samples[:, 1]) < 1).astype(float)
    return (
        fit_boosted_trees(samples[:3000], labels[:3000]),
        samples[3000:],
        labels[3000:],
    )


def test_boosted_trees_learn_nonlinear_decision_boundary(ring):
    model, samples, labels = ring
    assert np.mean((model.probability(samples) > 0.5) == labels) > 0.97


def test_vectorized_prediction_matches_per_tree_traversal(ring):
    model, samples, _ = ring
    for sample, probability in zip(
        samples[:20], model.probability(samples[:20]), strict=True
    ):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.feature, model.threshold, model.leaf, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_splits_and_leaves_match_exhaustive_threshold_search():
    rng = np.random.default_rng(1)
    samples = rng.integers(0, 9, (400, 3)).astype(float)
    labels = (samples[:, 0] * samples[:, 1] + rng.normal(0, 9, 400) > 15).astype(float)
    model = fit_boosted_trees(
        samples, labels, BoostingParams(trees=3, depth=2, feature_share=1)
    )
    margins = np.full(400, model.bias)

    def score_node(mask):
        return residuals[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    for features, thresholds, leaves in zip(
        model.feature, model.threshold, model.leaf, strict=True
    ):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians, node_masks = (
            labels - probabilities,
            probabilities * (1 - probabilities),
            [np.full(400, True)],
        )
        for mask, feature, threshold in zip(
            node_masks, features, thresholds, strict=False
        ):
            best_score = max(
                score_node(mask & (values <= split))
                + score_node(mask & (values > split))
                for values in samples.T
                for split in range(9)
            )
            node_masks += [
                mask & (samples[:, feature] <= threshold),
                mask & (samples[:, feature] > threshold),
            ]
            assert score_node(node_masks[-2]) + score_node(
                node_masks[-1]
            ) == pytest.approx(best_score)
        for mask, leaf in zip(node_masks[3:], leaves, strict=True):
            assert leaf == pytest.approx(
                0.1 * residuals[mask].sum() / (hessians[mask].sum() + 1)
            )
            margins[mask] += leaf


def test_statistics_match_hand_computed_values():
    text = "Go go go, 42!\nbuy é\nbuy é\n".encode()
    byte_fractions = [count / 28 for count in (24, 1, 2, 8, 0, 1, 1, 0, 0, 2)]
    entropy = -sum(
        text.count(byte) / 28 * np.log2(text.count(byte) / 28) for byte in set(text)
    )
    word_stats = [8, 20 / 8, 3, 1, 6 / 8, 2 / 8, 0, 1 / 8]
    line_stats = [8 / 3, 6 / 28, 1 / 3]
    assert statistics(text) == pytest.approx(
        [*byte_fractions, entropy, *word_stats, *line_stats]
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_tables, tmp_path
):
    scores = collect_sorted(quality_scores(spark, medium_tables))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for i, held_out, _, predicted in scores
                    if held_out and true_labels.get(i) == label
                ]
            )
            > 0.9
        )

    docs_df, labels_df = (
        spark.read.parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = labels_df.doc_id.isin(
        [doc_id for doc_id, held_out, *_ in scores if held_out]
    )
    flipped_df = labels_df.withColumn(
        "quality",
        F.when(is_held_out, 1 - labels_df.quality).otherwise(labels_df.quality),
    )
    assert (
        collect_sorted(
            quality_scores(
                spark,
                write_input_tables(
                    tmp_path, documents=docs_df.repartition(3), labels=flipped_df
                ),
            )
        )
        == scores
    )


def test_statistics_include_end_of_long_text():
    text = generate_prose(1, 100_000)
    assert statistics(f"{text}.".encode()) != statistics(f"{text}|".encode())
    assert not any(statistics(b""))


def test_handles_edge_case_rows(spark):
    # The low-quality documents are synthetic: a single repeated word.
    labeled_rows = [
        (i, generate_prose(i, 60) if i % 2 else f"junk{i} " * 60) for i in range(60)
    ]
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, generate_prose(1, 100_000)),
        (None, "junk " * 60),
        labeled_rows[1],
        labeled_rows[1],
    ]
    docs_df = with_clashing_columns(table(spark, labeled_rows + edge_case_rows))
    labels = [
        *((i, i % 2) for i in range(60)),
        (1, 1),
        (100, None),
        (101, 7),
        (None, 1),
        (102, 0),
        (102, 1),
        (999, 0),
    ]
    model = train_quality_model(
        docs_df,
        with_clashing_columns(table(spark, labels, LABELS_SCHEMA)),
        max_examples=40,
    )
    scores = dict(
        with_quality_score(docs_df.withColumn("score", F.lit("old")), model)
        .select("doc_id", "score")
        .collect()
    )
    assert 0 < scores[100] == scores[101] < 1
    filtered_df = drop_low_quality(docs_df.filter(docs_df.text != ""), model, 0.5)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id") == [
        (i,) for i in (1, 1, *range(1, 60, 2), 102)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_scores_default_to_one_half_without_labels(spark, tmp_path, rows):
    scores_df = quality_scores(
        spark,
        write_input_tables(
            tmp_path,
            documents=table(spark, rows),
            labels=table(spark, [], LABELS_SCHEMA),
        ),
    )
    assert collect_sorted(scores_df, "score", "predicted") == [(0.5, 1)] * len(rows)
