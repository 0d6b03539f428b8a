import math
import pickle
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from spend_outlook.errors import SettingsError
from spend_outlook.llm import suffix_tree
from spend_outlook.llm.suffix_tree import (
    TreeSettings,
    language_model_scores,
    score_texts,
    train_suffix_tree,
)
from tests.llm.corpus import (
    generate_prose,
    collect_sorted,
    table,
    with_clashing_columns,
)

END_TOKEN = b""


class ReferenceTree:
    """Reference implementation of the suffix tree model that stores every context in a dictionary."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.counts.items()}
        )
        min_support = max(settings.min_count, settings.min_share * self.totals[()])
        candidates = [
            context
            for context, total in self.totals.items()
            if context and total >= min_support
        ]
        diverging = [
            context
            for context in candidates
            if self.divergence(context) >= settings.min_divergence
        ]
        self.retained = {
            context[start:] for context in diverging for start in range(len(context))
        }
        self.pruned = set(candidates) - self.retained

    def steps(self, text):
        tokens = [
            END_TOKEN,
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            END_TOKEN,
        ]
        return [
            (tuple(tokens[max(i - self.settings.max_depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token, held_out_count=0):
        counts = self.counts[context]
        discount = self.settings.discount
        count = counts[token] - held_out_count
        total = self.totals[context] - held_out_count
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        num_distinct = len(counts) - (held_out_count and not count)
        return (
            max(count - discount, 0)
            + discount
            * num_distinct
            * self.probability(context[1:], token, held_out_count)
        ) / total

    def divergence(self, context):
        gains = (
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )
        return sum(gains) / self.totals[context]

    def state(self, context):
        return (
            context
            if not context or context in self.retained
            else self.state(context[1:])
        )

    def scores(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(token in self.counts[()] for _, token in ngrams),
            pytest.approx(
                sum(math.log10(self.probability((), token)) for _, token in ngrams),
                rel=1e-11,
            ),
            pytest.approx(
                sum(
                    math.log10(self.probability(self.state(context), token))
                    for context, token in ngrams
                )
            ),
        )


def generate_patterned_text(seed, num_tokens):
    """Generate random letters and rare tokens, where "c" always follows "a b" and "f" always follows "d * * e"."""
    rng, tokens = random.Random(seed), ["Start"]
    while len(tokens) < num_tokens:
        if tokens[-2:] == ["a", "b"]:
            tokens.append("c")
        elif tokens[-4::3] == ["d", "e"]:
            tokens.append("f")
        else:
            tokens.append(rng.choice([*"aabbdeG", f"rare{rng.randrange(3000)}"]))
    return rng.choice([" ", "\t", " \r\n\v\f"]).join(tokens)


def test_scores_match_reference_tree_across_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_BLOCK_BYTES", 5000)
    edge_cases = [
        None,
        "",
        " \n",
        *[" É é A a\x1c\0 "] * 7,
        "z " * 20_000,
        "z" * 100_000,
    ]
    train_texts = [
        *(generate_patterned_text(seed, 5 * seed) for seed in range(80)),
        *edge_cases,
    ]
    texts = [
        *train_texts[::9],
        *(generate_patterned_text(-seed - 100, 200) for seed in range(5)),
        generate_prose(1, 30),
        *edge_cases,
    ]
    settings = TreeSettings(min_share=1e-4, shard_tokens=3000)
    reference = ReferenceTree(train_texts, settings)
    assert (
        ((b"a", b"b") in reference.retained)
        and ((b"d", b"a", b"a", b"e") in reference.retained)
        and len(reference.pruned) > 100
    )

    model = train_suffix_tree(
        table(spark, [(None, text) for text in train_texts]).repartition(3), settings
    )
    assert len(set(model.tree.states)) - 1 == len(reference.retained)
    docs_df = with_clashing_columns(table(spark, list(enumerate(texts))))
    scored_df = score_texts(
        docs_df.withColumns(
            {"score": docs_df.doc_id, "n_tokens": docs_df.text, "block": docs_df.doc_id}
        ),
        model,
    )
    assert scored_df.columns == [
        *docs_df.drop("text").columns,
        "block",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    actual = collect_sorted(
        scored_df, "block", "row", "n_tokens", "n_known", "base_score", "score"
    )
    assert actual == [
        (doc_id, "extra", *reference.scores(text)) for doc_id, text in enumerate(texts)
    ]


def test_probabilities_sum_to_one_for_each_state():
    reference = ReferenceTree(
        [generate_patterned_text(seed, 100) for seed in range(20)], TreeSettings()
    )
    for context in reference.retained:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.counts[()], b"unknown"]
        ) == pytest.approx(1)


def test_sample_scores_match_reference_tree_and_beat_baseline_on_held_out_documents(
    spark, small_tables
):
    docs = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
    }
    reference = ReferenceTree(
        [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids],
        TreeSettings(),
    )
    actual = sorted(language_model_scores(spark, small_tables).collect())
    for row, doc in zip(actual, docs, strict=True):
        assert (row.doc_id, row.held_out, row.train_tokens) == (
            doc["doc_id"],
            row.doc_id in held_out_ids,
            reference.totals[()],
        )
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        ) == reference.scores(doc["text"])
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_handles_empty_training_and_scoring_input(spark):
    model = train_suffix_tree(table(spark, []))
    assert (
        collect_sorted(
            score_texts(table(spark, [("new words",)] * 2, "text STRING"), model)
        )
        == [(3, 0, 0, 0)] * 2
    )
    assert score_texts(table(spark, []), model).collect() == []


def test_broadcast_tree_does_not_require_package_on_executors(spark, monkeypatch):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    train_suffix_tree(table(spark, [(1, "a b " * 9)]), TreeSettings(max_depth=1))
    assert broadcast_values and suffix_tree.__name__.encode() not in pickle.dumps(
        broadcast_values
    )


def test_rejects_min_count_below_two():
    with pytest.raises(SettingsError):
        TreeSettings(min_count=1)
