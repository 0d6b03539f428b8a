"""Tests for URL classification. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spend_outlook.llm.urls import (
    UNWANTED_WORDS,
    Rule,
    classify_urls,
    url_verdicts,
    viterbi,
    count_words,
)
from tests.llm.corpus import (
    write_input_tables,
    collect_sorted,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_pages_df(spark, urls):
    return table(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)], PAGES_SCHEMA
    )


def dictionary(spark, words=""):
    return table(
        spark, [(word, 100) for word in words.split()], "word STRING, count BIGINT"
    )


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "ftp://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts_df = url_verdicts(
        spark, write_input_tables(tmp_path, pages=make_pages_df(spark, cases))
    )
    results = collect_sorted(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    for (_, *actual), expected in zip(results, cases.values(), strict=True):
        assert tuple(actual[: len(expected)]) == expected
        assert actual[-1] in ("allow", "block")


def test_words_cooccurring_with_blocklisted_words_block_other_hosts(spark):
    spam_urls = [
        f"http://{a}{b}bonus.test/win/now"
        for a, b in product(("free", "best", "big"), ("casino", "poker"))
    ] * 5
    benign_urls = [
        f"http://{a}{b}.test/news/{a}"
        for a, b in product(("city", "best", "river"), ("library", "garden"))
    ] * 9
    urls = [
        "http://freebigbonus.test/win",
        "http://freecitygarden.test/news",
        *spam_urls,
        *benign_urls,
    ]
    vocabulary_df = dictionary(
        spark, "free best big bonus city river library garden test"
    )
    results = sorted(classify_urls(make_pages_df(spark, urls), vocabulary_df).collect())
    assert [(row.host_words, row.verdict) for row in results[:2]] == [
        (["free", "big", "bonus", "test"], "block"),
        (["free", "city", "garden", "test"], "allow"),
    ]

    tokens = {
        row.host: [*row.host_words, *re.findall("/[a-z]+", row.path)] for row in results
    }
    labels = {
        row.host: url in spam_urls for row, url in zip(results, urls, strict=True)
    }
    counts_by_label = [
        Counter(t for host in tokens if labels[host] == label for t in tokens[host])
        for label in (False, True)
    ]
    totals = counts_by_label[0] + counts_by_label[1]
    for row in results:
        url_tokens = tokens[row.host]
        allow_score, block_score = (
            list(labels.values()).count(label)
            * math.prod(
                (counts[t] + len(totals) * totals[t] / totals.total())
                / (counts.total() + len(totals))
                for t in url_tokens
            )
            for label, counts in enumerate(counts_by_label)
        )
        assert row.block_probability == pytest.approx(
            block_score / (allow_score + block_score)
        )


def test_training_on_labelled_examples_detects_spam_hosts_without_blocklisted_words(
    spark, record_property
):
    spam_words = (
        "lucky spin slots loan quick crypto hot dating cheap meds prize winner".split()
    )
    benign_words = "library garden river museum school recipe science travel clinic theatre bakery archive".split()
    neutral_words = "best online daily city world club top net".split()
    rng = random.Random(0)
    labels = {}
    while len(labels) < 1500:
        blocked = rng.random() < 0.2
        class_words, noise_words = (
            ([*spam_words, "casino", "pills"], benign_words)
            if blocked
            else (benign_words, spam_words)
        )
        words = [
            rng.choice(pool)
            for pool in rng.choices(
                [class_words, neutral_words, noise_words], [12, 7, 1], k=3
            )
        ]
        labels.setdefault(
            f"http://{''.join(words)}.test/{rng.choice(neutral_words)}", blocked
        )
    examples = list(labels.items())[:1000]
    held_out = list(labels)[1000:]
    examples = table(
        spark,
        [*examples, (None, None), (held_out[0], None)],
        "url STRING, blocked BOOLEAN",
    )
    words = dictionary(spark, " ".join(spam_words + benign_words + neutral_words))
    results = sorted(
        classify_urls(
            make_pages_df(spark, held_out), words, examples=examples
        ).collect()
    )

    def record_precision_and_recall(name, is_blocked):
        blocked_labels = [
            labels[url]
            for url, row in zip(held_out, results, strict=True)
            if is_blocked(row)
        ]
        metrics = sum(blocked_labels) / len(blocked_labels), sum(blocked_labels) / sum(
            labels[url] for url in held_out
        )
        record_property(name, metrics)
        return metrics

    _, blocklist_recall = record_precision_and_recall(
        "list", lambda row: set(row.host_words) & set(UNWANTED_WORDS)
    )
    precision, recall = record_precision_and_recall(
        "classifier", lambda row: row.verdict == "block"
    )
    assert precision > 0.85 and recall > 0.8 and blocklist_recall < 0.35


def test_classifier_trains_on_host_rules_but_not_path_rules(spark):
    urls = [
        f"http://{name}{n}.test/de/"
        for name in ("garden", "river", "city")
        for n in range(20)
    ]
    urls += [f"http://prize{n}.bad/" for n in range(10)] + [
        "http://garden.org/de/",
        "http://prize.org/",
    ]
    rules = [Rule("block", "test", "/de/"), Rule("block", "bad")]
    verdicts = dict(
        collect_sorted(
            classify_urls(make_pages_df(spark, urls), dictionary(spark), rules),
            "host",
            "verdict",
        )
    )
    assert (verdicts["garden.org"], verdicts["prize.org"]) == ("allow", "block")


def test_long_hostname_is_fully_segmented(spark):
    words = ["garden"] * 10 + ["casino"] + ["river"] * 400
    verdicts_df = classify_urls(
        make_pages_df(spark, [f"http://{''.join(words)}.test/"]),
        dictionary(spark, "garden river"),
    )
    assert verdicts_df.first().host_words == [*words, "test"]


def test_top_level_domain_is_not_segmented(spark):
    cases = {
        "http://comet.com/": ["co", "m", "et", "com"],
        "http://net.net.:8080/": ["n", "et", "net"],
        "http://net/": ["n", "et"],
        "http://10.0.0.1/": [],
    }
    verdicts_df = classify_urls(
        make_pages_df(spark, cases), dictionary(spark, "co m n et")
    )
    assert [row.host_words for row in sorted(verdicts_df.collect())] == list(
        cases.values()
    )


def test_broad_allow_rule_does_not_label_blocklisted_words_as_benign(spark):
    urls = [
        "http://casino.test/",
        *["http://casino.org/"] * 20,
        *["http://garden.org/", "http://garden.test/"] * 10,
    ]
    verdicts_df = classify_urls(
        make_pages_df(spark, urls), dictionary(spark, "garden"), [Rule("allow", "org")]
    )
    assert dict(collect_sorted(verdicts_df, "host", "verdict")) == {
        "casino.org": "allow",
        "casino.test": "block",
        "garden.org": "allow",
        "garden.test": "allow",
    }


@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc", min_size=1, max_size=3), st.floats(1, 9)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, costs):
    def compute_cost(words):
        return sum(costs.get(word, 10 + len(word) * math.log(10)) for word in words)

    def segment(cuts):
        boundaries = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(name)]
        return [name[start:end] for start, end in pairwise(boundaries)]

    words = viterbi(name, costs, 10)
    assert "".join(words) == name
    assert compute_cost(words) == pytest.approx(
        min(
            compute_cost(segment(cuts))
            for cuts in product((0, 1), repeat=len(name) - 1)
        )
    )


def test_count_words_ignores_markup_and_urls(spark):
    html_df = table(
        spark, [(1, '<p class="x">Café, café and</p> see freebets.test'), (2, None)]
    )
    assert collect_sorted(count_words(html_df, "text")) == [
        ("and", 1),
        ("café", 2),
        ("see", 1),
    ]


def test_handles_edge_case_rows_and_conflicting_rules(spark):
    host, path = "x" * 2000, "/y" * 100_000
    rows = [
        (1, "http://a.test/", ""),
        (1, "http://a.test/", ""),
        (2, f"http://{host}{path}", ""),
        (None, "://1.2", ""),
    ]
    rules = [Rule("allow", "a.test"), Rule("block", "a.test"), Rule("allow", "test")]
    verdicts_df = classify_urls(
        with_clashing_columns(table(spark, rows, PAGES_SCHEMA)),
        dictionary(spark),
        rules,
    )
    assert collect_sorted(verdicts_df, "page_id", "host", "path", "verdict") == [
        (1, "a.test", "/", "block"),
        (1, "a.test", "/", "block"),
        (2, host, path, "allow"),
        (None, "1.2", "", "allow"),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        url_verdicts(
            spark, write_input_tables(tmp_path, pages=make_pages_df(spark, []))
        ).collect()
        == []
    )
