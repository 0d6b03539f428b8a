"""Classify corpus URLs with allow/block rules, falling back to naive Bayes over their words when no rule matches.

Host names such as ``bestcasinobonus`` are first segmented into their most probable words. The dictionary stays in a
DataFrame, so it can be any size: each host's substrings are joined against it, and the Viterbi search for a host
receives only the words that occur in that host.

The classifier trains on labelled URLs if provided. Otherwise it uses weak supervision on the input URLs: a host is
labelled as blocked if a host-level rule blocks it or it contains a blocklisted word. The model then learns the words
that co-occur with the blocklisted ones. Path-level rules do not describe the whole host, so they provide no labels.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.errors import SettingsError
from spend_outlook.llm.common import explode_salts, compute_salt, collect_salts
from spend_outlook.storage import scratch_folder, temporary_folder

# Blocklist of words that indicate advertising, gambling, adult, pharmacy and link spam hosts.
UNWANTED_WORDS = tuple(
    "ads adult bets betting casino escort jackpot pills poker porn spam viagra".split()
)

# Pseudocount added to each blocklisted word in the dictionary, so that it is recognized even if no text uses it.
_UNWANTED_COUNT = 100

# Maximum length of a DNS label. Capping word length keeps segmentation linear in the length of the input.
_MAX_WORD_LENGTH = 63

# Matches the last label of a multi-label host, before any port. It is kept as one word and never segmented.
_TOP_LEVEL_DOMAIN = r"\.(\p{L}++)\.?(?::\d*+)?\z"

# Tokens are hashed to this many features, which fixes the size of the model at 8 MB.
_NUM_FEATURES = 2**20


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise SettingsError(f"A rule must allow or block, not {self.verdict!r}")


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = RULES,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, segmenting hosts with a dictionary built from the pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(pages, count_words(pages, "html"), rules, examples)


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Count the standalone words in a text or HTML column, returning word (lowercased) and count.

    Markup and URL components are excluded, so host names quoted in pages do not become dictionary words.
    """
    words = F.regexp_extract_all(
        text_col, F.lit(r"(?<![^\s>])(\p{L}++)[.,;:!?]?(?![^\s<])")
    )
    return (
        df.select(F.explode(words).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict (allow or block), host_words and block_probability for each row.

    ``word_counts`` is the host segmentation dictionary, as produced by ``count_words``. Duplicate words are summed and
    rows with nulls are ignored. The longest matching rule applies, with ties broken by longer host and then by block
    over allow. If no rule matches, rule is null and the URL is blocked if its probability exceeds ``threshold``.

    The classifier trains on ``examples`` (url, blocked) if provided, ignoring unlabelled rows. Each host counts as one
    example per label, with the distinct words of all its paths, so that no single site dominates training.

    The host follows the first ``://`` and has A-Z lowercased. A null URL, or one without ``://``, has an empty host and
    path and is scored by the class prior alone. URLs are never truncated. Every row is classified, including duplicates
    and rows with a null ID. Other columns are ignored, and empty input returns no rows.
    """
    spark = pages.sparkSession
    output_path = scratch_folder(pages.sparkSession, "urls")
    blocklist = F.lit(list(unwanted_words)).cast("array<string>")
    raw_urls = pages.select(
        "page_id", "url", F.lit(None).cast("boolean").alias("blocked")
    )
    if examples is not None:
        labelled = examples.select("url", F.col("blocked").cast("boolean")).dropna(
            subset="blocked"
        )
        raw_urls = raw_urls.unionByName(labelled, allowMissingColumns=True)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = raw_urls.withColumns({"host": host, "path": path}).drop("url")
    parsed = parsed.withColumn("salt", compute_salt("page_id", "path"))

    # Segment each distinct host once, then join its words back to all its URLs.
    with temporary_folder(spark, "hosts") as tmp_dir:
        (
            word_counts.select("word", "count")
            .union(spark.range(1).select(F.explode(blocklist), F.lit(_UNWANTED_COUNT)))
            .filter(F.col("word").isNotNull() & (F.col("count") > 0))
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .write.parquet(f"{tmp_dir}/dictionary")
        )
        parsed.groupBy("host").agg(collect_salts()).write.parquet(f"{tmp_dir}/hosts")
        segmented = _segment_hosts(
            spark.read.parquet(f"{tmp_dir}/hosts"),
            spark.read.parquet(f"{tmp_dir}/dictionary"),
        )
        parsed.join(
            segmented.select("host", "host_words", explode_salts()), ["host", "salt"]
        ).write.parquet(output_path)

    # Namespace the hashes so that a word is a different feature in the host than in the path.
    def hash_features(words: Column, namespace: str) -> Column:
        return F.transform(
            words,
            lambda word: F.pmod(
                F.xxhash64(F.lit(namespace), word), F.lit(_NUM_FEATURES)
            ),
        )

    path_words = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+"), 0)
    features = F.array_union(
        hash_features(F.col("host_words"), "host"), hash_features(path_words, "path")
    )
    urls = spark.read.parquet(output_path).withColumn("features", features)

    if examples is None:
        # Blocklisted words override host-level allow rules here, so the model does not learn that they are harmless.
        host_verdict = _match_longest_rule(
            [rule for rule in rules if rule.path in ("", "/")]
        )["verdict"]
        train_df = urls.withColumn(
            "blocked",
            host_verdict.eqNullSafe("block")
            | F.arrays_overlap("host_words", blocklist),
        )
    else:
        train_df = urls.dropna(subset="blocked")
    scored = urls.filter(F.col("blocked").isNull()).withColumns(
        {
            "fitting": _match_longest_rule(rules),
            "block_probability": _fit_naive_bayes(train_df),
        }
    )
    prediction = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fitting.verdict", prediction).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict,
        "host_words",
        "block_probability",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a (rule, verdict) struct for the longest rule matching a URL, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule:string,verdict:string>")
    )


def _segment_hosts(hosts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``host_words`` of each distinct host. Digits and punctuation are treated as delimiters."""
    log_total = math.log(dictionary.agg(F.sum("count")).first()[0] or 1)
    host_without_tld = F.regexp_replace("host", _TOP_LEVEL_DOMAIN, "")
    letter_runs = F.regexp_extract_all(host_without_tld, F.lit(r"\p{L}+"), 0)
    keyed_hosts = hosts.withColumns({"owner": F.xxhash64("host"), "names": letter_runs})
    # Extract the longest candidate word starting at each letter.
    longest_candidates = F.regexp_extract_all(
        host_without_tld, F.lit(rf"(?=(\p{{L}}{{1,{_MAX_WORD_LENGTH}}}))")
    )
    substrings = (
        keyed_hosts.select(
            "owner", F.explode(F.array_distinct(longest_candidates)).alias("letters")
        )
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("letters"))))
        .select("owner", F.left("letters", "length").alias("word"))
        .withColumn("salt", compute_salt("owner"))
    )
    known_words = (
        substrings.groupBy("word")
        .agg(collect_salts())
        .join(dictionary, "word")
        .select("word", (log_total - F.log("count")).alias("cost"), explode_salts())
    )
    costs_by_host = (
        substrings.join(known_words, ["word", "salt"])
        .groupBy("owner")
        .agg(F.collect_set(F.struct("word", "cost")).alias("costs"))
    )

    @F.arrow_udf("array<string>")
    def segment(batch_names: pa.Array, batch_costs: pa.Array) -> pa.Array:
        segmented = []
        for names, entries in zip(batch_names.to_pylist(), batch_costs, strict=True):
            word_costs = {
                entry["word"]: entry["cost"] for entry in entries.as_py() or ()
            }
            segmented.append(
                [
                    word
                    for name in names
                    for word in viterbi(name, word_costs, log_total + 1)
                ]
            )
        return pa.array(segmented, pa.list_(pa.string()))

    host_words = F.concat(
        segment("names", "costs"),
        F.regexp_extract_all("host", F.lit(_TOP_LEVEL_DOMAIN)),
    )
    return keyed_hosts.join(costs_by_host, "owner", "left").select(
        *hosts.columns, host_words.alias("host_words")
    )


def viterbi(text: str, word_costs: dict[str, float], unknown_cost: float) -> list[str]:
    """Return the minimum-cost segmentation of ``text``, where a word's cost is its negative log-probability.

    An out-of-vocabulary word costs ``unknown_cost`` and becomes ten times less likely with each letter. Ties go to the
    segmentation with the longer last word.
    """

    def get_cost(word: str) -> float:
        return word_costs.get(word, unknown_cost + len(word) * math.log(10))

    # For each prefix of the text: (minimum cost, start index of the last word).
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        starts = range(max(end - _MAX_WORD_LENGTH, 0), end)
        best.append(
            min((best[start][0] + get_cost(text[start:end]), start) for start in starts)
        )
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _fit_naive_bayes(examples: DataFrame) -> Column:
    """Fit multinomial naive Bayes on the hosts and return the probability of ``blocked`` given ``features``.

    Blocked hosts are the minority class, so Laplace smoothing would bias the weights of common words. Each class gets
    the same total pseudocount, but distributed by the pooled frequencies of both. Unseen words have zero weight.
    """
    hosts = examples.select("host", "blocked").distinct()
    num_allowed, num_blocked = hosts.agg(
        F.count_if(~F.col("blocked")), F.count_if("blocked")
    ).first()
    if not (num_allowed and num_blocked):
        return F.lit(float(num_blocked > 0))

    # Safe to collect: there is at most one count per class and hashed feature, regardless of the number of URLs.
    label = F.col("blocked").cast("int").alias("label")
    host_features = examples.select(
        F.xxhash64("host"), label, F.explode("features").alias("feature")
    ).distinct()
    labels, features, counts = map(
        np.asarray, host_features.groupBy("label", "feature").count().toArrow().columns
    )
    seen_features, feature_indices = np.unique(features, return_inverse=True)
    smoothed = np.zeros((2, len(seen_features)))
    smoothed[labels, feature_indices] = counts
    smoothed += len(seen_features) * smoothed.sum(axis=0) / max(counts.sum(), 1)
    log_likelihood = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    weights = np.bincount(
        seen_features, log_likelihood[1] - log_likelihood[0], _NUM_FEATURES
    )
    weights_bc = examples.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def predict_probability(tokens: pa.Array) -> pa.Array:
        row_indices = pc.list_parent_indices(tokens).to_numpy()
        token_weights = weights_bc.value[tokens.flatten().to_numpy()]
        log_odds = math.log(num_blocked / num_allowed) + np.bincount(
            row_indices, token_weights, len(tokens)
        )
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)

    return predict_probability("features")
