"""Score document quality using gradient-boosted trees over full-text statistics.

The features are language-agnostic and use no word lists. They measure a text's composition and repetitiveness.
The trees are trained with histogram-based split finding and stored as flat arrays, so inference is vectorized across
all trees and all documents in a batch.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spend_outlook.llm.common import run_starts

MIN_QUALITY = 0.3

# Byte classes whose relative frequencies are used as features. The first covers ordinary prose in any language, and
# the last covers the UTF-8 leading bytes of non-ASCII characters.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz .,\n" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each tree takes one Newton step on the logistic loss, with an L2 leaf ``penalty``.

    Each tree samples a random ``feature_share`` of the features, so the ensemble uses all informative features rather
    than just the first to separate the classes. At least two are sampled so that a tree can learn feature interactions.
    """

    trees: int = 120
    depth: int = 4
    learning_rate: float = 0.1
    feature_share: float = 0.3
    bins: int = 256
    penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite where a node doesn't split.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row. Traversal is vectorized over rows and trees, level by level."""
        tree_indices = np.arange(len(self.feature))
        n_internal = self.feature.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.feature[tree_indices, nodes], axis=1
            )
            nodes = (
                2 * nodes + 1 + (feature_values > self.threshold[tree_indices, nodes])
            )
        return _logistic(
            self.bias + self.leaf[tree_indices, nodes - n_internal].sum(axis=1)
        )


def quality_scores(
    spark: SparkSession, data_dir: str, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Return every document's quality score, holding out 20% of the documents from training for evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality_model(docs, labels.filter(~is_held_out))
    return with_quality_score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= min_quality).cast("int").alias("predicted"),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
    seed: int = 0,
) -> Forest:
    """Train a binary classifier on the texts in ``docs``, using the 0/1 targets in ``labels`` (doc_id, quality).

    The model is fitted on a seeded random sample of at most ``max_examples`` labelled documents. Only their IDs are
    broadcast, and only their features are collected to the driver.

    Labels that are null or neither 0 nor 1 are ignored, as are documents with conflicting labels. Examples are
    deduplicated by doc_id. Null text is treated as empty. With no training data, every score is 0.5.
    """
    label = F.col("quality").cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_examples)
    )

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    examples = (
        docs.select("doc_id", F.col("text").cast("binary"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    samples = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(statistics(b"")))
    )
    return fit_boosted_trees(samples, examples["label"].to_numpy(), params)


def with_quality_score(
    docs: DataFrame, model: Forest, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability that each row's ``text`` is high quality. Requires no shuffle.

    Null text is scored as empty, and texts are never truncated. Rows are scored independently, including duplicates,
    and empty input produces empty output. An existing ``output_col`` is replaced; all other columns are preserved.
    """
    return docs.withColumn(output_col, _build_score_column(model))


def drop_low_quality(
    docs: DataFrame, model: Forest, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Keep the rows that score at least ``min_quality`` (see ``with_quality_score``), preserving all columns."""
    return docs.filter(_build_score_column(model) >= min_quality)


def _build_score_column(model: Forest) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_build_feature_matrix(texts)))

    return score(F.col("text").cast("binary"))


# Feature extraction


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    rows = (statistics(text.as_py() or b"") for text in texts)
    return np.fromiter(rows, (float, len(statistics(b""))), len(texts))


def statistics(text: bytes) -> list[float]:
    """Compute the feature vector for a text. All features are 0 for empty text."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    entropy = -byte_freqs[byte_freqs > 0] @ np.log2(byte_freqs[byte_freqs > 0])

    words = text.split()
    n_words = max(len(words), 1)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = np.diff(
        np.flatnonzero(run_starts(np.sort(word_hashes))), append=len(word_hashes)
    )
    bigram_hashes = np.sort(3 * word_hashes[:-1] + word_hashes[1:])

    line_counts = Counter(line for line in map(bytes.strip, text.splitlines()) if line)
    n_lines = max(line_counts.total(), 1)
    return [
        *_BYTE_CLASS_MATRIX @ byte_freqs,
        entropy,
        len(word_hashes),
        word_lengths.sum() / n_words,
        word_lengths.max(initial=0),
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        word_counts.max(initial=0) / n_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1])
        / n_words,  # consecutive duplicate words
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1])
        / n_words,  # duplicate bigrams
        len(word_hashes) / n_lines,
        sum(len(line) * (count - 1) for line, count in line_counts.items())
        / max(len(text), 1),  # duplicate lines
        sum(count for line, count in line_counts.items() if line[-1] in b'.!?"')
        / n_lines,  # terminal punctuation
    ]


# Tree training


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit gradient-boosted trees to 0/1 labels. With no samples, the model always predicts 0.5."""
    n_internal = 2**params.depth - 1
    forest = Forest(
        bias=np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)),
        feature=np.zeros((params.trees, n_internal), np.int64),
        threshold=np.full((params.trees, n_internal), np.inf),
        leaf=np.zeros((params.trees, n_internal + 1)),
    )
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    margins = np.full(len(labels), forest.bias)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        sampled_features = rng.permutation(len(binned))[
            : max(2, round(params.feature_share * len(binned)))
        ]
        probabilities = _logistic(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            sampled_index, split_bin = _find_best_splits(
                binned[sampled_features], nodes, n_nodes, residuals, hessians, params
            )
            feature = sampled_features[sampled_index]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.feature[tree, level], forest.threshold[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
        step = np.bincount(nodes, residuals, n_internal + 1) / (
            np.bincount(nodes, hessians, n_internal + 1) + params.penalty
        )
        forest.leaf[tree] = params.learning_rate * step
        margins += forest.leaf[tree, nodes]
    return forest


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the upper edges of approximate quantile bins, each midway between two values. The last is infinite."""
    unique_values, counts = np.unique(column, return_counts=True)
    cuts = np.unique(
        np.searchsorted(counts.cumsum(), np.arange(1, n_bins) * len(column) / n_bins)
    )
    cuts = cuts[cuts < len(unique_values) - 1]
    return np.append(
        (unique_values[cuts] + unique_values[cuts + 1]) / 2,
        np.full(n_bins - len(cuts), np.inf),
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ``n_nodes`` nodes in a level, return the best split feature and the last bin that goes left."""
    n_bins, penalty = params.bins, params.penalty

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        """Build histograms indexed by node, feature and bin, cumulatively summed over bins."""
        histograms = [
            np.bincount(nodes * n_bins + bins, values, n_nodes * n_bins).reshape(
                n_nodes, n_bins
            )
            for bins in binned
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_residual = build_cumulative_histograms(residuals)
    left_hessian = build_cumulative_histograms(hessians)
    split_score = left_residual**2 / (left_hessian + penalty)
    split_score += (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + penalty
    )
    gain = (split_score - split_score[..., -1:]).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, n_bins - 1)
