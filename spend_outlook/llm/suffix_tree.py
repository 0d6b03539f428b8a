"""Score texts with a variable-order language model: a probabilistic suffix tree.

A *node* is a context of one or more words, and its parent is the same context without the first word. Contexts that
meet a minimum support are candidates. A candidate is retained if its next-word distribution diverges from its parent's,
or if any of its descendants is retained. Each token is then predicted from its *state*, the longest retained suffix of
the preceding tokens (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

Minimum support is a fraction of the corpus, which bounds the number of candidates at any scale, so the tree can be
broadcast. The vocabulary and the next-word counts are unbounded, so they stay in a DataFrame, sharded by word.

Texts are processed in blocks of a few megabytes, which are pre-aggregated with NumPy before any shuffle. A block's data
for one shard is shuffled as a single row, a *packet*, whose arrays are opaque bytes to the JVM. Words are identified by
64-bit hashes.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass, field, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh3_64_intdigest

from spend_outlook.errors import SettingsError
from spend_outlook.llm.common import run_starts, slice_by_weight
from spend_outlook.storage import scratch_folder, temporary_folder

# Maximum block size, unless a single text exceeds it. Even empty texts have a minimum weight, which caps the row count.
_BLOCK_BYTES, _BLOCK_ROWS = 8 * 2**20, 2**15

# Shards are hash-partitioned, so each task needs several to avoid skew, though not at the cost of tiny shards.
_SHARDS_PER_TASK, _LEAST_SHARD_TOKENS = 4, 10_000

_ROOT = 0

# Element dtype of each array that is serialized to bytes.
_ARRAY_DTYPES = {
    **dict.fromkeys(["words", "keys", "counts"], np.dtype("<i8")),
    **dict.fromkeys(["codes", "lengths", "nodes", "tokens"], np.dtype("<i4")),
    "owners": np.dtype("<i2"),
    "scores": np.dtype("<f4"),
}

_SCORE_SCHEMA = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing settings for a suffix tree.

    Attributes:
        max_depth: maximum context length, in words.
        min_share: minimum fraction of all tokens a candidate must precede. Caps each depth at ``1 / min_share`` nodes.
        min_count: minimum number of tokens a candidate must precede.
        min_divergence: minimum gain of a context over its parent, in nats per token.
        discount: amount moved from each count to the parent's distribution (absolute discounting).
        shard_tokens: training tokens per shard of the counts. Bounds task memory and does not affect scores.
    """

    max_depth: int = 4
    min_share: float = 1e-5
    min_count: int = 5
    min_divergence: float = 0.01
    discount: float = 0.85
    shard_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            self.max_depth < 1
            or self.min_count < 2
            or self.min_share <= 0
            or not 0 < self.discount <= 1
        ):
            raise SettingsError(f"No suffix tree can be grown with {self}")


@dataclass(frozen=True)
class Tree:
    """Candidate contexts as flat arrays in node order, parents first. Node 0 is the empty context.

    Attributes:
        shards: number of shards the counts are partitioned into.
        words: word hashes of nodes 1, 2, ..., the single-word contexts.
        edges: for each longer context, its parent in the high 32 bits and the node of its first word in the low 32.
        totals: number of training tokens that follow each context.
        followers: number of distinct words that follow each context.
        states: longest retained suffix of each context.
    """

    shards: int
    words: np.ndarray
    edges: np.ndarray
    totals: np.ndarray
    followers: np.ndarray | None = None
    states: np.ndarray | None = None

    @cached_property
    def parents(self) -> np.ndarray:
        return np.append(np.full(1 + len(self.words), _ROOT), self.edges >> 32)

    @cached_property
    def _indexes(self) -> tuple[pd.Index, pd.Index]:
        return pd.Index(self.words), pd.Index(self.edges)

    def word_nodes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's single-word context node, or the root if the word is too rare to have one."""
        return self._indexes[0].get_indexer(words) + 1

    def edge_nodes(self, edges: np.ndarray) -> np.ndarray:
        """Return the target node of each edge, or the root if the edge is not in the tree."""
        indices = self._indexes[1].get_indexer(edges)
        return np.where(indices < 0, _ROOT, indices + 1 + len(self.words))

    def lineages(self, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Walk up from ``nodes``, yielding the input indices and current nodes of those not yet at the root."""
        indices = np.arange(len(nodes))
        while (is_active := nodes != _ROOT).any():
            indices = indices[is_active]
            nodes = nodes[is_active]
            yield indices, nodes
            nodes = self.parents[nodes]


class _BroadcastTree:
    """A tree broadcast as plain fields, since unpickling the class would require importing this package."""

    def __init__(self, spark: SparkSession, tree: Tree) -> None:
        self._fields = spark.sparkContext.broadcast(astuple(tree))

    @cached_property
    def value(self) -> Tree:
        return Tree(*self._fields.value)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model. ``counts`` holds the next-word counts by node, as one packet per shard."""

    settings: TreeSettings
    tree: Tree = field(repr=False)
    counts: DataFrame = field(repr=False)

    @property
    def train_tokens(self) -> int:
        return int(self.tree.totals[_ROOT])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a suffix tree trained on the corpus, with one seventh held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    model, scored = train_and_score(
        docs.where(~F.col("held_out")), docs.where(F.col("held_out"))
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTreeModel:
    """Train a model on the full ``text`` of every row. Counts are exact, and rare words are never dropped.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended, so a null or empty text has only
    the end token. Duplicate rows are each counted, and other columns are ignored. There is no tie-breaking: contexts
    with equal counts are treated the same. Empty input produces a model with an empty vocabulary.
    """
    with temporary_folder(docs.sparkSession, "tokens") as tmp_dir:
        return _tokenize_and_train(docs.select("text"), settings, f"{tmp_dir}/blocks")[
            0
        ]


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Score each row, replacing ``text`` with n_tokens, n_known, base_score and score and keeping other columns.

    ``score`` is the text's log10 probability under the tree. ``base_score`` uses only the root (a unigram model), where
    a word seen c times in N tokens with vocabulary size V has probability (c + 1) / (N + V + 1). It is known if c > 0.

    A null or empty text has only the end token. Texts are never truncated. Rows are scored independently, including
    duplicates, and empty input returns no rows. Input columns named like an output column are overwritten.
    """
    with temporary_folder(docs.sparkSession, "scoring") as scoring_dir:
        with temporary_folder(docs.sparkSession, "tokens") as tokens_dir:
            requests = _build_lookup_requests(
                _stored(_tokenize_docs(docs), f"{tokens_dir}/blocks"),
                model,
                f"{scoring_dir}/questions",
            )
        return _lookup_and_score(requests, model, f"{scoring_dir}/answers")


def train_and_score(
    train_docs: DataFrame,
    held_out_docs: DataFrame,
    settings: TreeSettings = TreeSettings(),
) -> tuple[SuffixTreeModel, DataFrame]:
    """Train on ``train_docs`` and score both inputs, tokenizing each text once. Both must have the same columns."""
    with temporary_folder(train_docs.sparkSession, "scoring") as scoring_dir:
        with temporary_folder(train_docs.sparkSession, "tokens") as tokens_dir:
            model, blocks = _tokenize_and_train(
                train_docs, settings, f"{tokens_dir}/blocks"
            )
            all_blocks = blocks.unionByName(
                _stored(_tokenize_docs(held_out_docs), f"{tokens_dir}/held-out")
            )
            requests = _build_lookup_requests(
                all_blocks, model, f"{scoring_dir}/questions"
            )
        return model, _lookup_and_score(requests, model, f"{scoring_dir}/answers")


# Tokenization


@dataclass(frozen=True)
class _Block:
    """Dictionary-encoded texts: the distinct ``words``, each token's index into them, and each text's token count."""

    words: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Block":
        # The end token is the empty string, which the split produces after a trailing space.
        trimmed = pc.ascii_trim_whitespace(
            pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        )
        terminated = pc.if_else(
            pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
        )
        tokens = pc.ascii_split_whitespace(terminated)
        encoded = tokens.flatten().dictionary_encode()
        hashes = map(
            xxh3_64_intdigest,
            encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        words = np.fromiter(hashes, np.uint64).view(np.int64)
        return cls(words, encoded.indices.to_numpy(), tokens.value_lengths().to_numpy())

    def contexts(
        self, tree: Tree
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For depth 1, 2, ..., yield the positions whose context is in the tree, their nodes, and candidate edges.

        The edges lead to longer contexts that may be frequent because both their suffix and their prefix are. The
        previous text's end token doubles as the start token, and no context extends past it.
        """
        prev_word_nodes = np.roll(tree.word_nodes(self.words)[self.codes], 1)
        is_continuation = np.full(len(self.codes), True)
        is_continuation[np.cumsum(self.lengths) - self.lengths] = False
        positions = np.flatnonzero(prev_word_nodes != _ROOT)
        nodes, depth = prev_word_nodes[positions], 1
        while len(positions):
            extendable = (
                np.flatnonzero(
                    (np.diff(positions) == 1) & is_continuation[positions[1:]]
                )
                + 1
            )
            edges = (
                nodes[extendable] << 32 | prev_word_nodes[positions[extendable] - depth]
            )
            yield positions, nodes, edges
            nodes, depth = tree.edge_nodes(edges), depth + 1
            matched = np.flatnonzero(nodes != _ROOT)
            positions = positions[extendable[matched]]
            nodes = nodes[matched]

    def states(self, tree: Tree) -> np.ndarray:
        """Return each token's longest retained context, or its longest candidate if the tree is not yet pruned."""
        states = np.full(len(self.codes), _ROOT)
        for positions, nodes, _ in self.contexts(tree):
            states[positions] = nodes
        return states if tree.states is None else tree.states[states]


def _tokenize_docs(docs: DataFrame) -> DataFrame:
    """Tokenize into one row per block: its arrays, its ``size`` in tokens, and its input ``rows`` without the text."""
    # n_tokens is a placeholder that keeps the struct non-empty when text is the only column.
    passthrough = F.struct("*").withField("n_tokens", F.lit(0)).dropFields("text")
    input_df = docs.drop(*StructType.fromDDL(_SCORE_SCHEMA).names).select(
        "text", passthrough.alias("row")
    )
    schema = StructType.fromDDL(
        "words BINARY, codes BINARY, lengths BINARY, size BIGINT"
    )
    arrow_schema = to_arrow_schema(
        schema.add("rows", ArrayType(input_df.schema["row"].dataType.toNullable()))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in slice_by_weight(
                sizes.clip(_BLOCK_BYTES // _BLOCK_ROWS), _BLOCK_BYTES
            ):
                block = _Block.of(batch["text"][row_slice])
                arrays = {
                    name: [values.astype(_ARRAY_DTYPES[name]).tobytes()]
                    for name, values in vars(block).items()
                }
                block_rows = pa.ListArray.from_arrays(
                    [0, len(block.lengths)], batch["row"][row_slice]
                )
                yield pa.record_batch(
                    {**arrays, "size": [len(block.codes)], "rows": block_rows}
                ).cast(arrow_schema)

    return input_df.mapInArrow(tokenize, schema)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield _Block(
                *_unpack_arrays(batch.slice(row, 1), "words", "codes", "lengths")
            )


# Sharding and serialization


def _shard_count(spark: SparkSession, tokens: int, settings: TreeSettings) -> int:
    target_shards = _SHARDS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        1,
        math.ceil(tokens / settings.shard_tokens),
        min(target_shards, tokens // _LEAST_SHARD_TOKENS),
    )


def _hash_partition(keys: np.ndarray, num_shards: int) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    return (hashes % num_shards).astype(np.min_scalar_type(num_shards))


def _assign_shards(words: np.ndarray, nodes: np.ndarray, tree: Tree) -> np.ndarray:
    """Return the shard that holds each word's counts for the given node and its ancestors.

    Frequent words are salted with the last word of the context to avoid skew. No single shard then holds their unigram
    count, but it is available from the tree.
    """
    salts = np.where(tree.word_nodes(words) != _ROOT, nodes, _ROOT)
    for indices, ancestors in tree.lineages(salts.copy()):
        salts[indices] = ancestors
    return _hash_partition(words ^ salts, tree.shards)


def _pack_arrays(offsets: ArrayLike, **arrays: np.ndarray) -> dict[str, pa.Array]:
    """Serialize each array to a binary column, split into rows at ``offsets``."""

    def to_binary_column(values: np.ndarray) -> pa.Array:
        byte_offsets = np.multiply(offsets, values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (byte_offsets, values))],
        )

    return {
        name: to_binary_column(np.ascontiguousarray(values, _ARRAY_DTYPES[name]))
        for name, values in arrays.items()
    }


def _unpack_arrays(packets: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Deserialize each named binary column to one array, concatenated across rows."""
    return [
        np.frombuffer(b"".join(packets[name].to_numpy(False)), _ARRAY_DTYPES[name])
        for name in names
    ]


def _build_shard_packets(
    shard_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition equal-length arrays into one row per non-empty shard, preserving element order."""
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_starts(shard_ids[order]))
    packed = _pack_arrays(
        np.append(starts, len(order)),
        **{name: values[order] for name, values in columns.items()},
    )
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int32), **packed}
    )


def _stored(packets: DataFrame, path: str) -> DataFrame:
    """Write packets to Parquet and read them back, with writer options tuned for a few large, unique values."""
    options = {
        "parquet.enable.dictionary": False,
        "parquet.page.size.row.check.min": 1,
        "parquet.block.size": 2**24,
    }
    packets.write.options(**options).parquet(path, compression="zstd")
    return packets.sparkSession.read.schema(packets.schema).parquet(path)


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group sorted batches by shard, streaming the packets so that a whole shard is never buffered in memory."""

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = [
                *np.flatnonzero(run_starts(batch["shard"].to_numpy())),
                len(batch),
            ]
            yield from (
                batch[start:stop] for start, stop in itertools.pairwise(boundaries)
            )

    return itertools.groupby(split_by_shard(), lambda chunk: chunk["shard"][0].as_py())


def _sum_tokens_by_key(
    packets: Iterable[pa.RecordBatch], *keys: str
) -> list[np.ndarray]:
    """Group packet contents by ``keys`` and return the key arrays followed by the summed ``tokens``."""
    tables, names = [], [*keys, "tokens"]
    for chunk in packets:
        combined = pa.concat_tables(
            [*tables, pa.table(_unpack_arrays(chunk, *names), names)],
            promote_options="permissive",
        )
        sums = combined.group_by(keys, use_threads=False).aggregate([("tokens", "sum")])
        tables = [sums.select([*keys, "tokens_sum"]).rename_columns(names)]
    return [column.to_numpy() for column in tables[0].columns]


class _Shard:
    """In-memory lookup index over one shard of the stored counts."""

    def __init__(self, packet: pa.RecordBatch, tree: Tree) -> None:
        self.words, self.nodes, self.counts = _unpack_arrays(
            packet, "words", "nodes", "counts"
        )
        codes, self._vocabulary = pd.Index(self.words).factorize()
        self._tree, self._pairs = tree, pd.Index(codes << 32 | self.nodes)
        # Missing keys get index -1, which selects this trailing zero.
        self._counts = np.append(self.counts, 0)

    def after(self, nodes: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        """Return the number of times each word follows the corresponding node."""
        return self._counts[
            self._pairs.get_indexer(self._vocabulary.get_indexer(words) << 32 | nodes)
        ]

    def overall(self, words: np.ndarray) -> np.ndarray:
        """Return each word's unigram count. For a frequent word, this equals its context total in the tree."""
        word_nodes = self._tree.word_nodes(words)
        return np.where(
            word_nodes != _ROOT, self._tree.totals[word_nodes], self.after(_ROOT, words)
        )


# Training


def _tokenize_and_train(
    docs: DataFrame, settings: TreeSettings, path: str
) -> tuple[SuffixTreeModel, DataFrame]:
    """Return the trained model and its tokenized training blocks, which are written to ``path``."""
    observation = Observation()
    blocks = _stored(
        _tokenize_docs(docs).observe(observation, F.sum("size").alias("tokens")), path
    )
    candidates = _find_frequent_contexts(
        blocks.drop("rows"), observation.get["tokens"] or 0, settings
    )
    counts = _stored(
        _count_next_words(blocks.drop("rows"), candidates),
        scratch_folder(docs.sparkSession, "next-words"),
    )
    return (
        SuffixTreeModel(
            settings, _prune_contexts(candidates, counts, settings), counts
        ),
        blocks,
    )


def _find_frequent_contexts(
    blocks: DataFrame, tokens: int, settings: TreeSettings
) -> Tree:
    """Build the tree of candidate contexts, with one pass over the tokens per depth."""
    min_support = max(settings.min_count, settings.min_share * tokens)
    num_shards = _shard_count(blocks.sparkSession, tokens, settings)

    def find_frequent_at_depth(tree: Tree, depth: int) -> tuple[np.ndarray, np.ndarray]:
        tree_bc = _BroadcastTree(blocks.sparkSession, tree)

        def count_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                if depth == 1:
                    key_counts = [(block.words, np.bincount(block.codes))]
                else:
                    deepest_level = itertools.islice(
                        block.contexts(tree_bc.value), depth - 2, depth - 1
                    )
                    key_counts = [
                        np.unique_counts(edges) for _, _, edges in deepest_level
                    ]
                yield from (
                    _build_shard_packets(
                        _hash_partition(keys, num_shards), keys=keys, tokens=counts
                    )
                    for keys, counts in key_counts
                )

        def filter_frequent(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, packets in _group_by_shard(batches):
                keys, counts = _sum_tokens_by_key(packets, "keys")
                yield pa.record_batch(
                    {
                        "key": keys[counts >= min_support],
                        "count": counts[counts >= min_support],
                    }
                )

        packets = blocks.mapInArrow(
            count_contexts, "shard INT, keys BINARY, tokens BINARY"
        )
        partitioned = packets.repartition("shard").sortWithinPartitions("shard")
        frequent = (
            partitioned.mapInArrow(filter_frequent, "key BIGINT, count BIGINT")
            .toArrow()
            .sort_by("key")
        )
        return frequent["key"].to_numpy(), frequent["count"].to_numpy()

    empty = np.zeros(0, np.int64)
    words, totals = find_frequent_at_depth(
        Tree(num_shards, empty, empty, np.array([tokens])), 1
    )
    tree = Tree(num_shards, words, empty, np.append(tokens, totals))
    for depth in range(2, settings.max_depth + 1):
        if len(totals):
            edges, totals = find_frequent_at_depth(tree, depth)
            tree = Tree(
                num_shards,
                words,
                np.append(tree.edges, edges),
                np.append(tree.totals, totals),
            )
    return tree


def _count_next_words(blocks: DataFrame, tree: Tree) -> DataFrame:
    """Count next words per candidate. Blocks count only the longest context, and shards roll up to its ancestors."""
    tree_bc = _BroadcastTree(blocks.sparkSession, tree)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            pairs, counts = np.unique_counts(
                block.codes.astype(np.int64) << 32 | block.states(tree_bc.value)
            )
            words = block.words[pairs >> 32]
            nodes = pairs.astype(np.int32)
            yield _build_shard_packets(
                _assign_shards(words, nodes, tree_bc.value),
                words=words,
                nodes=nodes,
                tokens=counts,
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, packets in _group_by_shard(batches):
            words, nodes, counts = _sum_tokens_by_key(packets, "words", "nodes")
            codes, vocabulary = pd.factorize(words, sort=True)
            rare_indices = np.flatnonzero(tree_bc.value.word_nodes(words) == _ROOT)
            levels = [
                (rare_indices, np.full(len(rare_indices), _ROOT)),
                *tree_bc.value.lineages(nodes),
            ]
            indices, nodes = map(np.concatenate, zip(*levels, strict=True))
            pairs, inverse = np.unique(
                codes[indices] << 32 | nodes, return_inverse=True
            )
            sums = np.bincount(inverse, counts[indices]).astype(np.int64)
            words = vocabulary[pairs >> 32]
            nodes = pairs.astype(np.int32)
            yield _build_shard_packets(
                np.full(len(pairs), shard_id), words=words, nodes=nodes, counts=sums
            )

    packets = blocks.mapInArrow(
        count_pairs, "shard INT, words BINARY, nodes BINARY, tokens BINARY"
    )
    partitioned = packets.repartition("shard").sortWithinPartitions("shard")
    return partitioned.mapInArrow(
        merge_counts, "shard INT, words BINARY, nodes BINARY, counts BINARY"
    )


def _prune_contexts(
    candidates: Tree, counts: DataFrame, settings: TreeSettings
) -> Tree:
    """Select the contexts to retain, and map each candidate to its longest retained suffix.

    With a large vocabulary, sparse counts always appear to diverge from the parent's. The Kullback-Leibler
    divergence is therefore a leave-one-out estimate: the mean gain in the left-out token's log-probability
    under the context's smoothed distribution relative to the parent's.
    """
    num_nodes = len(candidates.totals)
    discount = settings.discount

    def count_followers(shard: _Shard, _: Tree) -> np.ndarray:
        return np.bincount(shard.nodes, minlength=num_nodes)

    def compute_gains(shard: _Shard, tree: Tree) -> np.ndarray:
        # Interpolate from the root down to get each word's probability given the parent and given the node itself.
        node_probs = shard.overall(shard.words) / (
            tree.totals[_ROOT] + tree.followers[_ROOT]
        )
        parent_probs = node_probs.copy()
        for indices, nodes in reversed(list(tree.lineages(shard.nodes))):
            loo_counts = shard.after(nodes, shard.words[indices]) - 1
            backoff_mass = discount * (tree.followers[nodes] - (loo_counts == 0))
            parent_probs[indices] = node_probs[indices]
            node_probs[indices] = (
                (loo_counts - discount).clip(0) + backoff_mass * node_probs[indices]
            ) / (tree.totals[nodes] - 1)
        return np.bincount(
            shard.nodes, shard.counts * np.log(node_probs / parent_probs), num_nodes
        )

    follower_counts = _sum_by_node(counts, candidates, count_followers)
    follower_counts[_ROOT] += len(candidates.words)
    tree = replace(candidates, followers=follower_counts.astype(np.int64))
    is_retained = (
        _sum_by_node(counts, tree, compute_gains)
        >= settings.min_divergence * tree.totals
    )
    for _, ancestors in tree.lineages(np.flatnonzero(is_retained)):
        is_retained[ancestors] = True
    states = np.full(num_nodes, _ROOT)
    for indices, suffixes in reversed(list(tree.lineages(np.arange(num_nodes)))):
        states[indices] = np.where(is_retained[suffixes], suffixes, states[indices])
    return replace(tree, states=states)


def _sum_by_node(
    counts: DataFrame, tree: Tree, metric_fn: Callable[[_Shard, Tree], np.ndarray]
) -> np.ndarray:
    """Apply ``metric_fn`` to each shard and sum the results per node."""
    tree_bc = _BroadcastTree(counts.sparkSession, tree)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(tree_bc.value.totals))
        for batch in batches:
            for row in range(len(batch)):
                sums += metric_fn(
                    _Shard(batch.slice(row, 1), tree_bc.value), tree_bc.value
                )
        yield pa.record_batch({"node": np.flatnonzero(sums), "amount": sums[sums != 0]})

    node_sums = (
        counts.mapInArrow(sum_partition, "node BIGINT, amount DOUBLE")
        .groupBy("node")
        .sum("amount")
        .toArrow()
    )
    return np.bincount(
        node_sums[0].to_numpy(), node_sums[1].to_numpy(), len(tree.totals)
    )


# Scoring


def _build_lookup_requests(
    blocks: DataFrame, model: SuffixTreeModel, path: str
) -> DataFrame:
    """Build lookup requests per ``block`` and shard. A block's ``rows`` are attached to its first packet."""
    tree_bc = _BroadcastTree(blocks.sparkSession, model.tree)
    schema = StructType.fromDDL(
        "shard INT, words BINARY, nodes BINARY, tokens BINARY, owners BINARY, block BIGINT"
    )
    arrow_schema = to_arrow_schema(schema.add(blocks.schema["rows"]))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for block, rows in zip(_iter_blocks([batch]), batch["rows"], strict=True):
                packets = _build_block_requests(block, tree_bc.value)
                block_rows = pa.ListArray.from_arrays(
                    [0, *[len(rows)] * len(packets)], rows.values
                )
                arrays = [
                    *packets.columns,
                    np.full(len(packets), next(block_ids)),
                    block_rows,
                ]
                yield pa.record_batch(arrays, arrow_schema.names).cast(arrow_schema)

    return _stored(blocks.mapInArrow(build_requests, schema), path)


def _lookup_and_score(
    requests: DataFrame, model: SuffixTreeModel, path: str
) -> DataFrame:
    """Run the lookups per shard, write the responses to ``path``, and aggregate them per block into row scores."""
    spark = requests.sparkSession
    output_path = scratch_folder(requests.sparkSession, "scores")
    tree_bc = _BroadcastTree(spark, model.tree)
    discount = model.settings.discount

    def run_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in _group_by_shard(batches):
            shard = None
            for chunk in chunks:
                # The shard's counts row, if any, has a null block and sorts first.
                request_start = chunk["block"].null_count
                shard = shard or _Shard(chunk[:request_start], tree_bc.value)
                yield _lookup_in_shard(
                    chunk[request_start:], shard, tree_bc.value, discount
                )

    def score_block(block_requests: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _compute_text_scores(
            block_requests.sort_by("shard"),
            block_responses.sort_by("shard"),
            tree_bc.value,
        )

    responses = (
        model.counts.unionByName(
            requests.select("shard", "words", "nodes", "block"),
            allowMissingColumns=True,
        )
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_first("block"))
        .mapInArrow(
            run_lookups, "block BIGINT, shard INT, counts BINARY, scores BINARY"
        )
    )
    by_block = (
        requests.drop("words", "nodes")
        .groupBy("block")
        .cogroup(_stored(responses, path).groupBy("block"))
    )
    schema = StructType.fromDDL(_SCORE_SCHEMA).add(
        "row", requests.schema["rows"].dataType.elementType
    )
    by_block.applyInArrow(score_block, schema).write.parquet(output_path)
    updated_row = F.col("row").withField("n_tokens", F.col("n_tokens"))
    return (
        spark.read.parquet(output_path)
        .withColumn("row", updated_row)
        .select("row.*", "n_known", "base_score", "score")
    )


def _build_block_requests(block: _Block, tree: Tree) -> pa.RecordBatch:
    """Pack a block's distinct (word, state) pairs with their counts (``tokens``) and text indices (``owners``)."""
    # Bit-pack word, state and text index into one integer so that a single sort orders by all three.
    node_bits = len(tree.totals).bit_length()
    text_bits = (len(block.lengths) - 1).bit_length()
    sort_keys = (
        block.codes.astype(np.int64) << node_bits | block.states(tree)
    ) << text_bits
    sort_keys |= np.repeat(np.arange(len(block.lengths)), block.lengths)
    sort_keys.sort()
    pairs = sort_keys >> text_bits
    text_indices = sort_keys.astype(np.int16) & (2**text_bits - 1)
    starts = np.flatnonzero(run_starts(pairs))
    words = block.words[pairs[starts] >> node_bits]
    nodes = pairs[starts] & (2**node_bits - 1)

    shard_ids = _assign_shards(words, nodes, tree)
    token_counts = np.diff(starts, append=len(pairs))
    packets = _build_shard_packets(
        shard_ids, words=words, nodes=nodes, tokens=token_counts
    )
    return packets.append_column(
        "owners",
        _build_shard_packets(np.repeat(shard_ids, token_counts), owners=text_indices)[
            "owners"
        ],
    )


def _lookup_in_shard(
    requests: pa.RecordBatch, shard: _Shard, tree: Tree, discount: float
) -> pa.RecordBatch:
    """Return the unigram count and conditional log10 probability for each requested (word, state) pair."""
    words, states = _unpack_arrays(requests, "words", "nodes")
    probabilities = np.zeros(len(words))
    backoff_weights = np.ones(len(words))
    for indices, nodes in tree.lineages(states):
        scale = backoff_weights[indices] / tree.totals[nodes]
        probabilities[indices] += scale * (
            shard.after(nodes, words[indices]) - discount
        ).clip(0)
        backoff_weights[indices] = scale * discount * tree.followers[nodes]
    counts = shard.overall(words)
    scores = np.log10(probabilities + backoff_weights * _base_probability(counts, tree))

    sizes = pc.binary_length(requests["words"]).to_numpy() // words.itemsize
    packed = _pack_arrays(
        np.cumulative_sum(sizes, include_initial=True), counts=counts, scores=scores
    )
    return pa.record_batch(
        {"block": requests["block"], "shard": requests["shard"], **packed}
    )


def _base_probability(counts: np.ndarray, tree: Tree) -> np.ndarray:
    return (counts + 1) / (tree.totals[_ROOT] + tree.followers[_ROOT] + 1)


def _compute_text_scores(
    requests: pa.Table, responses: pa.Table, tree: Tree
) -> pa.Table:
    """Compute one block's per-text scores from its requests and responses, which must be in the same order."""
    token_counts, text_indices = _unpack_arrays(requests, "tokens", "owners")
    counts, scores = _unpack_arrays(responses, "counts", "scores")

    def sum_by_text(pair_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, np.repeat(pair_values, token_counts))

    return pa.table(
        {
            "n_tokens": np.bincount(text_indices),
            "n_known": sum_by_text(counts > 0).astype(np.int64),
            "base_score": sum_by_text(np.log10(_base_probability(counts, tree))),
            "score": sum_by_text(scores),
            "row": pc.list_flatten(requests["rows"]),
        }
    )
