"""Build a prefix trie over all conversations and estimate the savings from prefix caching.

The data can be heavily skewed: most conversations may share a first turn, and one conversation may contain most turns,
so the work cannot be partitioned by subtree or by conversation. Instead, conversations are split into parts of bounded
length, which are hash-partitioned into shards. Each shard stores the nodes visited by its parts without pointers: a
minimal perfect hash maps each distinct prefix digest to a slot, node attributes are stored in flat arrays indexed by
slot, and sums are propagated bottom-up through an array of parent slots. The partial results from all shards are then
summed per node.

Subtree sums are correct because each node's value is attributed to exactly one conversation, its member with the lowest
conv_id. That conversation visits all of the node's ancestors, so the value propagates to them and to no other nodes.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spend_outlook.llm.common import (
    explode_salts,
    run_starts,
    compute_salt,
    collect_salts,
)
from spend_outlook.llm.turns import (
    PART_TURNS,
    number_turns,
    turn_digest,
    with_prefix_hashes,
)
from spend_outlook.storage import scratch_folder, temporary_folder

_DIGEST_TYPE = "DECIMAL(38,0)"
_METRIC_COLUMNS = ["n_leaves", "saved_tokens"]
_TERMINALS_SCHEMA = pa.schema(
    [
        ("node", pa.decimal128(38, 0)),
        ("n_ends", pa.int64()),
        ("ends_sha256", pa.string()),
    ]
)

# Shards are assigned to tasks by hash, so several per task are needed to balance the load.
_SHARDS_PER_TASK = 4

# IDs of conversations ending at the same node are concatenated in runs that differ only in this many low-order bits.
_RUN_BITS = 12

_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix of the logged conversations, with its conversation count and cache savings."""
    return build_trie(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def build_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    *,
    shard_turns: int = 100_000,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Build a trie with one row per node: each distinct prefix of (role, text) turns, including the empty root.

    A node's members are the conversations that start with its prefix. Returns conv_id (lowest member ID), depth,
    parent_conv_id (null for the root), n_convs (member count), n_children, n_leaves (leaf nodes in its subtree),
    saved_tokens (the subtree sum of each node's (n_convs - 1) times the character count of its last text), n_ends
    (members that end at the node) and ends_sha256 (hash of their comma-separated IDs in ascending order).

    ``turns`` has conv_id, turn, role and text. Any additional conv_id in ``ids`` is an empty conversation, which ends
    at the root. Null turn numbers sort first, and ties are broken by role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and texts and conversations are never truncated. Rows with a null
    conv_id are dropped and other columns are ignored. If there are no conversations, the result is empty, with no root
    row. ``shard_turns`` and ``part_turns`` bound per-task memory and don't affect the result.
    """
    spark = turns.sparkSession
    output_dir = scratch_folder(turns.sparkSession, "trie")
    observation = Observation()
    with temporary_folder(spark, "prefixes") as work_dir:
        visits = _build_node_visits(_number_turns(turns, work_dir), ids, part_turns)
        visits.observe(observation, F.count("*").alias("visits")).write.parquet(
            f"{work_dir}/visits"
        )
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(
            math.ceil(observation.get["visits"] / shard_turns),
            _SHARDS_PER_TASK * n_tasks,
        )
        visits = spark.read.parquet(f"{work_dir}/visits")
        visits = visits.withColumn(
            "shard", F.pmod(F.xxhash64("conv_id", "part"), F.lit(n_shards))
        )

        _aggregate_nodes(visits).write.parquet(f"{work_dir}/nodes")
        nodes = spark.read.parquet(f"{work_dir}/nodes").withColumn(
            "salt", compute_salt("node")
        )
        child_stats = nodes.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n_children"), collect_salts()
        )
        nodes.join(child_stats, "node", "left").fillna(0, ["n_children"]).write.parquet(
            f"{work_dir}/families"
        )
        nodes = spark.read.parquet(f"{work_dir}/families")

        parents = nodes.select(
            F.col("node").alias("parent"),
            F.col("conv_id").alias("parent_conv_id"),
            explode_salts(),
        )
        (
            nodes.join(parents, ["parent", "salt"], "left")
            .join(_aggregate_subtrees(visits, nodes, part_turns), "node")
            .join(_aggregate_conversation_ends(visits), "node", "left")
            .fillna({"n_ends": 0, "ends_sha256": hashlib.sha256().hexdigest()})
            .select(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                *_METRIC_COLUMNS,
                "n_ends",
                "ends_sha256",
            )
            .write.parquet(output_dir)
        )
    return spark.read.parquet(output_dir)


def _number_turns(turns: DataFrame, work_dir: str) -> DataFrame:
    """Return each turn's conv_id and ``position``, with the ``digest`` and ``chars`` that replace its text downstream.

    Texts are hashed during the scan. Only those needed as tiebreakers are read again and included in the sort.
    """
    spark = turns.sparkSession
    turn_keys = ["conv_id", "turn", "role"]
    derived_cols = {
        "digest": turn_digest(F.col("role"), F.col("text")),
        "chars": F.length("text").cast("long"),
    }
    valid_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", "role", "text"
    ).dropna(subset="conv_id")
    valid_turns = valid_turns.fillna("", ["role", "text"]).withColumns(derived_cols)
    valid_turns.drop("text").write.parquet(f"{work_dir}/digests")
    digests = spark.read.parquet(f"{work_dir}/digests")

    content_hash = F.xxhash64("digest")
    tie_flags = digests.groupBy(*turn_keys).agg(
        (F.min(content_hash) != F.max(content_hash)).alias("is_tied")
    )
    tie_flags.where(F.col("is_tied")).select(
        F.struct(*turn_keys).alias("tie")
    ).write.parquet(f"{work_dir}/ties")
    ties = spark.read.parquet(f"{work_dir}/ties")
    is_tied = F.struct(*turn_keys) == F.col("tie")
    tied_turns = (
        valid_turns.limit(0)
        if ties.isEmpty()
        else valid_turns.join(ties, is_tied, "left_semi")
    )
    sort_input = tied_turns.unionByName(
        digests.join(ties, is_tied, "left_anti"), allowMissingColumns=True
    )
    return number_turns(
        sort_input, ["turn", "role", "text"], list(derived_cols), f"{work_dir}/turns"
    )


def _build_node_visits(
    numbered_turns: DataFrame, ids: DataFrame | None, part_turns: int
) -> DataFrame:
    """Return one row per conversation and visited ``node``, with its ``depth``, ``parent`` and last text's ``chars``."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    non_root_visits = with_prefix_hashes(numbered_turns, part_turns).drop("digest")
    non_root_visits = non_root_visits.withColumnsRenamed(
        {"position": "depth", "through": "node", "before": "parent"}
    )

    all_ids = (
        numbered_turns.select("conv_id")
        if ids is None
        else numbered_turns.select("conv_id").union(ids.select(conv_id))
    )
    root_visits = (
        all_ids.dropna()
        .distinct()
        .withColumns(dict.fromkeys(["depth", "part", "chars", "node"], F.lit(0)))
    )
    return non_root_visits.unionByName(root_visits, allowMissingColumns=True)


def _aggregate_nodes(visits: DataFrame) -> DataFrame:
    """Return each distinct node with its conversation count and minimum conv_id."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        table = NodeTable(shard)
        min_conv_ids = np.full(table.size, np.iinfo(np.int64).max)
        np.minimum.at(min_conv_ids, table.slots, shard["conv_id"].to_numpy())
        nodes = shard.select(["node", "parent", "depth", "chars"]).take(table.rows)
        return nodes.append_column("conv_id", [min_conv_ids]).append_column(
            "n_convs", [np.bincount(table.slots)]
        )

    schema = f"node {_DIGEST_TYPE}, parent {_DIGEST_TYPE}, depth BIGINT, chars BIGINT, conv_id BIGINT, n_convs BIGINT"
    return (
        visits.groupBy("shard")
        .applyInArrow(aggregate_shard, schema)
        .groupBy("node", "parent", "depth", "chars")
        .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    )


def _aggregate_subtrees(
    visits: DataFrame, nodes: DataFrame, part_turns: int
) -> DataFrame:
    """Compute ``n_leaves`` and ``saved_tokens`` over each node's subtree."""
    is_leaf = (F.col("n_children") == 0).cast("long")
    saved_tokens = (F.col("n_convs") - 1) * F.col("chars")
    node_metrics = nodes.select(
        "conv_id",
        "depth",
        is_leaf.alias("n_leaves"),
        saved_tokens.alias("saved_tokens"),
    )
    visit_metrics = visits.join(node_metrics, ["conv_id", "depth"], "left").fillna(
        0, _METRIC_COLUMNS
    )

    # A conversation's later parts are sharded separately, so add their totals to the current part's last node.
    # Visits before the end of the first part don't contribute, which filters out all but the longest conversations.
    later_parts_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("part"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_visit_aggs = [
        F.max_by(name, "depth").alias(name)
        for name in ("node", "parent", "chars", "depth")
    ]
    later_part_totals = (
        visit_metrics.where(F.col("depth") >= part_turns - 1)
        .groupBy("conv_id", "part", "shard")
        .agg(*last_visit_aggs, *_sums())
        .withColumns(
            {name: F.sum(name).over(later_parts_window) for name in _METRIC_COLUMNS}
        )
        .dropna(subset=_METRIC_COLUMNS)
    )

    def sum_shard_subtrees(shard: pa.Table) -> pa.Table:
        table = NodeTable(shard)
        sums = {
            name: table.subtree_sums(shard[name].to_numpy()) for name in _METRIC_COLUMNS
        }
        return pa.table({"node": shard["node"].take(table.rows), **sums})

    by_shard = visit_metrics.unionByName(later_part_totals).groupBy("shard")
    partial_sums = by_shard.applyInArrow(
        sum_shard_subtrees, f"node {_DIGEST_TYPE}, n_leaves BIGINT, saved_tokens BIGINT"
    )
    return partial_sums.groupBy("node").agg(*_sums())


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _METRIC_COLUMNS]


def _aggregate_conversation_ends(visits: DataFrame) -> DataFrame:
    """Count the conversations that end at each node and hash their IDs.

    SHA-256 must consume its input sequentially, so the IDs are first sorted and concatenated in bounded runs across
    the cluster. Only the concatenated runs are then streamed through each node's hash.
    """

    def hash_conv_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_node_rows() -> Iterator[dict]:
            for node, runs in groupby(
                (run for batch in batches for run in batch.to_pylist()),
                itemgetter("node"),
            ):
                sha256, n_ends = hashlib.sha256(), 0
                for run in runs:
                    sha256.update(f"{',' if n_ends else ''}{run['ids']}".encode())
                    n_ends += run["ends"]
                yield {
                    "node": node,
                    "n_ends": n_ends,
                    "ends_sha256": sha256.hexdigest(),
                }

        for rows in batched(iter_node_rows(), 10_000):
            yield pa.RecordBatch.from_pylist(list(rows), _TERMINALS_SCHEMA)

    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    return (
        visits.groupBy("conv_id")
        .agg(F.max_by("node", "depth").alias("node"))
        .groupBy("node", F.shiftright("conv_id", _RUN_BITS).alias("run"))
        .agg(F.count("*").alias("ends"), ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "run")
        .mapInArrow(hash_conv_ids, from_arrow_schema(_TERMINALS_SCHEMA))
    )


# Per-shard data structures


class NodeTable:
    """Index of the distinct nodes visited in a shard, mapped to slots 0 to ``size`` - 1.

    Attributes:
        slots: the slot of each visit's node.
        rows: for each slot, the row index of a representative visit to its node.
        parents: for each slot, its parent's slot; -1 at the start of a part, since sums don't propagate across parts.
    """

    def __init__(self, visits: pa.Table) -> None:
        digests = _split_digests(visits["node"])
        index = PerfectHash(_split_digests(visits["node"].unique()))
        self.size = len(index.keys)
        self.slots = index.slots_of(digests)
        self.rows = np.zeros(self.size, np.int64)
        self.rows[self.slots] = np.arange(len(visits))

        # Detect hash collisions: visits with the same digest must agree on parent, depth and last text length.
        parent_digests = _split_digests(visits["parent"])
        depths = visits["depth"].to_numpy()
        parts = visits["part"].to_numpy()
        for column in (parent_digests, depths, visits["chars"].to_numpy()):
            if not np.array_equal(column, column[self.rows[self.slots]]):
                raise RuntimeError(
                    "Two different beginnings of conversations have the same digest"
                )

        parents = index.slots_of(parent_digests[self.rows])
        depths = depths[self.rows]
        parts = parts[self.rows]
        self.parents = np.where(
            (depths > 0) & (parents >= 0) & (parts[parents] == parts), parents, -1
        )

        # Levels are relative to the start of each part, so their number is bounded regardless of trie depth.
        _, part_indices = np.unique(parts, return_inverse=True)
        min_depths = np.full(part_indices.max() + 1, depths.max())
        np.minimum.at(min_depths, part_indices, depths)
        levels = depths - min_depths[part_indices]
        deepest_first = np.argsort(-levels)[: np.count_nonzero(levels)]
        self._levels = np.split(
            deepest_first, np.flatnonzero(run_starts(levels[deepest_first]))[1:]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """For each slot, sum the per-visit ``values`` over its node and that node's descendants."""
        sums = np.zeros(self.size, np.int64)
        np.add.at(sums, self.slots, values)
        for level in self._levels:
            np.add.at(sums, self.parents[level], sums[level])
        return sums


def _split_digests(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Split decimal digests into rows of two 64-bit words, treating null as 0."""
    combined = pa.chunked_array(digests).fill_null(0).combine_chunks()
    return np.frombuffer(
        combined.buffers()[1], np.uint64, 2 * len(combined), 16 * combined.offset
    ).reshape(-1, 2)


class PerfectHash:
    """Minimal perfect hash mapping n distinct keys, each a row of two 64-bit words, to slots 0 to n - 1.

    Keys are hashed into a bit array, and each key that doesn't collide sets its bit. Colliding keys are rehashed into
    the next level. A key's slot is the number of set bits before its own (Limasset, Rizk, Chikhi and Peterlongo, "Fast
    and Scalable Minimal Perfect Hashing for Massive Key Sets", 2017). ``keys`` holds the key for each slot.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._tables, assigned_keys = [], [keys[:0]]
        for level in count():
            if not len(keys):
                break
            buckets = self._cells(keys, level, 2 * len(keys))
            is_set = np.bincount(buckets, minlength=2 * len(keys)) == 1
            self._tables.append(
                (is_set, np.cumsum(is_set) - 1 + sum(map(len, assigned_keys)))
            )
            is_collision_free = is_set[buckets]
            assigned_keys.append(
                keys[is_collision_free][np.argsort(buckets[is_collision_free])]
            )
            keys = keys[~is_collision_free]
        self.keys = np.concatenate(assigned_keys)

    def slots_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 if unknown. Unknown keys can hit a set bit too, so the stored key is checked."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (is_set, ranks) in enumerate(self._tables):
            buckets = self._cells(keys[pending], level, len(is_set))
            hits = pending[is_set[buckets]]
            candidate_slots = ranks[buckets[is_set[buckets]]]
            slots[hits] = np.where(
                (self.keys[candidate_slots] == keys[hits]).all(axis=1),
                candidate_slots,
                -1,
            )
            pending = pending[~is_set[buckets]]
        return slots

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        hashes = np.full(len(keys), level + 1, np.uint64)
        for word in keys.T:
            hashes = (hashes * _HASH_MULTIPLIERS[0] ^ word) * _HASH_MULTIPLIERS[1]
            hashes ^= hashes >> 31
        return ((hashes * _HASH_MULTIPLIERS[0] >> 24) % size).astype(np.int64)
