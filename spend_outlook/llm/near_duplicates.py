"""Cluster near-duplicate documents using MinHash LSH, Bayesian candidate pruning and exact Jaccard verification.

Only the connected components are needed, so documents that are already connected are never compared:

1. Deduplicate documents with identical shingle sets, keeping the minimum id as the representative.
2. Compare every member of an LSH bucket with its most central member. This connects a cluster of duplicates of any
   size in linear time.
3. Prune documents that share too few shingles with other components to reach the similarity threshold. This exact
   bound clears out buckets of loosely similar documents that collide because of a common passage.
4. In buckets that still span multiple components, compare cross-component pairs in tiles of bounded size. Tiles emit
   only edges, never candidate pairs, and no edge is lost because its bucket is large.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spend_outlook.llm.common import (
    explode_salts,
    concat_ranges,
    run_starts,
    compute_salt,
    slice_by_weight,
    collect_salts,
    rebatch_by_group,
)
from spend_outlook.storage import scratch_folder, temporary_folder

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Small enough that a batch's products with all hash multipliers fit in the CPU cache.
_SHINGLES_PER_BATCH = 1024
_PAIRS_PER_BATCH = 20_000

_TILE_KEYS = ["bucket", "low", "high"]
_COMPONENTS_SCHEMA = "id BIGINT, component BIGINT"
_SKETCHES_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_shingles": pa.int64(),
        "signature": pa.binary(),
        "digest": pa.binary(),
        "shingles": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Texts match if their ``shingle_words``-grams reach ``min_percent`` Jaccard similarity.

    A pair becomes a candidate if its signatures match in any of the ``bands``. With the defaults, a pair exactly at the
    threshold is missed with probability 2e-6. Signatures are then compared ``batch`` hashes at a time, and a candidate
    is pruned as soon as its probability of meeting the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_hashes: int = 5
    batch: int = 40
    miss_probability: float = 1e-6
    seed: int = 0

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text with too few words forms a single shingle."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        shingles = word_hashes[:n_shingles]
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            shingles = (
                shingles * _WORD_HASH_MULTIPLIER
                + word_hashes[offset : offset + n_shingles]
            )
        shingles = np.sort(shingles.view(np.int64))
        return shingles[run_starts(shingles)]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        multipliers = [
            xxh3_64_intdigest(b"%d %d" % (self.seed, i)) >> 32 | 1
            for i in range(self.hashes)
        ]
        return np.array(multipliers, np.uint32)[:, None]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature, two bytes per hash function. Each odd multiplier permutes the odd integers."""
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        minima = np.full(self.hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            minima = np.minimum(
                minima,
                (
                    self._multipliers * odd_hashes[start : start + _SHINGLES_PER_BATCH]
                ).min(axis=1),
            )
        return (minima >> 1).astype("<u2").tobytes()

    def stack(self, signatures: list[bytes]) -> np.ndarray:
        """Stack signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, self.hashes)

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return the probability that a pair meets the threshold, for each match count out of ``n_compared`` hashes.

        Under a uniform prior, the posterior similarity after m matches out of n is Beta(m + 1, n - m + 1). Its mass
        above the threshold t equals the CDF of Binomial(n + 1, t) at m.
        """
        threshold = min(self.min_percent / 100, 0.999)
        trials = n_compared + 1
        matches = np.arange(n_compared + 1)
        log_factorial = np.log(np.arange(trials + 1).clip(1)).cumsum()
        log_comb = (
            log_factorial[trials]
            - log_factorial[matches]
            - log_factorial[trials - matches]
        )
        return np.exp(
            log_comb
            + matches * np.log(threshold)
            + (trials - matches) * np.log1p(-threshold)
        ).cumsum()

    @cached_property
    def _hurdles(self) -> list[tuple[slice, int]]:
        """Each batch of hashes, with the minimum cumulative match count a pair needs to avoid being pruned."""
        batches = [
            slice(start, min(start + self.batch, self.hashes))
            for start in range(0, self.hashes, self.batch)
        ]
        return [
            (batch, np.searchsorted(self.posterior(batch.stop), self.miss_probability))
            for batch in batches
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs of row indices into ``signatures`` that remain after Bayesian pruning."""
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in self._hurdles:
            matches += np.count_nonzero(
                signatures[left, batch] == signatures[right, batch], axis=1
            )
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def is_enough(
        self, overlap: ArrayLike, size: ArrayLike, other_size: ArrayLike
    ) -> ArrayLike:
        """Check whether sets of these sizes meet the Jaccard threshold when they share ``overlap`` shingles."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def are_alike(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        overlap = np.count_nonzero(
            other.take(np.searchsorted(other, one), mode="clip") == one
        )
        return self.is_enough(overlap, len(one), len(other))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether deduplication keeps the document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, minhash)
        .where(~F.col("kept"))
        .select("doc_id")
        .distinct()
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    *,
    tile_side: int = 1024,
    cell_shingles: int = 1_000_000,
) -> DataFrame:
    """Return each row's doc_id, n_shingles, component_id (minimum connected id) and kept (the two ids are equal).

    Words are split on ASCII whitespace, and only A to Z are lowercased. ``tile_side`` and ``cell_shingles``
    bound per-task memory and don't affect the result.

    Null or blank texts have no shingles and no edges. Texts are never truncated. Non-blank rows that share an id are
    treated as one document with the edges of all their texts. A row with a null id has no edges, has a null
    component_id, and is kept. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    output_path = scratch_folder(docs.sparkSession, "near-duplicates")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    with temporary_folder(spark, "minhash") as work_dir:
        # Compute signatures and deduplicate by shingle set, keeping the minimum id as the representative.
        _compute_sketches(texts, minhash, keep_sets=False).write.parquet(
            f"{work_dir}/sketches"
        )
        sketches = spark.read.parquet(f"{work_dir}/sketches").withColumn(
            "salt", compute_salt("id")
        )
        valid_sketches = sketches.where(
            (F.col("n_shingles") > 0) & F.col("id").isNotNull()
        )
        (
            valid_sketches.groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                F.first("signature").alias("signature"),
                collect_salts(),
            )
            .write.parquet(f"{work_dir}/originals")
        )
        representatives = spark.read.parquet(f"{work_dir}/originals")

        # Full shingle sets are only needed for documents that share an LSH bucket.
        _shared_buckets(representatives, minhash).write.parquet(f"{work_dir}/members")
        members = spark.read.parquet(f"{work_dir}/members")
        candidate_texts = texts.join(members.select("id").distinct(), "id").distinct()
        _compute_sketches(candidate_texts, minhash, keep_sets=True).write.parquet(
            f"{work_dir}/suspects"
        )
        candidates = spark.read.parquet(f"{work_dir}/suspects")
        n_cells = math.ceil(
            (candidates.agg(F.sum("n_shingles")).first()[0] or 1) / cell_shingles
        )

        # Build the initial components by comparing each bucket's members with its most central member.
        _verify_pairs(
            _central_pairs(members), candidates, n_cells, minhash
        ).write.parquet(f"{work_dir}/links")
        components = connected_components(
            spark.read.parquet(f"{work_dir}/links"), f"{work_dir}/groups"
        )

        # Find the remaining cross-component edges. Shingle sets are only joined to tile rows in a candidate pair.
        _unresolved_candidates(candidates, components, minhash).write.parquet(
            f"{work_dir}/unsettled"
        )
        tiles = _assign_tiles(
            members.join(spark.read.parquet(f"{work_dir}/unsettled"), "id"),
            tile_side,
            cell_shingles,
        )
        pruned_tiles = _sieve(tiles, minhash).join(candidates, "id")
        all_edges = (
            _verify_tiles(pruned_tiles, minhash)
            .union(components)
            .union(_link_duplicate_ids(valid_sketches, representatives))
        )
        all_edges.write.parquet(f"{work_dir}/all-links")
        components = connected_components(
            spark.read.parquet(f"{work_dir}/all-links"), f"{work_dir}/all-groups"
        )

        # Propagate each representative's component to all rows with the same shingle set.
        labels = representatives.join(components, "id", "left").select(
            "digest", F.coalesce("component", "id").alias("component"), explode_salts()
        )
        component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
        sketches.join(labels, ["digest", "salt"], "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        ).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _compute_sketches(
    texts: DataFrame, minhash: MinHashConfig, keep_sets: bool
) -> DataFrame:
    """Compute each text's signature and 128-bit shingle set ``digest``. ``shingles`` is null unless ``keep_sets``."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for text in batch["text"]:
                shingles = minhash.shingles(text.as_py())
                digest = xxh3_128_digest(shingles.tobytes())
                rows.append(
                    (
                        len(shingles),
                        minhash.signature(shingles),
                        digest,
                        shingles if keep_sets else None,
                    )
                )
            yield pa.record_batch(
                [batch["id"], *zip(*rows, strict=True)], _SKETCHES_SCHEMA
            )

    return texts.mapInArrow(sketch_partition, from_arrow_schema(_SKETCHES_SCHEMA))


def _shared_buckets(representatives: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the members of multi-document LSH buckets. ``centrality`` is the total size of a document's buckets."""
    band_bytes = 2 * minhash.band_hashes
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = representatives.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    ).select(bucket.alias("bucket"), compute_salt("id").alias("salt"), "band", "id")
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), collect_salts())
        .where(F.col("size") > 1)
        .select("bucket", "size", explode_salts())
    )
    centrality = F.sum("size").over(Window.partitionBy("id"))
    return (
        banded.join(shared_buckets, ["bucket", "salt"])
        .withColumn("centrality", centrality)
        .drop("size")
    )


def _central_pairs(members: DataFrame) -> DataFrame:
    """Pair each bucket's most central member with every other member. Widely copied texts have high centrality."""
    centres = (
        members.groupBy("bucket")
        .agg(
            F.max_by("id", F.struct("centrality", "id")).alias("visitor"),
            collect_salts(),
        )
        .select("bucket", "visitor", explode_salts())
    )
    return (
        members.join(centres, ["bucket", "salt"])
        .where(F.col("visitor") != F.col("id"))
        .select("visitor", F.col("id").alias("resident"))
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, n_cells: int, minhash: MinHashConfig
) -> DataFrame:
    """Return the (``visitor``, ``resident``) pairs that pass Bayesian pruning and exact Jaccard verification.

    To avoid shuffling shingle sets once per pair, the build side (``resident``) is hash-partitioned into ``n_cells``
    cells, and each probe-side document (``visitor``) is sent once to every cell with a document it is paired with.
    """
    cell_pairs = pairs.withColumn(
        "cell", F.pmod(F.xxhash64("resident"), F.lit(n_cells))
    )
    build_side = cell_pairs.select("cell", F.col("resident").alias("id")).distinct()
    probe_side = cell_pairs.groupBy("cell", F.col("visitor").alias("id")).agg(
        F.collect_set("resident").alias("partners")
    )

    def find_cell_edges(rows: Iterator[pa.StructScalar]) -> Iterator[tuple[int, int]]:
        build_table = defaultdict(list)
        for row in rows:
            doc_id, paired_ids = row["id"].as_py(), row["partners"].as_py()
            sketch = doc_id, row["signature"].as_py(), np.array(row["shingles"].values)
            if paired_ids is None:
                build_table[doc_id].append(sketch)
                continue
            ids, signatures, shingle_sets = zip(
                sketch,
                *(entry for key in paired_ids for entry in build_table[key]),
                strict=True,
            )
            build_indices = np.arange(1, len(ids))
            _, candidate_indices = minhash.survivors(
                minhash.stack(signatures), np.zeros_like(build_indices), build_indices
            )
            yield from (
                (doc_id, ids[i])
                for i in candidate_indices
                if minhash.are_alike(shingle_sets[0], shingle_sets[i])
            )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, cell_rows in groupby(rows, lambda row: row["cell"].as_py()):
            edges = np.fromiter(find_cell_edges(cell_rows), (np.int64, 2))
            yield pa.record_batch({"visitor": edges[:, 0], "resident": edges[:, 1]})

    return (
        build_side.unionByName(probe_side, allowMissingColumns=True)
        .join(candidates, "id")
        .repartition("cell")
        .sortWithinPartitions("cell", F.col("partners").isNotNull())
        .mapInArrow(verify_partition, "visitor BIGINT, resident BIGINT")
    )


def _unresolved_candidates(
    candidates: DataFrame, components: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the candidates that could still match a document in another component.

    ``n_common`` counts a document's shingles that also occur in other components, bounding any cross-component overlap.
    """
    labelled = candidates.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    doc_shingles = labelled.select(
        "id",
        "component",
        compute_salt("id").alias("salt"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(
            (F.min("component") != F.max("component")).alias("spans_groups"),
            collect_salts(),
        )
        .where(F.col("spans_groups"))
        .select("shingle", explode_salts())
    )
    return (
        doc_shingles.join(shared_shingles, ["shingle", "salt"])
        .groupBy("id", "component")
        .agg(F.count("*").alias("n_common"))
        .join(candidates.select("id", "n_shingles", "signature"), "id")
        .where(100 * F.col("n_common") >= minhash.min_percent * F.col("n_shingles"))
    )


def _assign_tiles(members: DataFrame, tile_side: int, block_shingles: int) -> DataFrame:
    """Replicate the members of multi-component buckets, with one row per tile (``low``, ``high``) they belong to.

    A bucket's largest component is its core. Core and non-core members are split separately into blocks of about
    ``tile_side`` documents, or fewer for long documents. Non-core blocks (``stray_blocks``) are numbered first, and a
    tile pairs one of them with itself or a later block.
    """
    weight = F.greatest("n_shingles", F.lit(block_shingles // tile_side))
    layouts = (
        members.groupBy("bucket", "component")
        .agg(F.sum(weight).alias("load"), collect_salts())
        .groupBy("bucket")
        .agg(
            F.bit_or("salts").alias("salts"),
            F.max_by("component", F.struct("load", "component")).alias("core"),
            F.ceil(F.max("load") / block_shingles).alias("core_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias(
                "stray_blocks"
            ),
        )
        .where(F.col("stray_blocks") > 0)
        .select("bucket", "core", "core_blocks", "stray_blocks", explode_salts())
    )
    in_core = F.col("component") == F.col("core")
    core_blocks = F.col("core_blocks")
    non_core_blocks = F.col("stray_blocks")
    block_id = F.when(
        in_core, non_core_blocks + F.pmod(F.hash("id"), core_blocks)
    ).otherwise(F.pmod(F.hash("id"), non_core_blocks))
    n_paired_blocks = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    return (
        members.join(layouts, ["bucket", "salt"])
        .withColumn("block", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            *_TILE_KEYS,
            "block",
            "band",
            "id",
            "component",
            "n_common",
            "n_shingles",
            "signature",
        )
    )


def _sieve(tiles: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Keep the rows that belong to a candidate pair within their tile, and drop the sketch columns."""
    schema = tiles.drop("n_shingles", "signature").schema

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _candidate_pairs(batch, minhash):
                is_candidate[left] = is_candidate[right] = True
            yield batch.select(schema.names).filter(is_candidate)

    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
        .mapInArrow(filter_partition, schema)
    )


def _verify_tiles(pruned_tiles: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Verify each tile's candidate pairs by exact Jaccard similarity, and emit one edge per component merge."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            shingle_sets = [
                shingles.values.to_numpy() for shingles in batch["shingles"]
            ]
            components = batch["component"].to_pylist()
            union_find = UnionFind()
            for left, right in _candidate_pairs(batch, minhash):
                for i, j in zip(left.tolist(), right.tolist(), strict=True):
                    are_disconnected = union_find.find(
                        components[i]
                    ) != union_find.find(components[j])
                    if are_disconnected and minhash.are_alike(
                        shingle_sets[i], shingle_sets[j]
                    ):
                        union_find.join(components[i], components[j])
            yield from union_find.stars().to_batches()

    return (
        pruned_tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
        .mapInArrow(verify_partition, _COMPONENTS_SCHEMA)
    )


def _candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHashConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of cross-component row pairs that pass Bayesian pruning. Requires complete, sorted tiles."""
    bucket, low, high, block, band, component, n_common, n_shingles = (
        batch[name].to_numpy()
        for name in (
            *_TILE_KEYS,
            "block",
            "band",
            "component",
            "n_common",
            "n_shingles",
        )
    )
    signatures = minhash.stack(batch["signature"].to_pylist())

    def find_run_ends(*columns: np.ndarray) -> np.ndarray:
        run_ids = np.cumsum(run_starts(*columns))
        return np.searchsorted(run_ids, run_ids, "right")

    rows = np.arange(len(batch))
    right_starts = np.where(
        low == high, rows + 1, find_run_ends(bucket, low, high, block)
    )
    pair_counts = find_run_ends(bucket, low, high) - right_starts
    for chunk in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        is_candidate = component[left] != component[right]
        is_candidate &= minhash.is_enough(
            np.minimum(n_common[left], n_common[right]),
            n_shingles[left],
            n_shingles[right],
        )
        left, right = minhash.survivors(
            signatures, left[is_candidate], right[is_candidate]
        )

        # A pair appears once per matching band, so deduplicate by keeping only the first.
        band_matches = (
            (signatures[left] == signatures[right])
            .reshape(-1, minhash.bands, minhash.band_hashes)
            .all(axis=2)
        )
        is_first_band = band_matches.argmax(axis=1) == band[left]
        yield left[is_first_band], right[is_first_band]


def _link_duplicate_ids(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Connect each id that has multiple shingle sets to each set's representative, so their components merge."""
    duplicate_ids = (
        sketches.groupBy("id")
        .agg((F.min("digest") != F.max("digest")).alias("has_several_sets"))
        .where(F.col("has_several_sets"))
    )
    return (
        sketches.select("id", "digest", "salt")
        .distinct()
        .join(duplicate_ids, "id", "left_semi")
        .join(
            representatives.select(
                "digest", F.col("id").alias("component"), explode_salts()
            ),
            ["digest", "salt"],
        )
        .select("id", "component")
    )


def connected_components(
    links: DataFrame, work_dir: str, edges_per_task: int = 500_000
) -> DataFrame:
    """Label each node ``id`` with its ``component``, the minimum reachable id. The roots themselves are omitted.

    ``links`` is an edge list with two integer columns and is read twice. Each iteration writes a table to ``work_dir``.

    Each task contracts its partition of the edges into stars using union-find. Between iterations, every node is
    repointed to its minimum grandparent, halving path lengths (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014).
    """
    stars = links.toDF("id", "component")
    partition_keys = ["id", "component"]
    n_partitions = math.ceil(max(stars.count(), 1) / edges_per_task)
    for iteration in count():
        partitioned = stars.withColumn(
            "part", F.pmod(F.xxhash64(*partition_keys), F.lit(n_partitions))
        )
        partitioned.groupBy("part").applyInArrow(
            _contract, _COMPONENTS_SCHEMA
        ).write.parquet(f"{work_dir}/{iteration}")
        stars = links.sparkSession.read.parquet(f"{work_dir}/{iteration}")

        # Converged once no node has two parents, or both a parent and children.
        endpoints = stars.select("id", F.lit(1).alias("parents")).union(
            stars.select("component", F.lit(0))
        )
        node_flags = endpoints.groupBy("id").agg(
            ((F.sum("parents") > 0) & (F.count("*") > 1)).alias("joins_stars")
        )
        if n_partitions == 1 or node_flags.where(F.col("joins_stars")).isEmpty():
            return stars

        children = stars.withColumn("salt", compute_salt("id"))
        min_parents = (
            stars.groupBy("id").agg(F.min("component")).toDF("component", "grandparent")
        )
        grandparents = (
            children.groupBy("component")
            .agg(collect_salts())
            .join(min_parents, "component")
            .select("component", "grandparent", explode_salts())
        )
        with_grandparents = children.join(grandparents, ["component", "salt"], "left")
        # Each node now has at most one parent per partition, so all its edges fit in one task.
        stars = with_grandparents.select(
            "id", F.coalesce("grandparent", "component").alias("component")
        )
        partition_keys = ["id"]


def _contract(links: pa.Table) -> pa.Table:
    union_find = UnionFind()
    for src, dst in zip(
        links["id"].to_numpy().tolist(),
        links["component"].to_numpy().tolist(),
        strict=True,
    ):
        union_find.join(src, dst)
    return union_find.stars()


class UnionFind:
    """Disjoint-set forest in which each set's root is its minimum member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of a node's set, applying path halving."""
        parents = self._parents
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def join(self, one: int, other: int) -> None:
        one, other = self.find(one), self.find(other)
        if one != other:
            self._parents[max(one, other)] = min(one, other)

    def stars(self) -> pa.Table:
        """Return each non-root ``id`` with its root as ``component``."""
        nodes = list(self._parents)
        return pa.table(
            {
                "id": pa.array(nodes, pa.int64()),
                "component": pa.array(map(self.find, nodes), pa.int64()),
            }
        )
