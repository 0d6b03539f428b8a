"""Exact top-k maximum inner product search, using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each block pair is scored with one matrix multiplication. The
full scores are never shuffled. Instead, tasks aggregate them into a histogram per query. The merged histogram locates
the bin containing the k-th best score, and the next pass subdivides that bin. A final pass emits only the few scores
in or above that bin.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.errors import SettingsError
from spend_outlook.storage import scratch_folder, temporary_folder

_SCORES_PER_BATCH = 2**20

# Sentinel score for self-matches, below the range of every histogram.
_EXCLUDED_SCORE = np.iinfo(np.int64).min

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class Tiling:
    """Rows per block and bins per histogram. These affect memory use and speed, but not the result."""

    queries: int = 16_384
    candidates: int = 8192
    bins: int = 1024

    def __post_init__(self) -> None:
        if min(self.queries, self.candidates) < 1 or self.bins < 2:
            raise SettingsError("Blocks need one row at least, and histograms two bins")

    def grid(self, n_queries: int, n_candidates: int) -> tuple[int, int]:
        """Return the number of query blocks and candidate blocks for the given row counts."""
        return math.ceil(max(n_queries, 1) / self.queries), math.ceil(
            max(n_candidates, 1) / self.candidates
        )


def best_matches(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``.

    Components are quantized (multiplied by 1024 and rounded down) so that scores are exact. Null vectors and vectors
    with a null or non-finite component are excluded.
    """
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select("vec_id", F.col("embedding").cast("array<double>"))
        .filter(F.forall("embedding", lambda x: F.abs(x) < float("inf")))
        .select(
            "vec_id",
            F.transform("embedding", lambda x: F.floor(x * 1024)).alias("vector"),
        )
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return up to ``k`` top candidates per query as query_id, rank (1-based), vec_id and score.

    Both inputs have the columns vec_id and vector, an integer array. Candidates with the query's id are excluded, and
    ties are broken by ascending id. Shorter vectors are zero-padded. Raises SettingsError if scores could exceed
    62 bits.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the minimum vector.
    Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise SettingsError("A search must ask for at least one result")
    spark = queries.sparkSession
    output_dir = scratch_folder(queries.sparkSession, "matches")
    with temporary_folder(spark, "search") as temp_dir:
        for name, df in (("queries", queries), ("candidates", candidates)):
            (
                df.filter(
                    F.col("vec_id").isNotNull()
                    & F.forall("vector", lambda x: x.isNotNull())
                )
                .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                .agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector"))
                .write.parquet(f"{temp_dir}/{name}")
            )
        queries, candidates = spark.read.parquet(
            f"{temp_dir}/queries"
        ), spark.read.parquet(f"{temp_dir}/candidates")

        # The product of the norms bounds the absolute score (Cauchy-Schwarz), which gives the initial histogram range.
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        )
        n_queries, query_norm = queries.agg(
            F.count("*"), F.coalesce(F.max(norm), F.lit(0.0))
        ).first()
        n_candidates, candidate_norm = candidates.agg(
            F.count("*"), F.coalesce(F.max(norm), F.lit(0.0))
        ).first()
        if query_norm * candidate_norm >= 2**61:
            raise SettingsError(
                "The vectors are too long for their scores to be exact; scale them down"
            )
        score_bound = F.ceil(norm * (candidate_norm * 1.000001)) + 1
        searches = queries.withColumns(
            {
                "low": -score_bound,
                "span": 2 * score_bound + 1,
                "wanted": F.lit(k).cast("long"),
            }
        )

        # Narrow each range to the bin containing the k-th score, until that bin has few scores or only ties.
        converged, n_pending, iteration = searches.limit(0), n_queries, 0
        while n_pending:
            bin_width = (
                F.call_function("div", F.col("span") - 1, F.lit(tiling.bins)) + 1
            )
            searches, grid = searches.withColumn("width", bin_width), tiling.grid(
                n_pending, n_candidates
            )
            histograms = _score_block_pairs(
                searches,
                candidates,
                grid,
                partial(_build_score_histograms, tiling.bins),
                ["vec_id", "bin", "count"],
            )
            _narrow_score_ranges(searches, histograms, k).write.parquet(
                f"{temp_dir}/ranges-{iteration}"
            )
            narrowed = spark.read.parquet(f"{temp_dir}/ranges-{iteration}")
            converged = converged.unionByName(
                narrowed.filter(F.col("is_settled")).drop("is_settled")
            )
            searches = narrowed.filter(~F.col("is_settled")).drop("is_settled")
            n_pending, iteration = searches.count(), iteration + 1

        # Spark applies the rank limit in every task before the shuffle.
        grid = tiling.grid(n_queries, n_candidates)
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        (
            _score_block_pairs(
                converged,
                candidates,
                grid,
                partial(_select_top_candidates, k),
                ["query_id", "vec_id", "score"],
            )
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
            .write.parquet(output_dir)
        )
    return spark.read.parquet(output_dir)


def _narrow_score_ranges(
    searches: DataFrame, histograms: DataFrame, k: int
) -> DataFrame:
    """Narrow each query's score range to the bin containing the lowest of its top ``wanted`` scores."""
    descending_bin_window = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    cutoff_bins = (
        histograms.groupBy("vec_id", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "above", F.sum("count").over(descending_bin_window) - F.col("count")
        )
        .join(searches.select("vec_id", "wanted"), "vec_id")
        .filter(F.col("above") < F.col("wanted"))
        .groupBy("vec_id")
        .agg(F.min(F.struct("bin", "count", "above")).alias("chosen"))
    )
    bin_offset = F.col("chosen.bin") * F.col("width")
    return searches.join(cutoff_bins, "vec_id").select(
        "vec_id",
        "vector",
        (F.col("low") + bin_offset).alias("low"),
        F.least("width", F.col("span") - bin_offset).alias("span"),
        (F.col("wanted") - F.col("chosen.above")).alias("wanted"),
        ((F.col("width") == 1) | (F.col("chosen.count") <= 2 * k)).alias("is_settled"),
    )


def _score_block_pairs(
    searches: DataFrame,
    candidates: DataFrame,
    grid: tuple[int, int],
    reduce_scores: Callable,
    columns: list[str],
) -> DataFrame:
    """Score every query block against every candidate block, using ``reduce_scores`` to produce ``columns``."""
    n_query_blocks, n_candidate_blocks = grid
    query_blocks = searches.withColumn(
        "across", F.pmod(F.hash("vec_id"), F.lit(n_query_blocks))
    ).withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(n_candidate_blocks - 1))))
    candidate_blocks = candidates.withColumn(
        "down", F.pmod(F.hash("vec_id"), F.lit(n_candidate_blocks))
    ).withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))

    def score_tile(tile_searches: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        results = [[np.empty(0, np.int64)] * len(columns)]
        if len(tile_searches) and len(tile_candidates):
            results += [
                reduce_scores(*batch)
                for batch in _iter_score_batches(
                    tile_searches, tile_candidates.sort_by("vec_id")
                )
            ]
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(*results, strict=True)], columns
        )

    tiles = query_blocks.groupBy("across", "down").cogroup(
        candidate_blocks.groupBy("across", "down")
    )
    return tiles.applyInArrow(
        score_tile, ", ".join(f"{name} BIGINT" for name in columns)
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _iter_score_batches(
    searches: pa.Table, candidates: pa.Table
) -> Iterator[tuple[Columns, np.ndarray, np.ndarray]]:
    """Yield the query columns, candidate ids and score matrix for each batch of queries."""
    left = _to_matrix(searches["vector"])
    right = _to_matrix(candidates["vector"])
    n_dims = min(left.shape[1], right.shape[1])
    left = left[:, :n_dims]
    right = right[:, :n_dims].T
    # Doubles multiply much faster than integers, and are exact as long as no sum exceeds 53 bits.
    if (
        n_dims * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
        < 2**53
    ):
        left = left.astype(float)
        right = right.astype(float)
    columns = {
        name: searches[name].to_numpy()
        for name in searches.column_names
        if name != "vector"
    }
    ids = candidates["vec_id"].to_numpy()
    batch_size = max(1, _SCORES_PER_BATCH // max(len(candidates), 1024))
    for start in range(0, len(searches), batch_size):
        batch = {
            name: column[start : start + batch_size] for name, column in columns.items()
        }
        scores = (left[start : start + batch_size] @ right).astype(np.int64)
        scores[batch["vec_id"][:, None] == ids] = _EXCLUDED_SCORE
        yield batch, ids, scores


def _build_score_histograms(
    bins: int, searches: Columns, _: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Build a histogram of each query's in-range scores, as arrays of query id, bin and count."""
    low = searches["low"]
    high = searches["low"] + searches["span"]
    in_range = (scores >= low[:, None]) & (scores < high[:, None])
    rows = np.nonzero(in_range)[0]
    flat_indices = (
        rows * bins + (scores[in_range] - low[rows]) // searches["width"][rows]
    )
    counts = np.bincount(flat_indices, minlength=len(scores) * bins).reshape(-1, bins)
    # Prune bins with at least ``wanted`` higher scores in this tile alone, since they can't contain the cutoff.
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bin_indices = np.nonzero(
        (counts > 0) & (counts_above < searches["wanted"][:, None])
    )
    return [searches["vec_id"][rows], bin_indices, counts[rows, bin_indices]]


def _select_top_candidates(
    k: int, searches: Columns, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select the scores in or above each query's cutoff bin, as arrays of query id, candidate id and score."""
    # Any number of candidates can tie at the cutoff. Ids are ascending, so only the first k ties can be in the top k.
    ties = scores == searches["low"][:, None]
    rows, cols = np.nonzero(
        (scores > searches["low"][:, None]) | ties & (ties.cumsum(axis=1) <= k)
    )
    return [searches["vec_id"][rows], ids[cols], scores[rows, cols]]
