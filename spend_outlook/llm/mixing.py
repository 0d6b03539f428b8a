"""Mix sources to target weights using systematic sampling.

All documents in a source share one sampling rate (expected copies): the source's target divided by its size. A prefix
sum of these rates, shifted by one random offset per source, assigns each document an interval. The document is sampled
once per integer its interval crosses, so its copy count is the rate rounded up or down. Documents are ordered by size,
which keeps each source's sampled size within one document's size of its target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outlook.errors import SettingsError
from spend_outlook.ranking import number_rows, with_preceding_sum
from spend_outlook.storage import scratch_folder

# Sampling rates are integer multiples of 1 / _FIXED_POINT_ONE, so their sums are exact regardless of aggregation order.
_FIXED_POINT_BITS = 24
_FIXED_POINT_ONE = 2**_FIXED_POINT_BITS

# Documents with the same source and size are hashed into this many buckets, each sorted independently.
_SLOTS = 256


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``share`` times the corpus size, capping each source at ``max_repeats`` times its size."""

    share: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.share >= 0 and self.max_repeats > 0):
            raise SettingsError(
                "A mix needs a share of 0 or more and a positive limit on repeats"
            )


DEFAULT_MIX = MixConfig(share=1.5, max_repeats=2)
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def source_mix(
    spark: SparkSession, data_dir: str, mix: MixConfig = DEFAULT_MIX
) -> DataFrame:
    """Return each document's sampled word count. The default mix is 150% of the corpus, with sources capped at 2x."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = plan_mix(docs, round_robin_weights(docs), mix)
    sampled_size = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )


def round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources, ordered by name with null last."""
    sources, _ = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return sources.select("source", F.lit(list(weights))[weight_index].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    mix: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return the per-document sampling plan: doc_id, source, size, source_size, target (per source) and copies.

    ``weights`` has the columns source and weight. Weights are summed per source, and sources without a positive weight
    are not sampled. If all sources reach their cap, the mix is smaller than requested. ``size`` defaults to the
    document's word count, but can be another measure, such as a token count column.

    Null is treated as a regular source. Null or empty text has size 0, and a source with only such texts is not
    sampled. Long texts are counted in full. Every row counts as a document, including duplicates and rows with a null
    id. Ties on size are broken by a seeded hash of the id, so reruns are deterministic. Other columns are ignored, and
    empty input gives empty output.
    """
    # Sampling scans its input twice, so materialize the document sizes first.
    path = scratch_folder(docs.sparkSession, "sizes")
    docs.select(
        "doc_id", "source", (_word_count() if size is None else size).alias("size")
    ).write.parquet(path)
    sampled = _sample(docs.sparkSession.read.parquet(path), weights, mix, F.col("size"))
    return sampled.select(
        "row.doc_id", "row.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    mix: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return the mixed corpus, with each row replicated by its ``plan_mix`` copy count and all columns preserved."""
    sampled = _sample(docs, weights, mix, _word_count() if size is None else size)
    return sampled.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _word_count() -> Column:
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def _sample(
    docs: DataFrame, weights: DataFrame, mix: MixConfig, size: Column
) -> DataFrame:
    """Return each document as a struct ``row``, with its sampled number of ``copies``."""
    spark = docs.sparkSession
    scratch_dir = scratch_folder(docs.sparkSession, "mix")
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(mix.seed)).alias("draw"),
    ).withColumn("slot", F.pmod("draw", F.lit(_SLOTS)))
    bucket_key = ["origin", "size", "slot"]
    keyed_docs.groupBy(*bucket_key).agg(F.count("*").alias("documents")).write.parquet(
        f"{scratch_dir}/cells"
    )
    buckets = spark.read.parquet(f"{scratch_dir}/cells")

    # Compute each source's size and weight, then derive its target size and sampling rate.
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum(F.col("weight").try_cast("decimal(28,12)")).alias("weight")
    )
    (
        buckets.groupBy("origin")
        .agg(
            F.sum(F.col("size") * F.col("documents")).alias("source_size"),
            F.collect_set("slot").alias("slots"),
        )
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0)))
        .write.parquet(f"{scratch_dir}/sources")
    )
    sources = spark.read.parquet(f"{scratch_dir}/sources")
    target = F.least(
        F.col("weight") * _size_per_weight(sources, mix),
        F.col("source_size") * float(mix.max_repeats),
    )
    targets = sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        F.coalesce(
            F.rint(F.try_divide(target, "source_size") * _FIXED_POINT_ONE).cast("long"),
            F.lit(0),
        ).alias("expected"),
        # Salt the join by slot to spread a large source's buckets across tasks.
        F.explode("slots").alias("slot"),
    )

    # Compute each source's prefix sum in two stages: across buckets, then across the documents within each bucket.
    rates = buckets.join(targets, ["origin", "slot"]).withColumn(
        "cell_length", F.col("documents") * F.col("expected")
    )
    bucket_offsets = with_preceding_sum(
        rates, "cell_length", "origin", ["size", "slot"], "cell_start"
    )
    window = (
        Window.partitionBy(*bucket_key)
        .orderBy("draw", "row.doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    random_offset = F.pmod(
        F.xxhash64("origin", F.lit(mix.seed)), F.lit(_FIXED_POINT_ONE)
    )
    start = F.col("end") - F.col("expected")
    end = F.col("end")
    return (
        keyed_docs.join(bucket_offsets, bucket_key)
        .withColumn(
            "end", random_offset + F.col("cell_start") + F.sum("expected").over(window)
        )
        .withColumn(
            "copies",
            F.shiftright(end, _FIXED_POINT_BITS)
            - F.shiftright(start, _FIXED_POINT_BITS),
        )
    )


def _size_per_weight(sources: DataFrame, mix: MixConfig) -> float:
    """Compute the target size per unit weight, redistributing capped sources' excess until no more reach their cap."""
    weight = F.col("weight")
    source_size = F.col("source_size")
    ratio, prev_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (
            weight * ratio >= source_size * float(mix.max_repeats)
        )
        capped_count, size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(source_size),
            F.sum(F.when(is_capped, source_size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)).cast("double"),
        ).first()
        if capped_count == prev_count or not uncapped_weight:
            return ratio
        ratio = max(
            ratio, (mix.share * size - mix.max_repeats * capped_size) / uncapped_weight
        )
        prev_count = capped_count
