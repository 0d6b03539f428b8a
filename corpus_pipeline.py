"""Five-stage pipeline from raw documents to packed training sequences.

Usage: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except the
last preserves the ``documents`` schema, including any extra columns. All stages accept empty input and process texts
of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.llm.mixing import DEFAULT_MIX, mix_sources, round_robin_weights
from spend_outlook.llm.near_duplicates import drop_near_duplicates
from spend_outlook.llm.packing import DEFAULT_VOCABULARY, pack_documents
from spend_outlook.llm.quality import drop_low_quality, train_quality_model
from spend_outlook.llm.repeats import PASSAGE_BYTES, remove_repeats
from spend_outlook.storage import scratch_folder, temporary_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Null text is scored as an empty string. Duplicate rows, and rows with tied scores, are kept or dropped together. If
    there are no labels, all documents are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_low_quality(docs, train_quality_model(docs, labels))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Rows with no words or a null id are always kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence by id, and drop documents that become blank.

    Null and short texts are unchanged. Rows with the same id and text are treated as one document.
    """
    return remove_repeats(docs, PASSAGE_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep the original document id.

    A null source is treated as its own source, null text counts as zero words, and each row is sampled individually.
    Ties in size are broken by a seeded hash of the id.
    """
    return mix_sources(docs, round_robin_weights(docs), DEFAULT_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens.

    Every row is packed, including duplicates. Null or empty text produces only the end-of-document token. Ties in
    chunk length are broken by a seeded hash.
    """
    return pack_documents(docs, DEFAULT_VOCABULARY)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences.

    Each stage's output is written to shared storage as Parquet and read back by the next stage. The final result is
    written to ``output`` if given, which must not already exist. Intermediate results are deleted at the end.
    """
    output = output or scratch_folder(spark, "sequences")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with temporary_folder(spark, "corpus") as work_dir:
        paths = [*(f"{work_dir}/{name}" for name, _ in STAGES[:-1]), output]
        for (_, stage), path in zip(STAGES, paths, strict=True):
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    run(
        SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate(),
        args.source,
        args.output,
    )
