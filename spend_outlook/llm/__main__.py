"""Run one corpus job and write its result as Parquet: ``python -m spend_outlook.llm JOB SOURCE OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spend_outlook.llm.articles import page_articles
from spend_outlook.llm.chats import chat_transcripts
from spend_outlook.llm.clustering import embedding_clusters
from spend_outlook.llm.fingerprints import document_fingerprints
from spend_outlook.llm.mixing import source_mix
from spend_outlook.llm.near_duplicates import near_duplicates
from spend_outlook.llm.packing import packed_pieces
from spend_outlook.llm.prefix_trie import conversation_trie
from spend_outlook.llm.quality import quality_scores
from spend_outlook.llm.repeats import repeated_passages
from spend_outlook.llm.search import best_matches
from spend_outlook.llm.suffix_tree import language_model_scores
from spend_outlook.llm.urls import url_verdicts

JOBS = {
    "best_matches": best_matches,
    "chat_transcripts": chat_transcripts,
    "conversation_trie": conversation_trie,
    "document_fingerprints": document_fingerprints,
    "embedding_clusters": embedding_clusters,
    "language_model_scores": language_model_scores,
    "near_duplicates": near_duplicates,
    "packed_pieces": packed_pieces,
    "page_articles": page_articles,
    "quality_scores": quality_scores,
    "repeated_passages": repeated_passages,
    "source_mix": source_mix,
    "url_verdicts": url_verdicts,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m spend_outlook.llm", description="Prepare a text corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "source", help="the folder that holds the tables, each as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    JOBS[args.job](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
