"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents`, `labels` and `benchmark`. Each stage is materialized to the shared
directory, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.llm import (
    credentials,
    decontamination,
    quality,
    sentence_pieces,
    simhash,
)
from shopgauge.llm.queries import PIECE_MODEL, read_table, resolve_tokenizer_path
from shopgauge.session import build_session, materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-quality documents, including null and empty ones."""
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, quality.fit_log_ratios(docs, trusted_docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty documents are kept."""
    qa_pairs = decontamination.to_qa_pairs(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, qa_pairs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and adjust `n_chars` by the change in text length."""
    if "n_chars" not in docs.columns:
        return credentials.redact_secrets(docs)
    length = F.coalesce(F.length("text"), F.lit(0))
    redacted = credentials.redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with round-trip-validated token ids. Null and empty texts yield no ids."""
    return sentence_pieces.encode(docs, resolve_tokenizer_path(PIECE_MODEL)).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the token ids of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
