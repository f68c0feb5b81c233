"""Queries that run each corpus operator on a directory of tables with production settings.

When an operator's output is as large as the corpus, the query returns a per-document digest
that can be used to compare runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.llm import (
    chat,
    credentials,
    decontamination,
    quality,
    repeats,
    sentence_pieces,
    sharding,
    simhash,
    token_files,
    web_pages,
)
from shopgauge.session import new_checkpoint_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 24
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs with parity and decoding check results."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode(_read_texts(spark, data_dir), model_path).drop("text")


def shuffled_shards(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write the documents as shuffled shards and read back each document's shard and slot."""
    sharded = sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, seed
    )
    return sharding.write_shards(
        sharded, new_checkpoint_path(spark, "shards")
    ).selectExpr(
        "doc_id",
        "BIGINT(coalesce(octet_length(text), 0)) + 8 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents and hash the remaining text."""
    removed_bytes = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return repeats.remove_duplicate_substrings(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes} AS n_bytes",
        f"{removed_bytes} AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate cluster."""
    return simhash.find_near_duplicates(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and leaked benchmark items."""
    items = decontamination.to_qa_pairs(read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_leaks(_read_texts(spark, data_dir), items).selectExpr(
        "doc_id", "contaminated", "BIGINT(size(leaks)) AS n_items", "leaks"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of high-confidence findings."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [rule.kind for rule in credentials.RULES if rule.strong]
    return credentials.find_secrets(
        _read_texts(spark, data_dir), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('filter(secrets, s -> s.strong)')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write seekable token files and read back each document's offset, token count and checksum."""
    output_dir = new_checkpoint_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_tokens(
        _read_texts(spark, data_dir),
        output_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
    )
    return token_files.read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "BIGINT(size(ids)) AS n_tokens", "ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using trusted documents as the target."""
    docs = _read_texts(spark, data_dir)
    target = quality.select_trusted_documents(
        docs, read_table(spark, data_dir, "labels")
    )
    assessed = quality.assess_quality(docs, quality.fit_log_ratios(docs, target))
    return assessed.select(*assessed.drop("text", "log_ratio").columns, "log_ratio")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return web_pages.extract_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "BIGINT(length(text)) AS n_chars"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples for each conversation from each participant's perspective."""
    return chat.build_participant_examples(read_table(spark, data_dir, "conversations"))
