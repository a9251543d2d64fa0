"""Corpus jobs over a folder of Parquet tables: each takes ``(spark, folder)`` and returns one row per document or vector."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, language_id, piece_tokens, repeated_bytes, repeated_lines, repeated_passages, sequence_packing, similar_documents, similar_vectors, suffix_tree_lm, token_files
from salesmart.session import checkpoint_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(parts: int, part: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every text, by a network fitted on four fifths of the labelled ones."""
    docs = documents(spark, folder)
    network = language_id.train(docs.filter(~_held_out(5, 0)))
    return language_id.identify_languages(docs, network, keep=(_held_out(5, 0).alias("held_out"),))


def piece_encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every text and the text decoded from them, as digests."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_tokens.encode_documents(documents(spark, folder), model)
    return coded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without passages of 35 words or more that occur elsewhere, as a digest."""
    kept = repeated_passages.remove_repeated_passages(documents(spark, folder), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without lines that three or more documents hold, except in the last of them, as a digest."""
    kept = repeated_lines.remove_repeated_lines(documents(spark, folder), 20, 3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every text's token ids as flat binary files to shared storage and report each document from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    parts = token_files.write_token_files(documents(spark, folder), path, out, end_id=2)
    return token_files.read_token_files(spark, out, parts)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without strings of 50 bytes or more that an earlier document has, as a digest."""
    kept = repeated_bytes.remove_repeated_bytes(documents(spark, folder), 50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return similar_vectors.link_similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.95)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text by a suffix tree fitted on six sevenths of them."""
    return suffix_tree_lm.score_documents(documents(spark, folder).withColumn("held_out", _held_out(7, 2)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles are similar by 85 % or more."""
    return similar_documents.group_similar_documents(documents(spark, folder), 4, 85)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with their scores."""
    return decontamination.find_benchmark_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every text's tokens in sequences of 2,048, each piece with its place and a checksum of its ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = sequence_packing.pack_examples(documents(spark, folder), path, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
