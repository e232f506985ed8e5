"""The corpus operators over whole tables: one ``job(spark, data_dir)`` each.

Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names; it has to exist on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.llm import byte_bpe, decontaminate, line_dedup, line_quality, mixing, passages, sharding, simhash, whitening
from haulkpi.llm import token_counts as counts
from haulkpi.llm import token_files as files
from haulkpi.llm.common import documents
from haulkpi.operators.storage import ensure_checkpoint_dir, fresh_path

SHARDS = 24
#: Token that ends a document in the token files.
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that also stand in an earlier document."""
    return passages.repeated_passages(documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; the shards' row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and group of near-duplicates."""
    groups = simhash.simhash_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the documents into token files in the session's shared folder; return their index,
    read back from the files."""
    path = fresh_path(ensure_checkpoint_dir(spark), "token-files")
    files.write_token_files(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return files.read_token_index(spark, path)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    marked = decontaminate.mark_contamination(documents(spark, data_dir), benchmark)
    return marked.select("doc_id", "overlap.n_words", "overlap.n_hit",
                         F.size("overlap.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
                         decontaminate.is_contaminated("overlap").alias("contaminated"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    mixed = mixing.mixed_sizes(documents(spark, data_dir))
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of three and more lines that occurred before."""
    return line_dedup.dedup_lines(documents(spark, data_dir))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    judged = line_quality.text_quality(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_chars", "kept")])


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 4096 tokens."""
    return counts.count_tokens(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their 16 principal axes, each with variance 1."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return whitening.whiten(vectors, components=16, scale=64, offset=1_000_000)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = F.col("ids")
    encoded = byte_bpe.encode_texts(documents(spark, data_dir), ranks).select(
        "doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), ids)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(ids, 256).alias("decoded_sha256"))
