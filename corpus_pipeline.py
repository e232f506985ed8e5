"""From raw documents to token files, in five stages.

``run(spark, data_dir)`` cleans the documents, drops near-duplicates and documents
with benchmark passages, mixes the sources and writes token ids. Each stage is a
function of (spark, docs, data_dir); its result is stored as Parquet and read back
as the next stage's documents, so a lost executor never sends work back further
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulkpi.llm import decontaminate, line_quality, mixing, simhash, token_files
from haulkpi.llm.common import documents
from haulkpi.llm.jobs import END_ID, tokenizer_file
from haulkpi.operators.storage import ensure_checkpoint_dir, fresh_path


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that aren't prose, and documents that are short, repetitive or lose too much."""
    return line_quality.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return their index, one row per document in them."""
    path = fresh_path(ensure_checkpoint_dir(spark), "token-files")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_index(spark, path)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate_benchmark),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs, root = documents(spark, data_dir), fresh_path(ensure_checkpoint_dir(spark), "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
