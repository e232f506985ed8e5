"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word for the size, shingle and repetition rules: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: An odd multiplier for hashes of several words.
BASE = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def n_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z (and no other letters) in lower case."""
    return text.encode().lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, from a hash for each word."""
    n = max(0, len(hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:i + n]) * BASE
        runs ^= runs >> np.uint64(29)
    return runs


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
