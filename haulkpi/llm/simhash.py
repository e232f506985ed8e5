"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint of its word shingles. Bits are dealt to the
non-zero vectors of ``radius + 1`` bits; each such vector v gives one mask, made
of the bits whose own vector has an odd product with v. For any ``radius`` bit
positions some v is orthogonal to all their vectors, so its mask leaves them out:
two fingerprints that differ in at most ``radius`` bits agree on one mask for
certain, and meet in that table.

A bucket that holds many different fingerprints is hashed again under a second
family of masks, which covers the pairs inside it just as well, and so on until
its buckets are small. Work stays in proportion to the fingerprints, nothing is
capped and no pair within the radius is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.common import free_name, lower_words
from haulkpi.llm.components import connected_components
from haulkpi.operators.storage import materialize

BITS = 64
#: Different fingerprints that are compared with each other directly.
BUCKET = 512
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined, n = b" ".join(words), len(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, n)
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, n - k + 1, BLOCK):
        a, b = starts[at:min(at + BLOCK, n - k + 1)].tolist(), ends[at + k - 1:at + k - 1 + BLOCK].tolist()
        hashes = np.frombuffer(b"".join([digest(joined[i:j], 42) for i, j in zip(a, b)]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n - k + 1).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def covering_masks(radius: int, family: int) -> list[int]:
    """Masks (as signed longs) one of which avoids any given ``radius`` bits."""
    vectors = (1 << radius + 1) - 1
    dealt = np.random.default_rng(family).permutation(BITS) % vectors + 1
    masks = [sum(1 << i for i in range(BITS) if (int(dealt[i]) & v).bit_count() & 1)
             for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]


def linked_in_bucket(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the first one it is linked with, directly or through others."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    first = np.arange(len(prints))
    while True:
        least = np.where(near, first[None, :], len(prints)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def _bucket_links(radius: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for prints, nodes in zip(batch["prints"], batch["nodes"]):
                first = linked_in_bucket(np.asarray(prints, np.int64).view(np.uint64), radius)
                linked = first != np.arange(len(first))
                a.append(nodes[linked])
                b.append(nodes[first[linked]])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}, dtype="int64")

    return links


def near_links(prints: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Edges (a, b) that connect all nodes whose fingerprints differ in at most ``radius`` bits.

    ``prints`` holds one row (node, print) for each different fingerprint. Links
    that follow from others in the same bucket are left out, so a bucket gives
    fewer edges than it has members.
    """
    found, open_, family = [], prints.withColumn("mask", F.lit(0).cast("long")), 0
    while True:
        masks = F.array(*[F.lit(m) for m in covering_masks(radius, family)])
        rows = (open_.withColumn("more", F.explode(masks))
                .select("node", "print", F.col("mask").bitwiseOR(F.col("more")).alias("mask"))
                .withColumn("key", F.col("print").bitwiseAND(F.col("mask"))))
        if family:
            rows = rows.distinct()
        sizes = rows.groupBy("mask", "key").count().filter("count > 1")
        # Spark's size estimate leaves out that explode multiplies rows: unhinted, it may broadcast them all.
        shared = materialize(rows.join(sizes.hint("merge"), ["mask", "key"]))
        small = (shared.filter(F.col("count") <= bucket).groupBy("mask", "key")
                 .agg(F.collect_list(F.struct("print", "node")).alias("m"))
                 .select(F.col("m.print").alias("prints"), F.col("m.node").alias("nodes")))
        found.append(small.mapInPandas(_bucket_links(radius), "a long, b long"))
        open_ = shared.filter(F.col("count") > bucket).select("node", "print", "mask")
        family += 1
        if open_.isEmpty():
            break
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return edges.distinct()


def simhash_groups(docs: DataFrame, *, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id",
                   text_col: str = "text", bucket: int = BUCKET) -> DataFrame:
    """(id, fingerprint long, component_id): one row per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; the
    component is the smallest id that can be reached over links, the document's own
    included. Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Rows with equal ids are treated as separate texts of one component name.
    Texts under a null id link others like any text, but cannot name a component: it is null
    where no row of the group has an id. Whole texts count, however long. An empty table gives
    no rows. Ids are integers.
    """
    prints = materialize(docs.select(F.col(id_col).cast("long").alias("id"),
                                     fingerprint_column(F.col(text_col), shingle_words).alias("print")))
    nodes = prints.groupBy("print").agg(F.min("id").alias("least"))
    parts = connected_components(near_links(nodes.select(F.col("print").alias("node"), "print"), radius, bucket))
    grouped = nodes.join(parts.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("group"))
    names = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return (prints.join(grouped.join(names, "group").select("print", "component_id"), "print")
            .select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id",
                         text_col: str = "text", bucket: int = BUCKET) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by id and text, so different texts under one id are judged each by
    itself. Rows without an id come last in their group. Of rows that repeat both id and
    text any one stays.
    """
    id_, hash_ = F.col(id_col).cast("long"), F.xxhash64(text_col)
    rows = materialize(docs.select(id_.alias("_id"), hash_.alias("_hash"), fingerprint_column(F.col(text_col), shingle_words).alias("node")))
    parts = connected_components(near_links(rows.select("node", F.col("node").alias("print")).distinct(), radius, bucket))
    texts = (rows.groupBy("node", "_id", "_hash").count().join(parts, "node", "left")
             .withColumn("group", F.coalesce("component", "node")))
    order = F.struct(F.col("_id").isNull().alias("last"), "_id", "_hash")
    firsts = texts.groupBy("group").agg(F.min(order).alias("first")).select(
        F.col("first._id").alias("first_id"), F.col("first._hash").alias("first_hash"))
    # By row and not by group, so that a large group is spread over many tasks.
    is_first = F.col("_id").eqNullSafe(F.col("first_id")) & (F.col("_hash") == F.col("first_hash"))
    judged = materialize(texts.join(firsts, is_first, "left")
                         .select("_id", "_hash", "count", F.col("first_hash").isNotNull().alias("stays")))

    key_id, key_hash = free_name(docs, "_id"), free_name(docs, "_hash")
    judged = judged.withColumnsRenamed({"_id": key_id, "_hash": key_hash})
    same = id_.eqNullSafe(F.col(key_id)) & (hash_ == F.col(key_hash))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Nearly all rows are the only ones with their id and text: they need no grouping.
    once = docs.join(judged.filter("not stays or count > 1").select(key_id, key_hash), same, "left_anti")
    repeated = judged.filter("stays and count > 1").select(key_id, key_hash)
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, same).dropDuplicates([key_id, key_hash]).select(*columns))
