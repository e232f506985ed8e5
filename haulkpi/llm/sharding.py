"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of slots. Every shard owns several of them (its
virtual nodes) and a row belongs to the first virtual node clockwise from the
slot its key hashes to. A shard takes no more than its capacity: rows beyond it
continue clockwise to the next virtual node whose shard has room. All shards
first serve their own rows, so only the excess of overfull shards moves.

Rows are counted per ring slot, each slot in a few pieces so that rows with one
very common key don't meet in one task. Where each piece's rows go is worked out
from those counts alone (a fixed number of them, however large the table) and
joined back to the rows, numbered inside their piece.
"""

from __future__ import annotations

import bisect
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.llm.common import free_name
from haulkpi.operators.storage import materialize

RING_BITS = 12
#: Pieces of a ring slot, by a hash of the whole row.
PIECE_BITS = 4


def ring_owners(spark, shards: int, virtual_nodes: int, ring_bits: int = RING_BITS) -> list[int]:
    """The virtual nodes in clockwise order, each as (ring slot, shard)."""
    nodes = (spark.range(shards * virtual_nodes)
             .select(F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard"),
                     F.shiftrightunsigned(F.xxhash64(F.lit("node"), "id"), 64 - ring_bits).alias("at")))
    return sorted((r["at"], r["shard"]) for r in nodes.collect())


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows each shard may hold: the even share (differing by one at most) plus ``slack`` of it."""
    even, left = divmod(rows, shards)
    return [math.ceil((even + (s < left)) * (1 + slack)) for s in range(shards)]


def place(counts: dict[int, int], nodes: list[tuple[int, int]], room: list[int]) -> list[tuple]:
    """Where the rows of every piece go; its number is that of its ring slot and PIECE_BITS more.

    Returns (piece, first row, row after the last, shard, shard position of the first row).
    In step k each piece offers what it has left to the k-th virtual node clockwise.
    """
    room, filled = list(room), [0] * len(room)
    at = [n[0] for n in nodes]
    waiting = [(piece, bisect.bisect_left(at, piece >> PIECE_BITS), 0, n) for piece, n in sorted(counts.items())]
    placed = []
    while waiting:
        left = []
        for piece, node, done, n in waiting:
            shard = nodes[node % len(nodes)][1]
            take = min(n - done, room[shard] - filled[shard])
            if take:
                placed.append((piece, done, done + take, shard, filled[shard]))
                filled[shard] += take
            if done + take < n:
                left.append((piece, node + 1, done + take, n))
        waiting = left
    return placed


def assign_shards(df: DataFrame, shards: int, *, key: str = "doc_id", virtual_nodes: int = 64,
                  slack: float = 0.0, ring_bits: int = RING_BITS) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... inside each shard).

    With ``slack`` 0 the shards' row counts differ by one at most; a larger slack
    moves fewer rows when the table or the number of shards changes. The result
    depends on the rows alone, not on their order or partitions. Rows with equal
    keys, null included, start at the same place on the ring and may part where a
    shard is full. An empty table stays empty. A column of ``df`` named ``shard``
    or ``slot`` is replaced. Carry long columns (texts) past this operator by
    joining them afterwards: the rows given here are stored once and shuffled.
    """
    if shards < 1 or virtual_nodes < 1:
        raise ValueError("shards and virtual_nodes must be at least 1")
    spark = df.sparkSession
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    piece, nth, hashed = (free_name(df, c) for c in ("_piece", "_nth", "_hash"))
    rows = df.withColumn(hashed, F.xxhash64(*[F.col(c) for c in kept]))
    rows = materialize(rows.withColumn(piece, F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(F.lit("row"), F.col(key)), 64 - ring_bits), PIECE_BITS)
        + F.shiftrightunsigned(hashed, 64 - PIECE_BITS)))
    counts = {r[0]: r[1] for r in rows.groupBy(piece).count().collect()}
    plan = place(counts, ring_owners(spark, shards, virtual_nodes, ring_bits),
                 capacities(sum(counts.values()), shards, slack))
    moves = spark.createDataFrame(
        plan, "_at long, _from long, _to long, shard int, _first long")
    order = Window.partitionBy(piece).orderBy(hashed, *[F.col(c) for c in kept])
    numbered = rows.withColumn(nth, F.row_number().over(order) - 1)
    # One row per piece and shard that serves it: bounded by the ring, not by the table.
    joined = numbered.join(F.broadcast(moves), (numbered[piece] == moves["_at"])
                           & (numbered[nth] >= moves["_from"]) & (numbered[nth] < moves["_to"]))
    return joined.select(*[numbered[c] for c in kept], moves["shard"],
                         (moves["_first"] + numbered[nth] - moves["_from"]).alias("slot"))
