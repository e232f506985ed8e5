"""Byte-level BPE by queries: encoding texts to token ids and back.

A text is split by the vocabulary's pattern, and each piece starts as its bytes. A
recursive query joins neighbouring tokens with the table of merges and contracts, in
every piece at once, the leftmost pair of the lowest rank until no pair is left. An
ordered aggregation over the ids' bytes decodes them.

The queries run in an in-process DuckDB in each task. Pieces repeat all the time, so a
worker remembers the ids of those it has seen.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the published ranks expect texts to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker remembers.
REMEMBERED = 1_000_000
#: Pieces merged by one query.
TOGETHER = 50_000
#: Bytes of texts or ids that are worked on together.
BATCH_BYTES = 1 << 21
#: Bytes above which a piece contracts many pairs in each round.
LONG = 64

#: One contraction in each piece and round.
MERGE_SQL = """
WITH RECURSIVE step(word, ids) USING KEY (word) AS (
  SELECT word, ids FROM pieces
  UNION
  SELECT s.word, s.ids[:best.place - 1] || [best.id] || s.ids[best.place + 2:]
  FROM step s JOIN (
    SELECT word, min(id) AS id, arg_min(place, id * 4294967296 + place) AS place
    FROM (SELECT word, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, generate_subscripts(ids[2:], 1) AS place FROM step)
    JOIN merges ON pair = a * 4294967296 + b
    GROUP BY word) best ON s.word = best.word)
SELECT ids FROM step ORDER BY word
"""

#: All pairs of the lowest rank in each piece and round, every second one where they overlap. Tokens
#: that might make a pair of a lower rank than their own (``alone``) are made one at a time.
MERGE_LONG_SQL = """
WITH RECURSIVE step(word, ids) USING KEY (word) AS (
  SELECT word, ids FROM pieces
  UNION
  SELECT word, list(id ORDER BY place) FILTER (NOT gone) FROM (
    SELECT word, place, CASE WHEN taken THEN best ELSE id END AS id, lag(taken, 1, false) OVER places AS gone FROM (
      SELECT *, merged IS NOT DISTINCT FROM best AND CASE WHEN alone THEN place = first ELSE
        (place - coalesce(max(place) FILTER (merged IS DISTINCT FROM best) OVER places, 0)) % 2 = 1 END AS taken
      FROM (
        SELECT *, min(merged) OVER word AS best, arg_min(place, merged * 4294967296 + place) OVER word AS first
        FROM (
          SELECT word, place, a AS id, merges.id AS merged, alone
          FROM (SELECT word, unnest(ids) AS a, unnest(ids[2:] || [NULL]) AS b, generate_subscripts(ids, 1) AS place FROM step)
          LEFT JOIN merges ON pair = a * 4294967296 + b)
        WINDOW word AS (PARTITION BY word))
      WHERE best IS NOT NULL
      WINDOW places AS (PARTITION BY word ORDER BY place))
    WINDOW places AS (PARTITION BY word ORDER BY place))
  GROUP BY word)
SELECT ids FROM step ORDER BY word
"""

DECODE_SQL = """
SELECT text, string_agg(bytes, '' ORDER BY place) AS decoded FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: a token's bytes in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """(pair, id, alone) for every two tokens that together are a token."""
    a, b, merged = np.array([(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                             if t[:i] in ranks and t[i:] in ranks], np.int64).reshape(-1, 3).T
    least = np.full(max(ranks.values()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, a, merged)
    np.minimum.at(least, b, merged)
    return pa.table({"pair": a << 32 | b, "id": merged, "alone": least[merged] < merged})


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes, special tokens' strings as ordinary text."""

    def __init__(self, path: str, pattern: str = PATTERN, remembered: int = REMEMBERED):
        self.ranks, self.split = read_ranks(path), regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.remembered, self.known = remembered, {}
        self.duck = duckdb.connect(config={"threads": 1})
        # A token's bytes as characters of the same numbers, as strings can be put together in order.
        vocabulary = pa.table({"id": list(self.ranks.values()), "bytes": [t.decode("latin-1") for t in self.ranks]})
        for name, table in (("merges", merge_table(self.ranks)), ("vocabulary", vocabulary)):
            self.duck.register("given", table)
            self.duck.execute(f"CREATE TABLE {name} AS SELECT * FROM given")

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self.duck.register(name, table)
        found = self.duck.sql(sql).to_arrow_table()
        for name in tables:
            self.duck.unregister(name)
        return found

    def merge(self, pieces: list[bytes], sql: str = MERGE_SQL) -> list[bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit integers."""
        ends = np.cumsum([0, *map(len, pieces)])
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        table = pa.table({"word": np.arange(len(pieces)), "ids": pa.LargeListArray.from_arrays(ends, ids)})
        merged = self._query(sql, pieces=table)["ids"].combine_chunks()
        raw, cuts = np.asarray(merged.flatten()).astype("<u4").tobytes(), np.cumsum([0, *merged.value_lengths().to_pylist()]) * 4
        return [raw[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces. Tokens of the vocabulary are their own id."""
        short, long = [], []
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                (short if len(raw) <= LONG else long).append((piece, raw))
        for some, sql in ((short, MERGE_SQL), (long, MERGE_LONG_SQL)):
            for at in range(0, len(some), TOGETHER):
                names, raws = zip(*some[at:at + TOGETHER])
                self.known.update(zip(names, self.merge(list(raws), sql)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = list(map(self.split, texts))
        now = set().union(*split)
        new = now.difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.known = {piece: self.known[piece] for piece in now.difference(new)}
        self.learn(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for. Ids outside the vocabulary have none."""
        lengths = [len(ids) // 4 for ids in encoded]
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64)
        tokens = pa.table({"text": np.repeat(np.arange(len(encoded)), lengths), "place": np.arange(len(ids)), "id": ids})
        found = self._query(DECODE_SQL, tokens=tokens)
        decoded = dict(zip(found["text"].to_pylist(), found["decoded"].to_pylist()))
        return [decoded.get(i, "").encode("latin-1") for i in range(len(encoded))]


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """One coder for all tasks of a Python process."""
    return ByteBpe(path)


def _map_column(df: DataFrame, column: str, result: T.StructField, of_batch) -> DataFrame:
    """``df`` with ``column`` replaced by ``result``, worked out for some values at a time."""
    schema = T.StructType([result if f.name == column else f for f in df.schema.fields])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(column)
            before = np.cumsum(pc.binary_length(batch.column(place)).to_numpy(zero_copy_only=False)) // BATCH_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                columns = batch.slice(a, b - a).columns
                columns[place] = pa.array(of_batch(columns[place].to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.mapInArrow(convert, schema)


def encode_texts(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) for every row: the token ids of the whole text as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids; rows that repeat are encoded like any other, and an empty table
    gives an empty result. Texts may be of any length. The file of ranks must be there on every executor.
    """
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("ids"))
    return _map_column(texts, "ids", T.StructField("ids", T.BinaryType()), lambda t: byte_bpe(ranks_path).encode(t))


def decode_ids(encoded: DataFrame, ranks_path: str, *, ids_col: str = "ids") -> DataFrame:
    """The rows of :func:`encode_texts` with each text's bytes in place of its ids."""
    ids = encoded.withColumn(ids_col, F.coalesce(ids_col, F.lit(b"")))
    return _map_column(ids, ids_col, T.StructField(ids_col, T.BinaryType()), lambda i: byte_bpe(ranks_path).decode(i))
