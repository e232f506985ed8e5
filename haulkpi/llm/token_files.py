"""Token ids of a corpus in compressed binary form.

Documents are range-partitioned and sorted by id, so their ids follow each other
in one stream. The stream is cut into blocks of 128 ids (patched frame of
reference): a block stores its smallest id, the differences to it packed at a
width that fits most of them, and a list of exceptions with the high bits of the
few that need more. Block starts are indexed, so any range of ids can be read
without unpacking what lies before it.

The files are Parquet: a row is a chunk of whole documents with their ids and
lengths, the block index and the packed bytes. Spark's writer commits them, so a
lost executor leaves neither gaps nor repeats.
"""

from __future__ import annotations

import string
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulkpi.llm.common import shuffle_partitions

BLOCK = 128
#: Share of a block's ids that its width must fit.
PERCENTILE = 90
#: Ids after which a chunk ends (with the document that reaches it).
CHUNK_IDS = 1 << 18
#: Different words, and different runs of letters, whose ids a Python process remembers.
REMEMBERED = 1_000_000
#: Words of letters encoded as one text.
TOGETHER = 30
#: How the tokenizer marks the last token of a word.
WORD_END = "</w>"
#: Symbols that are split off the end of a word before it is looked up. Not the apostrophe, which the
#: tokenizer joins with letters behind it.
MARKS = string.punctuation.replace("'", "")
#: Characters of text that are split into words at a time.
BATCH_CHARS = 1 << 21

#: A chunk's ids once packed: for each block its smallest id, width, first byte and first exception.
PACKED = ("least array<long>, width array<int>, block_start array<int>, exception_start array<int>, blocks binary, "
          "exception_place binary, exception_high binary")
CHUNK_SCHEMA = f"part int, chunk int, first_id_at long, n_ids long, doc_ids array<long>, doc_lengths array<long>, {PACKED}"


def bit_widths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack_bits(rows: np.ndarray, width: int) -> np.ndarray:
    """Blocks of values packed at ``width`` bits, lowest bits first: one row of 16 x width bytes each."""
    columns, words = rows.T.astype(np.uint64), np.zeros((2 * width, len(rows)), np.uint64)
    for i in range(BLOCK):
        word, bit = divmod(i * width, 64)
        words[word] |= columns[i] << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= columns[i] >> np.uint64(64 - bit)
    return np.ascontiguousarray(words.T, "<u8").view(np.uint8)


def unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(np.ascontiguousarray(packed).view("<u8").T)
    columns, mask = np.empty((BLOCK, len(packed)), np.uint32), np.uint64((1 << width) - 1)
    for i in range(BLOCK):
        word, bit = divmod(i * width, 64)
        value = words[word] >> np.uint64(bit)
        if bit + width > 64:
            value = value | words[word + 1] << np.uint64(64 - bit)
        columns[i] = value & mask
    return columns.T


def pack_ids(ids: np.ndarray) -> dict:
    """The fields of ``PACKED`` for a run of ids below 2**32."""
    rows = np.concatenate((ids, np.repeat(ids[-1:], -len(ids) % BLOCK))).astype(np.uint32).reshape(-1, BLOCK)
    least = rows.min(axis=1, initial=np.uint32(2 ** 32 - 1))
    above = rows - least[:, None]
    need = bit_widths(above)
    width = np.sort(need, axis=1)[:, BLOCK * PERCENTILE // 100].astype(np.int64)
    sizes = width * BLOCK // 8
    starts = np.cumsum(sizes) - sizes
    blocks = np.empty(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        blocks[starts[at][:, None] + np.arange(16 * w)] = pack_bits(above[at] & np.uint32((1 << w) - 1), w)
    block, place = np.nonzero(need > width[:, None])
    high = above[block, place] >> width[block].astype(np.uint32)
    high = high.astype("<u1" if not len(high) or high.max() < 1 << 8 else "<u2" if high.max() < 1 << 16 else "<u4")
    return {"least": least, "width": width, "block_start": starts,
            "exception_start": np.searchsorted(block, np.arange(len(rows))), "blocks": blocks.tobytes(),
            "exception_place": place.astype(np.uint8).tobytes(), "exception_high": high.tobytes()}


def unpack_ids(packed: dict, first: int, last: int) -> np.ndarray:
    """Ids number ``first`` to ``last - 1`` of a packed run; only their blocks are unpacked."""
    if last <= first:
        return np.zeros(0, np.uint32)
    a, b = first // BLOCK, -(-last // BLOCK)
    least, width, starts = (np.asarray(packed[k], np.int64)[a:b] for k in ("least", "width", "block_start"))
    raw, out = np.frombuffer(packed["blocks"], np.uint8), np.zeros((b - a, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        out[at] = unpack_bits(raw[starts[at][:, None] + np.arange(16 * w)], w)
    place = np.frombuffer(packed["exception_place"], np.uint8)
    high = np.frombuffer(packed["exception_high"], f"<u{len(packed['exception_high']) // max(1, len(place)) or 1}")
    bounds = np.append(np.asarray(packed["exception_start"], np.int64), len(place))[a:b + 1]
    block = np.repeat(np.arange(b - a), np.diff(bounds))
    mine = slice(bounds[0], bounds[-1])
    out[block, place[mine]] |= high[mine].astype(np.uint32) << width[block].astype(np.uint32)
    out += least[:, None].astype(np.uint32)
    return out.reshape(-1)[first - a * BLOCK:last - a * BLOCK]


def _parts(word: str) -> tuple[str, str]:
    """A word of letters in lower case and the marks behind it; other words stay whole.

    So do words with a letter that the tokenizer takes apart into a letter and an accent,
    as the accent would join the marks behind it.
    """
    head = word.rstrip(MARKS)
    if head.isascii():
        return (head.lower(), word[len(head):]) if head.isalpha() or not head else (word, "")
    return (head, word[len(head):]) if unicodedata.normalize("NFC", head).lower().isalpha() else (word, "")


class WordEncoder:
    """Encodes texts by encoding each different word once.

    For tokenizers that lower-case, drop white space and keep letters apart from
    other characters: no token then reaches over a blank, and the ids of a word
    don't depend on its neighbours.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered, self.known, self.parts = remembered, {}, {"": b""}
        self.ends_word = np.array([self.tokenizer.id_to_token(i).endswith(WORD_END)
                                   for i in range(self.tokenizer.get_vocab_size())])
        self.raw_ids = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def learn(self, words: set[str]) -> None:
        """Letters share their ids with their lower-case form, and marks behind them are tokens of their own."""
        plain = [w for w in words if w.isascii() and w.isalpha()]
        heads = " ".join(plain).lower().split()
        split = [(w, *_parts(w)) for w in words.difference(plain)]
        wanted = {head for _, head, _ in split}.union(heads, [marks for *_, marks in split])
        new = wanted.difference(self.parts)
        if len(self.parts) + len(new) > self.remembered:
            self.parts, new = {"": b""}, wanted.difference([""])
        self._encode_parts(new)
        self.known.update(zip(plain, map(self.parts.__getitem__, heads)))
        self.known.update((w, self.parts[head] + self.parts[marks]) for w, head, marks in split)

    def _encode_parts(self, new: set[str]) -> None:
        # Plain letters in lower case are one piece to the tokenizer, so its model takes them as they are.
        tokenize, raw = self.tokenizer.model.tokenize, self.raw_ids
        plain = [w for w in new if w.isascii() and w.isalpha() and w.islower()]
        self.parts.update((w, b"".join([raw[t.id] for t in tokenize(w)])) for w in plain)
        others = new.difference(plain)
        letters = [w for w in others if w.isalpha()]
        groups = [letters[at:at + TOGETHER] for at in range(0, len(letters), TOGETHER)]
        for together, e in zip(groups, self.tokenizer.encode_batch_fast(list(map(" ".join, groups)), add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(together):  # else some letter became more than letters in lower case
                some, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.parts.update((w, some[a:b]) for w, a, b in zip(together, cuts, cuts[1:]))
        rest = list(others.difference(self.parts))
        got = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.parts.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, got))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.known, new = {}, set().union(*split)
        self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, with the words it has learned."""
    return WordEncoder(path)


def batches_of_text(docs: Iterator[tuple], chars: int = BATCH_CHARS) -> Iterator[list[tuple]]:
    """(id, text) pairs in lists that end once they hold ``chars`` characters."""
    batch, n = [], 0
    for doc, text in docs:
        batch.append((doc, text or ""))
        n += len(text or "")
        if n >= chars:
            yield batch
            batch, n = [], 0
    if batch:
        yield batch


def _chunks(tokenizer_path: str, end_id: int, id_col: str, text_col: str):
    def chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        part, number, start, docs, parts, n = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def row() -> pd.DataFrame:
            packed = pack_ids(np.frombuffer(b"".join(parts), "<u4"))
            return pd.DataFrame([{"part": part, "chunk": number, "first_id_at": start, "n_ids": n, "doc_ids": docs,
                                  "doc_lengths": [len(p) // 4 for p in parts], **packed}])

        rows = ((None if pd.isna(doc) else int(doc), text)
                for batch in batches for doc, text in zip(batch[id_col].astype(object), batch[text_col]))
        for texts in batches_of_text(rows):
            for (doc, _), ids in zip(texts, encoder.encode([t for _, t in texts])):
                docs.append(doc)
                parts.append(ids + end)
                n += len(parts[-1]) // 4
                if n >= CHUNK_IDS:
                    yield row()
                    number, start, docs, parts, n = number + 1, start + n, [], [], 0
        if docs:
            yield row()

    return chunk


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, *, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode whole texts, end each with ``end_id`` and write them in ascending id order to ``path``.

    ``path`` must be new. Null and empty texts give the end id alone. Null ids come
    first; rows that repeat an id follow each other, ordered by a hash of the text. An empty table
    gives a table of files without chunks. The tokenizer file must be there on every
    executor and fit ``WordEncoder``.
    """
    parts = shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text"), F.octet_length("text")]  # also deals out rows that repeat one id
    ordered = texts.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered.mapInPandas(_chunks(tokenizer_path, end_id, "id", "text"), CHUNK_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for c in batch.itertuples():
            lengths = np.asarray(c.doc_lengths, np.int64)
            ends = np.cumsum(lengths)
            ids = unpack_ids(c._asdict(), 0, c.n_ids).astype("<u4")
            sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(d) else int(d) for d in c.doc_ids], "Int64"),
                                "start": c.first_start + ends - lengths, "n_tokens": lengths, "ids_crc32": sums})


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the token files, from the
    unpacked ids. ``start`` counts the ids of all documents before it."""
    chunks = spark.read.parquet(path)
    # One row per partition written, whatever the size of the corpus.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = (chunks.join(F.broadcast(offsets), "part")
              .withColumn("first_start", F.col("offset") + F.col("first_id_at")))
    return placed.mapInPandas(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
