"""Benchmark passages inside documents, by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and each window is a
set of word shingles. A document contains a window only if it contains all of its
shingles, so with the shingles ordered by rarity in the corpus the first one is a
sufficient prefix: a place in a document is a candidate only where it holds the rarest
shingle of some window. The shingle's place in the window says where the occurrence
would begin, the window's length where it would end; both must lie inside the
document, and then the words between are compared exactly.

Rarity is counted over all documents. The benchmark is small next to the corpus but
may grow, so its windows are sent out in blocks of a fixed size and the documents
pass through one block after the other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.common import free_name, run_hashes, word_hashes
from haulkpi.operators.stack import union_all
from haulkpi.operators.storage import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: Bytes of benchmark text sent out at a time.
BLOCK_BYTES = 4 << 20
#: Letters and digits of ASCII in lower case, every other ASCII character as a blank.
FOLD = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c > 0x7F else c + 32 if 0x41 <= c <= 0x5A else 32
             for c in range(256))

#: The same words as a pattern.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

OVERLAP = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<array<int>>>"


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters and digits, A-Z in lower case."""
    return text.encode().translate(FOLD).split() if text else []


class Windows:
    """The different windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        found: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = plain_words(text)
            for i in range(max(1, len(words) - size + 1) if words else 0):
                found[b" ".join(words[i:i + size])].add(item)
        self.text, self.items = list(found), [sorted(i) for i in found.values()]
        self.length = np.array([t.count(b" ") + 1 for t in self.text], np.int64)
        hashed = [word_hashes(t.split()) for t in self.text]
        #: For each window its shingles; a window shorter than a shingle is one itself.
        self.shingles = [run_hashes(h, min(SHINGLE_WORDS, len(h))) for h in hashed]
        self.sizes = sorted({min(SHINGLE_WORDS, n) for n in self.length.tolist()})

    def choose_rarest(self, counts: dict[int, int]) -> None:
        """Index every window by the shingle that the corpus has least often."""
        rarest = [min((counts.get(h, 0), h, i) for i, h in enumerate(s.tolist())) for s in self.shingles]
        order = np.argsort(np.array([h for _, h, _ in rarest], np.uint64), kind="stable")
        self.key = np.array([h for _, h, _ in rarest], np.uint64)[order]
        self.before = np.array([i for _, _, i in rarest], np.int64)[order]
        self.length = self.length[order]
        self.text, self.items = ([x[i] for i in order] for x in (self.text, self.items))
        self.shingles = []

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words that are windows, and the items these belong to."""
        spans, items, hashes = [], set(), word_hashes(words)
        for size in self.sizes:
            here = run_hashes(hashes, size)
            first, last = (np.searchsorted(self.key, here, side) for side in ("left", "right"))
            for at in np.flatnonzero(last > first).tolist():
                for w in range(first[at], last[at]):
                    start, end = at - self.before[w], at - self.before[w] + self.length[w]
                    if start >= 0 and end <= len(words) and b" ".join(words[start:end]) == self.text[w]:
                        spans.append((int(start), int(end)))
                        items.update(self.items[w])
        return spans, items


def corpus_counts(docs: DataFrame, text_col: str, windows: Windows) -> dict[int, int]:
    """How often each shingle of the windows occurs in the documents."""
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *windows.shingles]))
    shared, sizes = docs.sparkSession.sparkContext.broadcast(wanted), windows.sizes

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = shared.value, np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                hashes = word_hashes(plain_words(text))
                for size in sizes:
                    here = run_hashes(hashes, size)
                    at = np.searchsorted(known, here)
                    np.add.at(total, at[known[np.minimum(at, len(known) - 1)] == here], 1)
        seen = np.flatnonzero(total[:len(known)])
        yield pd.DataFrame({"shingle": known[seen].view(np.int64), "n": total[seen]})

    if not len(wanted):
        return {}
    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "shingle long, n long")
    # One row for each shingle of the block at most.
    return {r["shingle"] % 2 ** 64: r["n"] for r in counts.groupBy("shingle").agg(F.sum("n").alias("n")).collect()}


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def mark_contamination(docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS,
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       result_col: str = "overlap", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``result_col`` of n_words, n_hit, items and spans.

    ``spans`` are the merged stretches of words inside any occurrence of a benchmark
    window as (start, end) word numbers, ``n_hit`` the words in them and ``items`` the
    ids, as sorted strings, of the items these windows belong to. Null texts have no
    words; items without words (or without an id) match nothing; items with equal ids
    count once. Every row is judged by itself, so repeated ids are no problem. Texts may be
    of any length; without documents there are no rows, without items no hits. An existing column
    ``result_col`` is replaced.
    """
    docs, text = docs.drop(result_col), F.col(text_col)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    items = items.distinct()  # equal rows would all fall into one block
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes

    def marker(block: int):
        # About block_bytes of text, whatever the size of the benchmark.
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = Windows([(r["item"], r["text"]) for r in part], window_words)
        windows.choose_rarest(corpus_counts(docs, text_col, windows))
        return _marker(docs.sparkSession.sparkContext.broadcast(windows))

    if blocks == 1:
        return docs.withColumn(result_col, marker(0)(text))
    # What a block finds in a text is kept under two hashes of it; the texts themselves stay where they are.
    one, two, hit = (free_name(docs, name) for name in ("_one", "_two", "_hit"))
    hashes = [F.xxhash64(text).alias(one), F.xxhash64(F.lit(1), text).alias(two)]
    found = [materialize(docs.select(*hashes, marker(block)(text).alias("o")).filter("o.n_hit > 0").distinct())
             for block in range(blocks)]
    together = F.udf(_together, OVERLAP)
    hits = union_all(found).groupBy(one, two).agg(F.collect_list("o").alias(hit)).select(  # one for each block at most
        one, two, together(hit).alias(hit))
    joined = docs.select("*", *hashes).join(hits, [one, two], "left")
    none = F.struct(F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0)).cast("long").alias("n_words"),
                    F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"),
                    F.array().cast("array<array<int>>").alias("spans"))
    return joined.withColumn(result_col, F.coalesce(hit, none)).select(*docs.columns, result_col)


def _overlap(n_words: int, spans: list[tuple[int, int]], items: set[str]) -> tuple:
    spans = merge_spans(spans)
    return n_words, sum(b - a for a, b in spans), sorted(items), [list(s) for s in spans]


def _marker(windows):
    @F.pandas_udf(OVERLAP)
    def mark(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for words in map(plain_words, texts):
                rows.append(_overlap(len(words), *windows.value.find(words)))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return mark


def _together(parts):
    """One overlap from those of several blocks of the benchmark."""
    return _overlap(parts[0]["n_words"], [tuple(s) for p in parts for s in p["spans"]],
                    {item for p in parts for item in p["items"]})


def is_contaminated(overlap: str, percent: int = 5):
    """Whether at least ``percent`` of a document's words lie in benchmark passages."""
    hit = F.col(f"{overlap}.n_hit")
    return (hit > 0) & (hit * 100 >= F.col(f"{overlap}.n_words") * percent)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, percent: int = 5, **options) -> DataFrame:
    """``docs`` without the contaminated ones, with the columns it has."""
    name = free_name(docs, "_overlap")
    marked = mark_contamination(docs, benchmark, result_col=name, **options)
    return marked.filter(~is_contaminated(name, percent)).drop(name)
