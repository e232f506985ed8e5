"""Passages that documents share, small changes included, by collinear chaining.

1. Every text is cut into k-mers of words; of each run of ``SPREAD`` k-mers the one
   with the smallest hash is a seed. Two texts that share ``K + SPREAD - 1`` words in
   a row share a seed there. A passage of 50 words that agrees in 80 % of its
   five-word shingles has at most one changed word in 45, and so such a run.
2. A document is paired with the earliest one that holds the same seed, and with the
   earliest that holds the same two seeds in a row: it may share a whole passage with a
   later document than those that hold its parts. That gives a few pairs per seed at
   most, however many documents share it.
3. All seeds that a pair shares are matched and chained in order: each match looks up the best
   chain that ends before it in both texts, less a cost for the gap, in a Fenwick tree.
4. Chains are aligned on the words around them: matches grow into blocks of equal
   words, more blocks are looked for past the changed words between and beyond them,
   and a passage takes in as many blocks as it can while it stays similar enough.
5. A document's overlapping passages are merged. Where they cover ``min_words`` words in
   a row, the text there occurred before, even if its parts come from different documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.common import BASE, lower_words, run_hashes, word_hashes
from haulkpi.operators.storage import materialize

K = 12
SPREAD = 12
SHINGLE = 5
#: Gap between two matches, in words, that costs as much as a match gains.
GAP = 64


#: Words of a text that are sent to a comparison together.
PAGE = 1024


def seeds(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of the text's seeds."""
    n = len(words) - K + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kmers = run_hashes(word_hashes(words), K)
    windows = np.lib.stride_tricks.sliding_window_view(kmers, min(SPREAD, n))
    at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    # Where a few words repeat over and over, all seeds are equal: number them from where that begins.
    found, i = kmers[at], np.arange(len(at))
    begins = np.append(True, found[1:] != found[:-1])
    nth = (at - at[np.maximum.accumulate(np.where(begins, i, 0))]) // SPREAD
    kept = begins | np.append(True, nth[1:] != nth[:-1])
    return (found ^ nth.astype(np.uint64) * BASE)[kept].view(np.int64), at[kept]


def _seed_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            found = [seeds(lower_words(t)) for t in part["text"]]
            yield pd.DataFrame({"seed": np.concatenate([s for s, _ in found]),
                                "doc": np.repeat(part["doc"].to_numpy(), [len(s) for s, _ in found]),
                                "at": np.concatenate([p for _, p in found]).astype(np.int32)})


class BestBefore:
    """Fenwick tree for the largest (value, item) at any place before a given one."""

    def __init__(self, size: int):
        self.tree = [(0.0, -1)] * (size + 1)

    def put(self, place: int, value: float, item: int) -> None:
        place += 1
        while place < len(self.tree):
            self.tree[place] = max(self.tree[place], (value, item))
            place += place & -place

    def best(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place:
            found = max(found, self.tree[place])
            place -= place & -place
        return found


def chains(matches: list[tuple[int, int]], gap: int = GAP) -> list[list[tuple[int, int]]]:
    """Matches (word here, word there) dealt into chains that ascend in both texts, best first.

    A match adds 1 to a chain and each word between two matches, as the mean of both
    texts, takes off 1 / gap; a match begins a new chain where joining one gains nothing.
    """
    matches = sorted(matches)
    places = {y: i for i, y in enumerate(sorted({y for _, y in matches}))}
    tree, score, before, waiting = BestBefore(len(places)), [], [], []
    for i, (x, y) in enumerate(matches):
        if i and matches[i - 1][0] < x:  # a match may only follow one that begins earlier in both texts
            for j in waiting:
                tree.put(places[matches[j][1]], score[j] + sum(matches[j]) / (2 * gap), j)
            waiting = []
        value, j = tree.best(places[y])
        gained = value - (x + y) / (2 * gap)
        score.append(1 + max(0.0, gained))
        before.append(j if gained > 0 else -1)
        waiting.append(i)
    found, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: (-score[i], i)):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def next_seeds(seeds: np.ndarray) -> np.ndarray:
    """One hash for each seed and the one behind it."""
    return run_hashes(seeds.view(np.uint64), 2).view(np.int64)


def _followed_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.unique(next_seeds(np.asarray(s, np.int64))) for s in batch["seeds"]]
        yield pd.DataFrame({"two": np.concatenate([np.zeros(0, np.int64), *found]),
                            "doc": np.repeat(batch["doc"].to_numpy(), [len(f) for f in found])})


def shared_matches(here: np.ndarray, here_at: np.ndarray, there: np.ndarray, there_at: np.ndarray) -> list[tuple[int, int]]:
    """Matches (word here, word there) of the seeds that two documents share.

    A seed that the other document repeats is matched with its first place there, and with
    the first where the same seed comes next or came before.
    """
    here, there = np.asarray(here, np.int64), np.asarray(there, np.int64)
    common = np.isin(here, there), np.isin(there, here)
    here, here_at, there, there_at = here[common[0]], here_at[common[0]], there[common[1]], there_at[common[1]]
    matches = set()
    for a, b, steps in ((here, there, (0,)), (next_seeds(here), next_seeds(there), (0, 1))):
        values, first = np.unique(b, return_index=True)
        if len(values):
            at = np.minimum(np.searchsorted(values, a), len(values) - 1)
            i = np.flatnonzero(values[at] == a)
            for step in steps:
                matches.update(zip(here_at[i + step].tolist(), there_at[first[at[i]] + step].tolist()))
    return sorted(matches)


def _chain_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for r in batch.itertuples():
            for i, chain in enumerate(chains(shared_matches(r.seeds, r.places, r.other_seeds, r.other_places))):
                rows.append((r.doc, r.other, i, [x for x, _ in chain], [y for _, y in chain]))
        yield pd.DataFrame(rows, columns=["doc", "other", "chain", "here", "there"])


def shingle_places(words: list[str]) -> dict[tuple, list[int]]:
    """The places of each shingle, in order."""
    places: dict[tuple, list[int]] = {}
    for i, shingle in enumerate(zip(*[words[j:] for j in range(SHINGLE)])):
        places.setdefault(shingle, []).append(i)
    return places


def blocks_onward(a: list[str], b: list[str], places: dict, x: int, y: int, x_end: int, y_end: int) -> list[tuple]:
    """Blocks (word in a, word in b, length) of equal words from (x, y) on, always the nearest next.

    A block holds a shingle at least; the words skipped in both texts tell how near it is.
    """
    blocks = []
    while True:
        skipped, found = x_end - x + y_end - y, None
        i = x
        while i + SHINGLE <= x_end and i - x < skipped:
            there = places.get(tuple(a[i:i + SHINGLE]), ())
            j = bisect_left(there, y)
            if j < len(there) and there[j] + SHINGLE <= y_end and i - x + there[j] - y < skipped:
                skipped, found = i - x + there[j] - y, (i, there[j])
            i += 1
        if not found:
            return blocks
        (i, j), n = found, SHINGLE
        while i + n < x_end and j + n < y_end and a[i + n] == b[j + n]:
            n += 1
        blocks.append((i, j, n))
        x, y = i + n, j + n


def equal_blocks(a: list[str], b: list[str], matches: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Blocks of equal words: those around the matches, those between them and those beyond both ends."""
    blocks: list[tuple[int, int, int]] = []
    for x, y in matches:
        if blocks and x - y == blocks[-1][0] - blocks[-1][1] and x < blocks[-1][0] + blocks[-1][2]:
            continue
        end = back = 0
        while x + end < len(a) and y + end < len(b) and a[x + end] == b[y + end]:
            end += 1
        while x > back and y > back and a[x - back - 1] == b[y - back - 1]:
            back += 1
        x, y, n = x - back, y - back, end + back
        while blocks:  # where a word repeats, blocks can overlap: the longer one keeps the words
            before_x, before_y, before_n = blocks[-1]
            common = max(before_x + before_n - x, before_y + before_n - y)
            if common <= 0:
                break
            if before_n >= n:
                x, y, n = x + common, y + common, n - common
                break
            blocks.pop()
            if before_n > common:
                blocks.append((before_x, before_y, before_n - common))
                break
        if n > 0:
            blocks.append((x, y, n))
    if not blocks:
        return []
    x, y, _ = blocks[0]
    before_a, before_b = a[:x][::-1], b[:y][::-1]
    before = blocks_onward(before_a, before_b, shingle_places(before_b), 0, 0, x, y)
    places, filled = shingle_places(b), [(x - i - n, y - j - n, n) for i, j, n in reversed(before)]
    for (x, y, n), (x_end, y_end, _) in zip(blocks, [*blocks[1:], (len(a), len(b), 0)]):
        filled += [(x, y, n), *blocks_onward(a, b, places, x + n, y + n, x_end, y_end)]
    return filled


def align(a: list[str], b: list[str], matches: list[tuple[int, int]], similarity: float, min_words: int) -> list[tuple]:
    """Passages (start, end, start, end, similarity) that the chained matches grow into.

    The similarity is that of the passages' sets of five-word shingles, counted on
    the blocks of equal words. A passage reaches from one block to another, as far
    apart as the similarity allows. One that is too short takes in changed words at its
    ends, if it is still similar enough with ``min_words`` words.
    """
    blocks = equal_blocks(a, b, matches)
    # Blocks i to j are similar enough where shared >= similarity * (shingles of both - shared), or closes[j] >= opens[i].
    opens, closes, shared = [], [], [0]
    for x, y, n in blocks:
        opens.append((1 + similarity) * shared[-1] - similarity * (x + y))
        shared.append(shared[-1] + max(0, n - SHINGLE + 1))
        closes.append((1 + similarity) * shared[-1] - similarity * (x + y + 2 * (n - SHINGLE + 1)))
    best_close = list(accumulate(reversed(closes), max))[::-1]
    passages, least, j = [], float("inf"), -1
    for i, (a0, b0, _) in enumerate(blocks):
        if opens[i] >= least:  # an earlier block begins a longer passage
            continue
        least, last = opens[i], j
        while j + 1 < len(blocks) and best_close[j + 1] >= least - 1e-9:
            j += 1
        if j == last or j < i:
            continue
        a1, b1, common = blocks[j][0] + blocks[j][2], blocks[j][1] + blocks[j][2], shared[j + 1] - shared[i]
        if a1 - a0 < min_words <= min(len(a), len(b)):
            na, nb = min_words, max(min_words, b1 - b0)
            if common >= similarity * (na + nb - 2 * SHINGLE + 2 - common) - 1e-9:
                a0, b0 = min(a0, len(a) - na), min(b0, len(b) - nb)
                a1, b1 = a0 + na, b0 + nb
        passages.append((a0, a1, b0, b1, common / max(1, a1 - a0 + b1 - b0 - 2 * SHINGLE + 2 - common)))
    return passages


def reach(similarity: float) -> float:
    """Words that a passage can go on beyond a chain, for each word of the chain.

    Equal words there come in runs without a seed, each with a changed word before it,
    and every such run takes from the similarity that the chain has to spare.
    """
    run = K + SPREAD - 2
    lost = similarity * (run + 1 + SHINGLE) - (run - SHINGLE + 1)
    return (run + 1) * (1 - similarity) / lost if lost > 0 else float("inf")


def _passage_rows(similarity: float, min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for r in batch.itertuples():
                matches = list(zip((r.here - r.here_from).tolist(), (r.there - r.there_from).tolist()))
                for a0, a1, b0, b1, s in align(r.here_words.split(" "), r.there_words.split(" "), matches, similarity,
                                               min_words):
                    found.append((r.doc, a0 + r.here_from, a1 + r.here_from, r.other, b0 + r.there_from,
                                  b1 + r.there_from, s))
            yield pd.DataFrame(found, columns=["doc", "start", "end", "other", "other_start", "other_end", "similarity"])

    return rows


def _page_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text cut into pages of ``PAGE`` words."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            rows = [(doc, i // PAGE, b" ".join(words[i:i + PAGE]).decode())
                    for doc, words in zip(part["doc"], map(lower_words, part["text"])) for i in range(0, len(words), PAGE)]
            yield pd.DataFrame(rows, columns=["id", "page", "words"])


def _cut_ranges(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``wanted`` with a column ``words``: the words number ``from`` to ``to`` of document ``id``, in parts by ``page``.

    A document is cut into pages once, however many ranges of it are wanted, and only the pages
    that a range touches go with it.
    """
    pages = texts.mapInPandas(_page_rows, "id long, page int, words string")
    begin = F.greatest(F.lit(0), F.col("from") - F.col("page") * PAGE)
    end = F.least(F.lit(PAGE), F.col("to") - F.col("page") * PAGE)
    cut = wanted.withColumn("page", F.explode(F.sequence(F.expr(f"`from` div {PAGE}").cast("int"), F.expr(f"(`to` - 1) div {PAGE}").cast("int"))))
    return cut.join(pages, ["id", "page"]).withColumn(
        "words", F.array_join(F.slice(F.split("words", " "), begin + 1, end - begin), " "))


def _in_long_stretches(min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for doc, passages in zip(batch["doc"], batch["passages"]):
                stretch, end, long_end, ends = [], -1, -1, {}
                for p in [*sorted(passages, key=lambda p: (p["start"], -p["end"])), None]:
                    if p is not None and p["end"] <= ends.get(p["other"], -1):
                        continue  # two chains grew into one passage
                    if p is not None and p["end"] <= long_end and p["end"] - p["start"] < min_words:
                        continue  # a short part of a passage that has a row
                    if p is None or p["start"] >= end:
                        if stretch and end - stretch[0]["start"] >= min_words:
                            kept += [{"doc": doc, **dict(s)} for s in stretch]
                        stretch, end = [], -1
                    if p is not None:
                        stretch.append(p)
                        end = max(end, p["end"])
                        ends[p["other"]] = p["end"]
                        if p["end"] - p["start"] >= min_words:
                            long_end = max(long_end, p["end"])
            yield pd.DataFrame(kept, columns=["doc", "start", "end", "other", "other_start", "other_end", "similarity"])

    return rows


def _earliest(rows: DataFrame, key: str) -> DataFrame:
    """(key, other): the smallest document of each key that several have."""
    return (rows.groupBy(key).agg(F.min("doc").alias("other"), F.max("doc").alias("last"))
            .filter("other != last").drop("last"))


PASSAGES = "start int, end int, other long, other_start int, other_end int, similarity double"


def repeated_passages(docs: DataFrame, *, min_words: int = 50, similarity: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, start_word, end_word, other_id, other_start_word, other_end_word, similarity).

    One row for each passage of a document that also stands in one with a smaller id,
    as far as such passages cover ``min_words`` words in a row; shorter ones have a row
    only where no long one holds them. Words are numbered from
    0, ends are exclusive, and letters A-Z are compared in lower case. Documents with no
    row repeat nothing. A copy has a row for the earliest of its group, not for every
    other copy. Repetition inside a document doesn't count, nor do rows that repeat an
    id. Null, empty and short texts and rows without an id give nothing. Ids are integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).dropna()
    found = texts.mapInPandas(_seed_rows, "seed long, doc long, at int")
    earliest = _earliest(found, "seed")
    shared = materialize(found.join(earliest, "seed"))
    lists = materialize(shared.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "seed"))).alias("s"))
                        .select("doc", F.col("s.seed").alias("seeds"), F.col("s.at").alias("places")))
    followed = lists.select("doc", "seeds").mapInPandas(_followed_rows, "two long, doc long")
    pairs = (shared.select("doc", "other").union(followed.join(_earliest(followed, "two"), "two").select("doc", "other"))
             .filter("doc != other").distinct())
    others = lists.toDF("other", "other_seeds", "other_places")
    chained = (pairs.join(lists, "doc").join(others, "other")
               .mapInPandas(_chain_rows, "doc long, other long, chain int, here array<int>, there array<int>"))

    # Equal words next to a chain's ends reach less than K + SPREAD words: else there would be another seed.
    first, last = (lambda at: F.get(at, F.lit(0))), (lambda at: F.element_at(at, -1))
    length = F.greatest(last("here") - first("here"), last("there") - first("there")) + K + 2 * SPREAD
    around = F.least(F.ceil(length * F.lit(reach(similarity))) + K + SPREAD, F.lit(1 << 30)).cast("int")
    side = lambda id_, at: F.struct(F.col(id_).alias("id"), F.greatest(F.lit(0), first(at) - around).alias("from"),
                                    (last(at) + K + around).alias("to"), F.lit(at).alias("side"))
    wanted = chained.withColumn("s", F.explode(F.array(side("doc", "here"), side("other", "there")))).select("*", "s.*")
    cut = _cut_ranges(wanted, texts)
    of = lambda name, value: F.max(F.when(F.col("side") == name, F.col(value)))
    parts = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, F.struct("page", "words"))))
    # Where rows repeat an id, each page counts once.
    once = lambda found: F.filter(found, lambda p, i: F.coalesce(F.get(found, i + 1)["page"] != p["page"], F.lit(True)))
    read = lambda found: F.array_join(F.transform(once(F.col(found)), lambda p: p["words"]), " ")
    sides = cut.groupBy("doc", "other", "chain").agg(
        F.first("here").alias("here"), F.first("there").alias("there"),
        of("here", "from").alias("here_from"), of("there", "from").alias("there_from"),
        parts("here").alias("_here"), parts("there").alias("_there")).select(
        "*", read("_here").alias("here_words"), read("_there").alias("there_words")).drop("_here", "_there")
    aligned = sides.mapInPandas(_passage_rows(similarity, min_words), f"doc long, {PASSAGES}")
    long = (aligned.groupBy("doc").agg(F.collect_list(F.struct(*aligned.columns[1:])).alias("passages"))
            .mapInPandas(_in_long_stretches(min_words), f"doc long, {PASSAGES}"))
    return long.toDF(id_col, "start_word", "end_word", f"other_{id_col}", "other_start_word", "other_end_word", "similarity")
