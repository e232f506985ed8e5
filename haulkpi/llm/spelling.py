"""Spelling variants: words that differ by one letter, and the usual form each belongs to.

Two words within one edit agree on the first half of the shorter one or on as many
letters at the end. So the vocabulary is sorted twice, forwards and with its words
reversed, and dealt out by these halves; a word only meets words that share one.

In such a sorted list neighbours share long prefixes. The edit matrix of a word
against the list therefore keeps its rows for a shared prefix, and only the three
cells around the diagonal matter for one edit. Where all three exceed one edit, the
whole range of words with that prefix is skipped. The scan advances letter by letter
for many words at once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.common import shuffle_partitions
from haulkpi.operators.storage import materialize

#: Latin letters, the accented ones of Western Europe included.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Rows of the sorted list that a task scans together (more only if more share one half).
SCANNED = 1 << 16
#: Words that go through the list at once.
AT_ONCE = 1 << 14
#: A cell outside the word or beyond one edit.
FAR = 9


def letter_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for every run of letters in whole texts, A-Z in lower case. Null texts have none."""
    lower = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(id_col).alias("id"),
                       F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, *, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the words with at least ``min_length`` letters and ``min_count`` rows."""
    long_enough = words.filter(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


class SortedWords:
    """A sorted list of words with the ranges that share a prefix.

    ``half`` letters at the start of each word are taken as equal within its group. Level
    k holds one range for each different prefix of k letters after them.
    """

    def __init__(self, words: list[str], half: np.ndarray, group: np.ndarray):
        self.half, self.group = half, group
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer("".join([*words, "\0\0"]).encode("utf-32-le"), "<u4")
        self.levels = []
        alive, at = np.arange(len(words)), group
        while len(alive):
            # words that end here lie before the longer ones with the same prefix
            more = self.length[alive] > self.half[alive] + len(self.levels)
            above, alive, at = at, alive[more], at[more]
            letter = self.letters[self.start[alive] + self.half[alive] + len(self.levels)]
            new = np.ones(len(alive), bool)
            new[1:] = (at[1:] != at[:-1]) | (letter[1:] != letter[:-1])
            first = np.flatnonzero(new)
            children = np.bincount(at[first], minlength=int(above.max()) + 1)
            ends = self.length[alive[first]] == self.half[alive[first]] + len(self.levels) + 1
            self.levels.append((np.cumsum(children) - children, children, letter[first],
                                np.where(ends, alive[first], -1)))
            at = np.cumsum(new) - 1

    def near(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, listed word of its group) that are exactly one edit apart, for the words ``q``."""
        node, found = self.group[q], [(q[:0], q[:0])]
        # cells left of, on and right of the diagonal, after the shared half
        left = np.where(self.half[q] > 0, 1, FAR).astype(np.int8)
        mid, right = np.zeros(len(q), np.int8), np.where(self.length[q] > self.half[q], 1, FAR).astype(np.int8)
        for level, (first, children, letter, word) in enumerate(self.levels):
            n = children[node]
            state = np.repeat(np.arange(len(q)), n)
            if not len(state):
                break
            node = first[node][state] + np.arange(len(state)) - np.repeat(np.cumsum(n) - n, n)
            q, left, mid, right = q[state], left[state], mid[state], right[state]
            depth = self.half[q] + level + 1
            here, length, c = self.start[q] + depth, self.length[q], letter[node]
            left = np.minimum(left + (c != self.letters[here - 2]), mid + 1)
            left[depth - 1 > length] = FAR
            mid = np.minimum(np.minimum(mid + (c != self.letters[here - 1]), right + 1), left + 1)
            mid[depth > length] = FAR
            right = np.minimum(right + (c != self.letters[here]), mid + 1)
            right[depth + 1 > length] = FAR
            over = depth - length
            edits = np.where(over == 1, left, np.where(over == 0, mid, np.where(over == -1, right, FAR)))
            hit = (edits == 1) & (word[node] >= 0)
            found.append((q[hit], word[node[hit]]))
            go_on = np.minimum(np.minimum(left, mid), right) <= 1
            q, node, left, mid, right = (a[go_on] for a in (q, node, left, mid, right))
        return tuple(map(np.concatenate, zip(*found)))


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words in these groups: how many, and the most frequent one."""
    turned, half, back, n = list(rows["turned"]), rows["half"].to_numpy(), rows["back"].to_numpy(), rows["n"].to_numpy()
    words = np.array([w[::-1] if b else w for w, b in zip(turned, back)], object)
    scanned = SortedWords(turned, half.astype(np.int64), _groups(rows))
    a, b = map(np.concatenate, zip(*(scanned.near(np.arange(i, min(i + AT_ONCE, len(rows))))
                                     for i in range(0, len(rows), AT_ONCE))))
    # A pair counts in one group alone: that of the shorter word's half, at the front if it's shared there.
    heads = pd.factorize(np.array([w[:h] for w, h in zip(words, half)], object))[0]
    mine = (np.minimum(scanned.length[a], scanned.length[b]) // 2 == half[a]) & (~back[a] | (heads[a] != heads[b]))
    a, b = a[mine], b[mine]
    place = np.empty(len(words), np.int64)
    place[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    word, first, count = np.unique(a, return_index=True, return_counts=True)
    return pd.DataFrame({"word": words[word], "n_near": count, "near_n": n[b[first]], "near": words[b[first]]})


def _groups(rows: pd.DataFrame) -> np.ndarray:
    """Numbers from 0 for the runs of rows with the same direction and half."""
    back, half = rows["back"].to_numpy(), rows["half"].to_numpy()
    head = np.array([w[:h] for w, h in zip(rows["turned"], half)], object)
    new = (back[1:] != back[:-1]) | (half[1:] != half[:-1]) | (head[1:] != head[:-1])
    return np.concatenate(([0], np.cumsum(new))).astype(np.int64)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scan the sorted rows in pieces of whole groups."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n >= SCANNED:
            rows = pd.concat(waiting, ignore_index=True)
            group = _groups(rows)
            whole = int(np.searchsorted(group, group[-1]))
            if whole:
                yield _near_words(rows[:whole])
            waiting, n = [rows[whole:]], len(rows) - whole
    if n:
        yield _near_words(pd.concat(waiting, ignore_index=True))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) in up to four parts for each word of ``counts`` with near words."""
    halves = counts.select("word", "n", F.explode(F.array_distinct(F.array(
        F.expr("length(word) div 2"), F.expr("(length(word) - 1) div 2")))).alias("half"))
    turned = halves.select("half", "n", F.explode(F.create_map(
        F.lit(False), F.col("word"), F.lit(True), F.reverse("word"))).alias("back", "turned"))
    dealt = turned.repartition(shuffle_partitions(counts.sparkSession), "back", "half", F.expr("left(turned, int(half))"))
    return dealt.sortWithinPartitions("back", "half", "turned").mapInPandas(
        _scan, "word string, n_near long, near_n long, near string")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for a table (word, form) without circles: the last form reached from each word.

    Every round doubles the steps taken, so a chain of k forms takes about log2(k) rounds.
    """
    now = materialize(forms.toDF("word", "root"))
    while True:
        further = now.toDF("root", "next")
        joined = materialize(now.join(further, "root", "left"))
        moved = joined.filter("next IS NOT NULL").limit(1).count()
        now = joined.select("word", F.coalesce("next", "root").alias("root"))
        if not moved:
            return now


def spelling_variants(words: DataFrame, *, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group a corpus' words by spelling: one row for each different word of ``words`` that is
    long and frequent enough.

    ``words`` holds one row per occurrence in its column ``word`` (see :func:`letter_runs`);
    nulls and further columns are ignored. Words are near if one inserted, deleted or
    replaced letter tells them apart. ``form`` is the near word with the most occurrences
    (of equals the first in code-point order) if it has at least ``ratio`` times as many
    as the word, else null; ``root`` is the last form reached by going on from there.
    ``n``, ``form_n``: their occurrences; ``n_near``: number of near words. An empty table gives
    an empty result; texts and words may be of any length. A task holds the words of about
    equal length that share half their letters.
    """
    if ratio < 2:
        raise ValueError("forms may go in circles unless each is at least twice as frequent as the last")
    counts = materialize(count_words(words, min_length=min_length, min_count=min_count))
    parts = near_words(counts).select("word", F.lit(None).cast("long").alias("n"), "n_near",
                                      F.struct((-F.col("near_n")).alias("minus_n"), "near").alias("best"))
    own = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(
        "struct<minus_n: bigint, near: string>").alias("best"))
    near = own.union(parts).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    usual = -F.col("best.minus_n") >= ratio * F.col("n")
    judged = materialize(near.select("word", F.when(usual, F.col("best.near")).alias("form"), "n", "n_near",
                                     F.when(usual, -F.col("best.minus_n")).alias("form_n")))
    roots = follow_forms(judged.filter("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
