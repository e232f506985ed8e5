"""Removes passages of lines that occurred before anywhere in the corpus.

Three consecutive lines make a window; windows overlap. The first occurrence of a
window, in order of document id and line number, stays. All later ones are
removed: where they overlap, their positions are merged into one stretch. A line
that also belongs to the first occurrence of a repeated window stays with it.
Blank lines are passed over when windows are made and go with the stretch around
them. A single common line is no window, so headings and short phrases stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.common import WORD, free_name

WINDOW_LINES = 3


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that repeat an id; rows that repeat the text too are one document."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def line_windows(docs: DataFrame, id_col: str, text_col: str, lines: int) -> DataFrame:
    """(doc, first, last, key, key2): one row per window, with the numbers of its first and last line."""
    filled = F.filter(F.transform(F.split(text_col, "\n", -1), lambda x, i: F.struct(i.alias("i"), F.trim(x).alias("x"))),
                      lambda line: line["x"].rlike(WORD))
    rows = docs.select(_row_key(id_col, text_col).alias("doc"), filled.alias("filled"))
    n = F.size("filled")
    starts = F.when(n >= lines, F.sequence(F.lit(1), n - lines + 1))
    rows = rows.select("doc", "filled", F.explode(starts).alias("at"))
    window = F.slice("filled", F.col("at"), lines)
    texts = F.transform(window, lambda line: line["x"])
    return rows.select("doc", window[0]["i"].alias("first"), window[lines - 1]["i"].alias("last"),
                       # Two hashes of 64 bits: one alone would meet by chance in a very large corpus.
                       F.xxhash64(texts).alias("key"), F.xxhash64(F.lit(1), F.reverse(texts)).alias("key2"))


def _stretches(lines: Column) -> Column:
    """Sorted line numbers as (first, last) stretches."""
    begins = F.filter(lines, lambda x, i: F.coalesce(F.get(lines, i - 1) + 1 != x, F.lit(True)))
    ends = F.filter(lines, lambda x, i: F.coalesce(F.get(lines, i + 1) - 1 != x, F.lit(True)))
    return F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("first"), e.alias("last")))


def repeated_stretches(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       lines: int = WINDOW_LINES) -> DataFrame:
    """(doc, stretches): the line ranges, counted from 0, that repeat an earlier passage. ``doc`` holds
    a row's id and a hash of its text."""
    windows = line_windows(docs, id_col, text_col, lines)
    place = F.struct("doc", "first")
    earliest = (windows.groupBy("key", "key2").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                .filter("earliest != latest").drop("latest"))
    repeated = windows.join(earliest, ["key", "key2"]).select("doc", "first", "last", (place == F.col("earliest")).alias("stays"))
    # An occurrence is a few numbers, so a document's own are gathered, not its text.
    covered = lambda stays: F.flatten(F.transform(F.collect_set(F.when(F.col("stays") == stays, F.struct("first", "last"))),
                                                  lambda w: F.sequence(w["first"], w["last"])))
    found = repeated.groupBy("doc").agg(F.array_sort(F.array_except(covered(False), covered(True))).alias("gone"))
    return found.filter(F.size("gone") > 0).select("doc", _stretches(F.col("gone")).alias("stretches"))


def dedup_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                lines: int = WINDOW_LINES) -> DataFrame:
    """(id, n_lines, n_removed, text): every document without the passages that repeat earlier ones.

    Lines are compared without blanks at their ends. Null texts stay null and empty
    ones empty; documents of fewer than ``lines`` filled lines don't change. Texts may be
    of any length. Rows that repeat an id are judged each by its own text; those that repeat
    the text too are one document and lose the same lines. Rows without an id come before all
    others. An empty table gives no rows.
    """
    gone = repeated_stretches(docs, id_col=id_col, text_col=text_col, lines=lines)
    gone = gone.select(F.col("doc.id").alias("_id"), F.col("doc.text").alias("_hash"), "stretches")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    joined = rows.join(gone, same, "left").select(
        "id", "text", F.split("text", "\n", -1).alias("lines"), "stretches")
    removed = F.aggregate("stretches", F.lit(0), lambda a, s: a + s["last"] - s["first"] + 1)
    n = F.size("lines")
    # Before each stretch, and after the last one, a piece of the text stays.
    pieces = F.transform(F.sequence(F.lit(0), F.size("stretches")), lambda k: F.struct(
        F.coalesce(F.get("stretches", k - 1)["last"] + 1, F.lit(0)).alias("a"),
        F.coalesce(F.get("stretches", k)["first"], n).alias("b")))
    rest = F.flatten(F.transform(pieces, lambda p: F.slice("lines", p["a"] + 1, p["b"] - p["a"])))
    return joined.select(
        F.col("id").alias(id_col), F.when(F.col("text").isNull(), 0).otherwise(n).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("stretches").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"))
