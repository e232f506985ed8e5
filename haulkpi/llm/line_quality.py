"""Quality of documents by rules on their lines.

Every line is judged on its own: a line of prose ends with a punctuation mark,
isn't a row of navigation links and isn't a standard phrase of web pages. Lines
that fail are removed, and a document that loses too much of its text that way is
rejected, as is one that is too short or repeats itself too much.

Everything is a column expression over one row, so the operator needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.common import WORD, free_name

#: Characters a sentence ends with; closing quotes and brackets may follow.
SENTENCE_END = r"[.!?:;…。！？।؟]['\"”’»)\]]*\s*$"
#: Characters at the end of a line among which the mark must be.
LINE_END = 8
#: Signs between the links of a navigation bar, and how many of them make a line one.
LINK_SIGNS, MOST_LINK_SIGNS = r"[|›»•·]", 3
#: Phrases of cookie notices, footers and scripts.
BOILERPLATE = (r"(?i)\b(?:cookie policy|accept (?:all )?cookies|we use cookies|privacy policy|terms of (?:use|service)"
               r"|all rights reserved|enable javascript|skip to (?:main )?content|lorem ipsum)\b")
#: Symbols that are rare in prose.
SYMBOLS = r"[#*$%&|<>]"

#: A power of two.
PHRASE_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
MOST_LOST = 50


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule; blank lines don't."""
    end = F.substring(F.rtrim(line), -LINE_END, LINE_END)
    return line.rlike(WORD) & (~end.rlike(SENTENCE_END) | (F.regexp_count(line, F.lit(LINK_SIGNS)) >= MOST_LINK_SIGNS)
                               | line.rlike(BOILERPLATE))


def _repeated_words(phrases: Column) -> Column:
    """Words covered by the phrases (one hash for each starting word) that occur twice or more."""
    # Sorted by hash, equal phrases are neighbours.
    by_hash = F.array_sort(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        same = lambda x, k: ((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
        return F.array_sort(F.transform(F.filter(s, lambda x, k: F.coalesce(same(x, k), F.lit(False))),
                                        lambda x: x["i"]))

    # The lambda holds the sorted array as a variable, so it is sorted once and not for every element.
    repeated = F.transform(F.array(by_hash), starts)[0]
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(repeated, none, lambda a, i: F.struct(
        (a["n"] + i + PHRASE_WORDS - F.greatest(i, a["end"])).alias("n"), (i + PHRASE_WORDS).alias("end")))
    return covered["n"]


def _computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with further columns that are computed once for each row.

    Spark copies the expression of an ordinary column into whatever uses it, filters
    included; it doesn't do so for the output of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _with_phrases_doubled(df: DataFrame, phrases: str, size: int) -> DataFrame:
    """Hashes of phrases of ``size`` words, one for each first word, become those of twice as many."""
    doubled = F.transform(phrases, lambda h, i: F.xxhash64(h, F.get(phrases, i + size)))
    longer = free_name(df, "_longer")
    return _computed(df, {longer: doubled}).drop(phrases).withColumnRenamed(longer, phrases)


def text_quality(docs: DataFrame, *, text_col: str = "text", result_col: str = "quality") -> DataFrame:
    """``docs`` with a struct ``result_col``:

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words   measures of the text
    base_failed   too few words, or too many of them in repeated eight-word phrases
    lost_chars    characters of the lines that fail a rule
    kept          not base_failed, and at most half of the text lost
    clean_text    the text without the failing lines

    Null, empty and blank texts have no words and are not kept. Every row is judged
    by itself, so repeated rows give repeated results. An existing column
    ``result_col`` is replaced.
    """
    docs = docs.drop(result_col)
    words, lines, phrases, filled, fails, repeated, lost = (
        free_name(docs, f"_{n}") for n in ("words", "lines", "phrases", "filled", "fails", "repeated", "lost"))
    whole, n = F.coalesce(F.col(text_col), F.lit("")), F.size(words)
    chars = lambda col: F.aggregate(col, F.lit(0), lambda a, x: a + F.char_length(x)).cast("long")

    parts = _computed(docs, {
        words: F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), lines: F.split(whole, "\n", -1)})
    parts = _computed(parts, {
        phrases: F.transform(words, lambda w: F.xxhash64(w)),
        filled: F.filter(lines, lambda x: x.rlike(WORD)), fails: F.transform(lines, line_fails)})
    for size in (2 ** k for k in range(PHRASE_WORDS.bit_length() - 1)):
        parts = _with_phrases_doubled(parts, phrases, size)
    parts = parts.withColumn(phrases, F.slice(phrases, 1, F.greatest(n - PHRASE_WORDS + 1, F.lit(0))))
    parts = _computed(parts, {
        repeated: F.when(F.size(F.array_distinct(phrases)) < F.size(phrases), _repeated_words(F.col(phrases)))
        .otherwise(0).cast("long"),
        lost: chars(F.filter(lines, lambda x, i: F.get(fails, i)))})
    failed = (n < LEAST_WORDS) | (F.col(repeated) * 100 > n * MOST_REPEATED)
    clean = F.array_join(F.filter(lines, lambda x, i: ~F.get(fails, i)), "\n")
    return _computed(parts, {result_col: F.struct(
        n.cast("long").alias("n_words"), chars(words).alias("word_chars"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
        F.col(repeated).alias("n_repeat_words"), failed.alias("base_failed"), F.col(lost).alias("lost_chars"),
        (~failed & (F.col(lost) * 100 <= chars(filled) * MOST_LOST)).alias("kept"),
        F.when(F.col(lost) == 0, F.col(text_col)).otherwise(clean).alias("clean_text"),
    )}).drop(words, lines, phrases, filled, fails, repeated, lost)


def clean_documents(docs: DataFrame, *, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The documents that are kept, without their failing lines, with the columns of ``docs``.

    A column ``length_col`` is taken to be the length of the text and follows it.
    """
    name = free_name(docs, "_quality")
    clean = F.col(f"{name}.clean_text")
    changed = {text_col: clean}
    if length_col in docs.columns:
        changed[length_col] = F.when(F.col(f"{name}.lost_chars") == 0, F.col(length_col)).otherwise(
            F.char_length(clean)).cast(docs.schema[length_col].dataType)
    kept = text_quality(docs, text_col=text_col, result_col=name).filter(F.col(f"{name}.kept"))
    return kept.withColumns(changed).select(*[F.col(f"`{c}`") for c in docs.columns])
