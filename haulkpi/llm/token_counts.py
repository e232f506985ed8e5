"""Token counts of whole texts, huge ones included.

A tokenizer's time and memory for one text grow with its length, so a huge text is
encoded in overlapping chunks with offsets. Two neighbouring chunks are spliced at
a token start that both have inside their overlap and that no token can reach over:
a blank after something else, where the model has no piece with a blank behind
another character. If the overlap holds no such place it is widened, if need be to
the end of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
#: How sentencepiece writes a blank.
BLANK = "▁"


class TokenCounter:
    """Counts a text's tokens without begin, end or other added tokens."""

    def __init__(self, model_path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.model = SentencePieceProcessor(model_file=model_path)
        self.chunk, self.overlap = chunk_chars, overlap_chars
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        inside = re.compile(f"[^{BLANK}]{BLANK}")
        #: Whether blanks are proven to be safe places; if not, texts are encoded whole.
        self.splits = not any(map(inside.search, pieces))

    def starts(self, text: str) -> np.ndarray:
        """Offset of every token in the text."""
        offsets = self.model.encode(text, return_type="offset_mapping")["offsets"]
        return np.array([begin for begin, _ in offsets], np.int64)

    def common_start(self, text: str, left: np.ndarray, right: np.ndarray, low: int) -> int | None:
        """The last token start that both chunks share where a blank follows something else.

        Starts at or before ``low``, the right chunk's own beginning, don't count: the
        model puts a blank before every text it gets.
        """
        for at in np.intersect1d(left, right)[::-1].tolist():
            if at > low + 1 and text[at] in (" ", BLANK) and text[at - 1] not in (" ", BLANK):
                return at
        return None

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) <= self.chunk or not self.splits:
            return len(self.model.encode(text))
        total, begin = 0, 0  # tokens that start before `begin` are counted
        at, end = 0, self.chunk
        left = self.starts(text[:end])
        while end < len(text):
            overlap, splice = self.overlap, None
            while splice is None and end < len(text):
                low = max(end - overlap, begin)
                right_end = min(low + self.chunk + overlap, len(text))
                right = self.starts(text[low:right_end]) + low
                splice = self.common_start(text, left, right, low)
                if splice is None:
                    # Nothing safe in common: let the left chunk reach further and look again.
                    overlap *= 2
                    end = min(end + overlap, len(text))
                    left = self.starts(text[at:end]) + at
            if splice is None:
                break
            total += int(((left >= begin) & (left < splice)).sum())
            begin, at, end, left = splice, low, right_end, right
        return total + int((left >= begin).sum())


@lru_cache(maxsize=1)
def token_counter(model_path: str, **options) -> TokenCounter:
    """One counter for all tasks of a Python process."""
    return TokenCounter(model_path, **options)


def token_count(text: Column, model_path: str, **options) -> Column:
    """Number of tokens of a text as a long; 0 for null and empty texts. The model file
    must be there on every executor."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(model_path, **options)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, *, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text", **options) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row; repeated rows are counted one by one."""
    text = F.col(text_col)
    return docs.select(
        id_col, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text, model_path, **options).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
