"""Conversations as training text with a loss mask.

A conversation is rendered whole, encoded once with offsets, and every token is
looked up by binary search among the sorted spans of the assistant's texts. The
markers between texts are tokens of their own, so no token lies across the border
of a text.

Control strings start with ``<|``. Inside texts and roles a backslash is put between
``<`` and ``|``, behind any that are there already, and taken out again on reading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Turn numbers, and characters, after which a very long conversation goes on in another row.
PIECE_TURNS = 1 << 12
PIECE_CHARS = 1 << 22
#: Characters of text that are handed on at a time.
BATCH_CHARS = 1 << 20

FORMATTED = ("conv_id long, block long, piece int, text string, ids array<int>, starts array<int>, ends array<int>, "
             "loss array<boolean>")
DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns and the spans in it that the model shall learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}{END}")
        at += len(parts[-1])
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    turns = (t.removesuffix(END).split(TEXT) for t in text.split(TURN)[1:])
    return [(unescape(role), unescape(body)) for role, body in turns]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token lies in one of the sorted spans."""
    if not spans:
        return np.zeros(len(starts), bool)
    first, last = np.array(spans).T
    span = np.searchsorted(first, starts, "right") - 1
    return (span >= 0) & (ends <= last[span]) & (starts < last[span])


def learned_texts(text: str, starts, ends, loss) -> list[str]:
    """The stretches of text under the loss mask, unescaped."""
    stretches: list[list[int]] = []
    for a, b in zip(np.asarray(starts)[loss].tolist(), np.asarray(ends)[loss].tolist()):
        if stretches and a <= stretches[-1][1]:
            stretches[-1][1] = max(b, stretches[-1][1])
        else:
            stretches.append([a, b])
    return [unescape(text[a:b]) for a, b in stretches]


@lru_cache(maxsize=1)
def chat_tokenizer(path: str) -> Tokenizer:
    """The tokenizer at ``path``, whose vocabulary the markers extend."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in (TURN, TEXT, END)])
    return tokenizer


def _together(rows: Iterator[dict], chars: int = BATCH_CHARS) -> Iterator[pd.DataFrame]:
    """Frames of rows that end once their texts have ``chars`` characters."""
    batch, n = [], 0
    for row in rows:
        batch.append(row)
        n += len(row["text"])
        if n >= chars:
            yield pd.DataFrame(batch)
            batch, n = [], 0
    if batch:
        yield pd.DataFrame(batch)


def _formatter(path: str, piece_chars: int):
    def format_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _together(formatted(batches))

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        tokenizer = chat_tokenizer(path)

        def row(key, piece, turns) -> dict:
            text, spans = render(turns)
            got = tokenizer.encode(text, add_special_tokens=False)
            starts, ends = np.array(got.offsets, np.int64).reshape(-1, 2).T
            return {"conv_id": key[0], "block": key[1], "piece": piece, "text": text, "ids": got.ids,
                    "starts": starts, "ends": ends, "loss": loss_mask(starts, ends, spans)}

        rows = (r for b in batches for r in b.astype({"conv_id": object, "block": object}).itertuples(index=False))
        for key, group in groupby(rows, key=lambda r: tuple(None if pd.isna(k) else int(k) for k in r[:2])):
            piece, turns, chars = 0, [], 0
            for r in group:
                turns.append((r.role or "", r.text or ""))
                chars += len(r.text or "")
                if chars >= piece_chars:
                    yield row(key, piece, turns)
                    piece, turns, chars = piece + 1, [], 0
            if turns:
                yield row(key, piece, turns)

    return format_rows


def format_conversations(turns: DataFrame, tokenizer_path: str, *, piece_turns: int = PIECE_TURNS,
                         piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(conv_id, block, piece, text, ids, starts, ends, loss) from rows (conv_id, turn, role, text).

    One row per conversation, with its token ids, their character offsets in ``text``
    and whether each counts for the loss. Turns are ordered by number, those that
    repeat one by role and text; all are kept. Null roles and texts are empty ones,
    turns without a number come first, and rows without a conversation id make up one
    conversation. A conversation with very many or long turns goes on in further rows,
    in order of block and piece, so none has to fit one task. Further columns are left out.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.coalesce(F.floor(F.col("turn") / piece_turns), F.lit(-1)).cast("long").alias("block"),
                        "turn", F.col("role").cast("string").alias("role"), F.col("text").alias("text"))
    order = ("conv_id", "block", "turn", "role", "text")
    return (rows.repartition("conv_id", "block").sortWithinPartitions(*order).select("conv_id", "block", "role", "text")
            .mapInPandas(_formatter(tokenizer_path, piece_chars), FORMATTED))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (r for b in batches for r in b.astype({"conv_id": object}).itertuples(index=False))
    done = []
    for conv, pieces in groupby(rows, key=lambda r: None if pd.isna(r.conv_id) else int(r.conv_id)):
        turns_hash, loss_hash, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for p in pieces:
            for role, text in parse(p.text):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for text in learned_texts(p.text, p.starts, p.ends, np.asarray(p.loss, bool)):
                loss_hash.update(text.encode())
                loss_chars += len(text)
            chars += len(p.text)
        done.append((conv, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars))
        if len(done) == 1000:
            yield pd.DataFrame(done, columns=[c.split()[0] for c in DIGEST.split(", ")])
            done = []
    if done:
        yield pd.DataFrame(done, columns=[c.split()[0] for c in DIGEST.split(", ")])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: one row per conversation with the
    number of turns, their hash, and length and hash of the text under the loss mask."""
    return (formatted.drop("ids").repartition("conv_id").sortWithinPartitions("conv_id", "block", "piece")
            .mapInPandas(_digests, DIGEST))
