"""Byte-level BPE against the tiktoken library, and back to the same bytes."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from haulkpi.llm import byte_bpe
from tests.llm.corpus import odd_documents, odd_texts


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("library", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})


def test_documents_get_the_librarys_ids_and_come_back(spark, ranks_path, library, monkeypatch):
    docs = odd_documents(spark)
    encoded = byte_bpe.encode_texts(docs, ranks_path)
    got = Counter((r.doc_id, np.frombuffer(r.ids, "<u4").tobytes()) for r in encoded.collect())
    assert got == Counter((i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in odd_texts())
    decoded = byte_bpe.decode_ids(encoded, ranks_path).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in decoded) == Counter((i, (t or "").encode()) for i, t in odd_texts())
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.limit(0), ranks_path), ranks_path).count() == 0


def test_any_text_even_with_little_memory(ranks_path, library):
    r = random.Random(4)
    coder = byte_bpe.ByteBpe(ranks_path, remembered=300)
    marks = ["'s", " ", "  ", "\n", "\t", "é", "東京", "🙂", "<|endoftext|>", "\x00", "ß", "12", "don't", "_", "́", " "]
    texts = ["".join(r.choices(marks + list("aeinst "), k=r.randint(0, 60))) for _ in range(600)]
    for some in (texts[:300], texts[300:], texts[:100], ["", ""], []):
        ids = coder.encode(some)
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(t) for t in some]
        assert coder.decode(ids) == [t.encode() for t in some]


def test_long_pieces_contract_many_pairs_at_once(ranks_path, library):
    r = random.Random(6)
    coder = byte_bpe.ByteBpe(ranks_path)
    pieces = ["x" * 3000, " " * 9999, "-" * 20_001, "ab" * 2000, "東京都" * 500, "a" * 65, "".join(r.choices("etaoinshrdlu", k=700))]
    # Short pieces too: both queries stand for the same rule.
    pieces += ["".join(r.choices("theand", k=r.randint(2, 30))) for _ in range(500)]
    raw = [p.encode() for p in pieces]
    merged = coder.merge(raw, byte_bpe.MERGE_LONG_SQL)
    assert [np.frombuffer(i, "<u4").tolist() for i in merged] == [library._encode_single_piece(p) for p in raw]
    assert coder.merge(raw[7:]) == merged[7:]
