"""Invented documents with the cases that corpora are known for."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, lang string, size string, _quality int, shard int, pass string"


def prose(seed: int, words: int) -> str:
    """Made-up sentences, the same for the same seed."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abdegiklmnoprstu", k=r.randint(2, 9))) for _ in range(400)]
    lines, left = [""], words
    while left:
        sentence = r.choices(vocabulary, k=min(r.randint(5, 14), left))
        left -= len(sentence)
        lines[-1] += f" {' '.join(sentence).capitalize()}."
        if left and len(lines[-1]) > 200:
            lines.append("")
    return "\n".join(line.strip() for line in lines)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """(id, text): null and blank texts, repeats, copies, other scripts and one very long text."""
    changed = prose(1, 300).replace(" ", " and ", 1)
    return [
        (0, None), (1, ""), (2, " \n\t "), (3, prose(1, 300)), (4, prose(1, 300)), (5, changed), (5, changed),
        (6, "one two"), (7, "Ünïcode ÉTÉ İstanbul 東京 🙂 don't <|endoftext|> x.́ a;b"), (8, prose(2, 30_000)),
        (None, prose(3, 60)), (9, "again and again " * 40), (10, "word " * 130), (-4, prose(4, 200)),
        *[(100 + i, prose(100 + i, 20 + 3 * i)) for i in range(60)], *[(200 + i, prose(5, 90)) for i in range(40)]]


def odd_documents(spark):
    """The texts as a table with further columns whose names operators might use themselves."""
    rows = [(i, t, [None, "a", "b", "ü"][n % 4], "en", "big", 1, 7, "x") for n, (i, t) in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
