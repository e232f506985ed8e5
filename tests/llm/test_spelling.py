"""Spelling variants against comparing every two words."""

import random
from collections import Counter

import pytest

from haulkpi.llm import spelling
from tests.llm.corpus import odd_documents


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def plain_variants(words, min_length, min_count):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= min_length and k >= min_count}
    form, rows = {}, set()
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


@pytest.mark.parametrize("min_length, min_count, scanned", [(5, 3, 1 << 16), (1, 1, 1 << 16), (2, 1, 40)])
def test_variants_equal_comparing_every_two_words(spark, monkeypatch, min_length, min_count, scanned):
    monkeypatch.setattr(spelling, "AT_ONCE", 7)
    r = random.Random(min_length)
    # Made-up words of few letters, so that many are near each other; one is very long.
    pool = ["".join(r.choices("abé", k=r.randint(0, 8))) for _ in range(300)] + ["x" * 3000, "x" * 2999 + "y", "🙂abcde", "abcde"]
    words = [r.choice(pool[:r.randint(1, len(pool))]) for _ in range(4000)] + pool[-4:] * 3 + [None, None]
    table = spark.createDataFrame([(w, 1, "z") for w in words], "word string, n int, form string").repartition(3)
    got = spelling.spelling_variants(table, min_length=min_length, min_count=min_count)
    rows = got.collect()
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert len(rows) == len({x.word for x in rows})
    assert set(map(tuple, rows)) == plain_variants(words, min_length, min_count)


def test_pieces_of_the_sorted_list_give_the_same_pairs(monkeypatch):
    import pandas as pd
    r = random.Random(5)
    words = sorted({"".join(r.choices("abc", k=r.randint(5, 7))) for _ in range(400)})
    rows = pd.DataFrame([(b, h, w[::-1] if b else w, 1 + len(w)) for w in words for b in (False, True)
                         for h in {len(w) // 2, (len(w) - 1) // 2}], columns=["back", "half", "turned", "n"])
    rows = rows.sort_values(["back", "half", "turned"], ignore_index=True)
    results = []
    for scanned in (1 << 16, 10):
        monkeypatch.setattr(spelling, "SCANNED", scanned)
        parts = pd.concat(spelling._scan(rows[i:i + 25] for i in range(0, len(rows), 25)))
        results.append(parts.groupby("word")["n_near"].sum().to_dict())
    assert results[0] == results[1] == {w: k for w in words if (k := sum(one_edit(w, v) for v in words))}


def test_forms_lead_to_the_last_one(spark):
    chain = [(str(i), str(i + 1)) for i in range(9)] + [("a", "5"), ("b", "a"), ("x", "y")]
    roots = dict(spelling.follow_forms(spark.createDataFrame(chain, "word string, form string")).collect())
    assert roots == {**{str(i): "9" for i in range(9)}, "a": "9", "b": "9", "x": "y"}
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string"), ratio=1)


def test_runs_of_letters_from_odd_documents(spark):
    docs = odd_documents(spark)
    runs = spelling.letter_runs(docs)
    assert [r.word for r in runs.filter("id = 7").collect()] == ["Ünïcode", "ÉtÉ", "stanbul", "don", "t", "endoftext", "x", "a", "b"]
    assert runs.filter("id IN (0, 1, 2)").count() == 0
    assert spelling.spelling_variants(spelling.letter_runs(docs.limit(0))).count() == 0
