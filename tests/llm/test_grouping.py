"""Sharding, near-duplicates, mixing and repeated passages."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from haulkpi.llm import mixing, passages, sharding, simhash
from haulkpi.llm.components import connected_components
from haulkpi.operators import materialize
from tests.llm.corpus import SCHEMA, odd_documents, odd_texts, prose

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def test_shards_are_even_gapless_and_independent_of_row_order(spark):
    docs = odd_documents(spark).drop("text")
    placed = sharding.assign_shards(docs, 7)
    assert placed.columns == [*(c for c in docs.columns if c != "shard"), "shard", "slot"]
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.assign_shards(docs.orderBy("doc_id").coalesce(1), 7)
    assert placed.exceptAll(again).count() == 0


def test_one_more_shard_moves_few_rows_when_there_is_slack(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = (sharding.assign_shards(rows, n, slack=0.3).select("doc_id", "shard") for n in (8, 9))
    moved = before.join(after.withColumnRenamed("shard", "now"), "doc_id").filter("shard != now").count()
    assert moved < 20_000 / 9 * 2


def test_one_key_for_most_rows_is_spread_and_an_empty_table_stays_empty(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, id, null) as doc_id", "id as n")
    sizes = [r["count"] for r in sharding.assign_shards(rows, 5).groupBy("shard").count().collect()]
    assert sizes == [1000] * 5
    assert sharding.assign_shards(rows.limit(0), 5).count() == 0


def brute_fingerprint(text, k):
    words = WORD.findall((text or "").encode().lower())
    k = min(k, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(len(words) - k + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_those_of_all_pairs(spark):
    found = simhash.simhash_groups(odd_documents(spark)).collect()
    texts = odd_texts()
    prints = sorted({brute_fingerprint(t, 4) for _, t in texts})
    assert Counter((r.doc_id, r.fingerprint % 2 ** 64) for r in found) == Counter(
        (i, brute_fingerprint(t, 4)) for i, t in texts)
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    least = lambda p: min((i for i, t in texts if i is not None and brute_fingerprint(t, 4) in group[p]), default=None)
    assert all(r.component_id == least(r.fingerprint % 2 ** 64) for r in found)


def test_a_text_without_an_id_links_its_neighbours(spark, monkeypatch):
    # made up for the test: fingerprints 0, 4 bits and 8 bits away, the middle one without an id
    prints = {"a": 0, "b": 0b1111, "c": 0b11111111, "far": 2 ** 40 - 1}
    monkeypatch.setattr(simhash, "fingerprint_column", lambda text, k: F.element_at(F.create_map(*map(F.lit, sum(prints.items(), ()))), text))
    rows = [(1, "a"), (None, "b"), (2, "c"), (None, "far")]
    found = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.fingerprint): r.component_id for r in found} == {(1, 0): 1, (None, 15): 1, (2, 255): 1, (None, 2 ** 40 - 1): None}


@pytest.mark.parametrize("radius", [1, 4])
def test_masks_cover_every_pair_within_the_radius(radius):
    rng = np.random.default_rng(0)
    for family in range(3):
        masks = simhash.covering_masks(radius, family)
        for _ in range(2000):
            bits = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
            assert any(not m % 2 ** 64 & bits for m in masks)


def test_full_buckets_are_hashed_again_without_losing_links(spark):
    rng = np.random.default_rng(1)
    near = {int(sum(1 << int(b) for b in rng.choice(64, 3, replace=False))) for _ in range(150)} | {0}
    rows = [(i, p - 2 ** 64 if p >> 63 else p) for i, p in enumerate(sorted(near))]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, print long"), 4, bucket=20)
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_fingerprints_under_all_masks_are_not_broadcast(spark, monkeypatch):
    plans = []

    def store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(simhash, "materialize", store)
    prints = spark.range(1000).selectExpr("id AS node", "xxhash64(id) AS print")
    simhash.near_links(prints, 4)
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_dropping_near_duplicates_keeps_one_of_each_group_and_all_columns(spark):
    docs = odd_documents(spark)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert 3 in ids and 4 not in ids and None in ids and 0 in ids and 1 not in ids
    assert len([i for i in ids if i and i >= 200]) == 1
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_dropping_near_duplicates_judges_rows_that_repeat_an_id_by_their_text(spark):
    x, y, z = prose(980, 90), prose(981, 90), prose(982, 90)
    rows = [(3, x), (5, x), (5, y), (7, z), (7, z), (7, z), (None, y), (None, prose(983, 90)), (None, prose(983, 90))]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in kept) == Counter([(3, x), (5, y), (7, z), (None, prose(983, 90))])


def test_targets_fill_up_small_sources_first(spark):
    rows = spark.createDataFrame([("a", 60), ("a", 40), ("b", 1000), (None, 1000)], "source string, size long")
    found = mixing.source_targets(rows, {"a": 3, "b": 1, None: 2}, 1500 / 2100, 2).collect()
    assert {r.source: (r.source_size, r.start, r.target) for r in found} == {
        "a": (100, 0, 200.0), "b": (1000, 100, pytest.approx(1300 / 3)), None: (1000, 1100, pytest.approx(2600 / 3))}
    # weights in turn: 3, 1, 2; at three times the size everything is full
    assert {r.target for r in mixing.source_targets(rows, (3, 1, 2), 3.0, 2).collect()} == {200.0, 2000.0}


@pytest.mark.parametrize("few", [10_000, 0])
def test_more_sources_than_documents_of_most_are_mixed_alike(spark, monkeypatch, few):
    monkeypatch.setattr(mixing, "FEW_SOURCES", few)
    rows = [(i, "w " * (1 + i % 7), f"host{i % 300}") for i in range(900)] + [(1000 + i, "w " * 5, "hot") for i in range(450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_sizes(docs).collect()
    total, budget = sum(r.size for r in mixed), sum({r.source: r.target for r in mixed}.values())
    assert len(mixed) == len(rows) and budget == pytest.approx(1.5 * total)
    assert abs(sum(r.size * r.copies for r in mixed) - budget) <= 7
    taken = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert taken == Counter({r.doc_id: r.copies for r in mixed if r.copies})


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    docs = odd_documents(spark)
    mixed = mixing.mixed_sizes(docs)
    rows = mixed.collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    longest = max(r.size for r in rows)
    for s in {r.source for r in rows}:
        own = [r for r in rows if r.source == s]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 2 * longest
    assert {r.copies for r in rows} <= {0, 1, 2}
    assert mixed.exceptAll(mixing.mixed_sizes(docs.coalesce(1))).count() == 0
    taken = mixing.mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_passages_are_found_with_small_changes_and_clean_texts_left_alone(spark):
    shared = prose(900, 80).split()
    changed = [*shared[:30], "other", *shared[31:]]
    put = lambda seed, words: " ".join([*prose(seed, 100).split(), *words, *prose(seed + 50, 70).split()])
    texts = [(1, put(901, shared)), (2, put(902, changed)), (3, put(903, shared[:40])), (4, prose(904, 300)),
             (5, "of " * 90), (6, prose(905, 50) + " of" * 70), (7, None), (8, ""), (None, put(906, shared))]
    docs = spark.createDataFrame([(i, t, *[None] * 6) for i, t in texts], SCHEMA)
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == {(2, 1), (6, 5)}
    two = next(r for r in found if r.doc_id == 2)
    assert two.start_word == 100 and two.end_word == 180 and two.similarity >= 0.8
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_are_found_wherever_a_word_is_changed(spark):
    texts, copies = [], {}
    for n, words in enumerate((50, 60, 77, 100)):
        shared = prose(910 + n, words).split()
        texts.append((n, " ".join([*prose(920 + n, 90).split(), *shared, *prose(930 + n, 90).split()])))
        for at in range(words):
            copies[1000 * (n + 1) + at] = (n, words)
            changed = [*shared[:at], "other", *shared[at + 1:]]
            edges = prose(10_000 * (n + 1) + at, 160).split()
            texts.append((1000 * (n + 1) + at, " ".join([*edges[:80], *changed, *edges[80:]])))
    shared = prose(940, 95).split()  # two changes, with a short run of equal words between them
    texts += [(8, prose(941, 70) + " " + " ".join(shared)), (9, " ".join([*shared[:46], "x", *shared[47:58], "y", *shared[59:]]))]
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    rows = {(r.doc_id, r.other_doc_id): r for r in found if r.other_doc_id < 10}  # copies share parts with each other too
    assert set(rows) == {(i, n) for i, (n, _) in copies.items()} | {(9, 8)}
    for (i, _), r in rows.items():
        start, end = (0, 95) if i == 9 else (80, 80 + copies[i][1])
        assert abs(r.start_word - start) <= 5 and abs(r.end_word - end) <= 5 and r.similarity >= 0.8
        assert r.end_word - r.start_word >= 50


def test_a_passage_is_found_whole_though_earlier_documents_hold_its_parts(spark):
    shared, others = prose(950, 60).split(), prose(951, 60).split()
    put = lambda seed, words: " ".join([*prose(seed, 80).split(), *words, *prose(seed + 50, 80).split()])
    texts = [(1, put(960, shared[:30])), (2, put(961, shared)), (3, put(962, [*shared[:30], "other", *shared[31:]])),
             (11, put(971, others[:30])), (12, put(972, others[30:])), (13, put(973, others)), (14, put(974, others))]
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    whole = {(r.doc_id, r.other_doc_id) for r in found if r.start_word <= 80 and r.end_word >= 140}
    assert whole == {(3, 2), (14, 13)}


def test_passages_of_a_very_long_text_are_found_over_its_pages(spark):
    long = prose(2000, 30_000).split()
    texts = [(1, " ".join(long)), (2, None), (3, "")]
    starts = range(40, 29_000, 997)
    for i, at in enumerate(starts):
        length = 2500 if i == 5 else 60 + i
        texts.append((10 + i, " ".join([*prose(2100 + i, 30).split(), *long[at:at + length], *prose(2200 + i, 30).split()])))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = passages.repeated_passages(docs).collect()
    found = {r.doc_id: r for r in rows if r.other_doc_id == 1}
    assert set(found) == {10 + i for i in range(len(starts))}
    for i, at in enumerate(starts):
        r, length = found[10 + i], 2500 if i == 5 else 60 + i
        assert (r.start_word, r.end_word, r.other_start_word, r.other_end_word) == (30, 30 + length, at, at + length)
    # whole rows that repeat change nothing
    assert sorted(passages.repeated_passages(docs.union(docs)).collect()) == sorted(rows)


def test_the_longest_run_wins_where_words_repeat():
    here, there = ["a"] * 40 + ["b"] * 40, ["a"] * 27 + ["b"] * 27 + ["c"] * 10
    found = passages.align(here, there, [(0, 0), (30, 17), (40, 27)], 0.8, 50)
    assert (13, 67, 0, 54, 1.0) in found


def test_chains_ascend_in_both_texts():
    assert passages.chains([(0, 50), (10, 10), (20, 20), (30, 30)]) == [[(10, 10), (20, 20), (30, 30)], [(0, 50)]]
