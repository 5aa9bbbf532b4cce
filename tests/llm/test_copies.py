"""Exact copies, near-copies, repeated passages and benchmark leaks against brute-force versions on made-up texts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import decontaminate, exact, graph, lookup, near, suffixes

WORDS = [a + b for a in "ba do ki lu me no".split() for b in "ra sti on el um za".split()]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up documents: copies, near-copies, shared passages, and odd rows."""
    rng = random.Random(5)
    base, passage = sentence(rng, 80), sentence(rng, 90)
    rows: list[str | None] = [None, "", " \t\n", "One", "one", "two  words", base, base.replace(" ", "\n"), base.upper(), "é" * 300 + passage]
    for _ in range(30):
        words = base.split()
        for at in rng.sample(range(80), rng.randint(1, 6)):
            words[at] = "changed" + str(rng.randint(0, 3))
        rows.append(" ".join(words))
    rows += [sentence(rng, 20) + " " + passage + " " + sentence(rng, 20) for _ in range(4)]
    rows += [sentence(rng, 50) for _ in range(20)] + ["ab " * 400, sentence(rng, 9000)]
    return list(enumerate(rows, 1))


def table(spark, rows):
    """The documents table with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], "doc_id long, text string, keep_id string, n_shingles int, cluster string")


def test_exact_copies_follow_the_text_without_white_space(spark, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups["".join(c for c in t or "" if c not in exact.IGNORED)].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    for digest in (F.md5, lambda text: F.substring(F.md5(text), 1, 2)):  # the second one collides
        got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact.exact_duplicates(table(spark, texts), digest).collect()}
        assert got == expected


def test_one_row_of_each_text_stays(spark):
    rows = [(None, "a b"), (7, "ab"), (9, "ab"), (None, "c"), (None, "c"), (5, "d"), (5, "d "), (5, "e"), (None, None), (3, "f")]
    docs = table(spark, rows)
    for digest in (F.md5, lambda text: F.lit("00")):  # the second one always collides
        kept = [(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact.exact_duplicates(docs, digest).filter("kept").collect()]
        assert sorted(kept, key=str) == sorted([(7, 7, 3), (None, None, 2), (5, 5, 2), (5, 5, 1), (None, None, 1), (3, 3, 1)], key=str)
    left = corpus_pipeline.drop_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted([(r["doc_id"], r["text"]) for r in left.collect()], key=str) == sorted([(7, "ab"), (None, "c"), (5, "d "), (5, "e"), (None, None), (3, "f")], key=str)


def test_near_copies_without_a_number(spark):
    text = " ".join(WORDS)
    docs = table(spark, [(None, text), (4, text + " more"), (None, "quite another text"), (None, None)])
    assert sorted([(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()], key=str) == sorted([(4, text + " more"), (None, "quite another text"), (None, None)], key=str)


def shingle_sets(texts, width):
    for i, t in texts:
        words = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        yield i, {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("block", [500_000, 300])
def test_near_copies_equal_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    sets, forest = dict(shingle_sets(texts, 4)), graph.Forest()
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                forest.link(a, b)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near.near_duplicates(table(spark, texts), width=4).collect()}
    assert got == {i: (len(s), forest.root(i)) for i, s in sets.items()}


def test_sets_are_compared_before_their_links_are_grouped(spark, texts, monkeypatch):
    plans = []

    def noted(links):
        plans.append(links._jdf.queryExecution().optimizedPlan().toString())
        return graph.components(links)

    monkeypatch.setattr(near, "components", noted)
    near.near_duplicates(table(spark, texts)).collect()
    assert len(plans) == 2 and not any("InArrow" in plan for plan in plans)


def test_many_small_sets_are_compared_in_little_memory():
    sets = [np.array([10 * (k // 4), 10 * (k // 4) + 1, 10 * (k // 4) + 2 + k % 4 // 3], np.uint64) for k in range(8000)]
    tracemalloc.start()
    links = list(near.similar_links(sets, 80))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Of each four sets, three are equal and the fourth shares half of its union with them.
    assert links == [(k + i, k) for k in range(0, 8000, 4) for i in (1, 2)]
    assert peak < 100 << 20


def test_comparing_documents_frees_encoders_of_earlier_stages():
    made = []
    encoder = lookup.kept_by_worker(lambda: made.append(1))
    encoder()
    encoder()
    assert len(made) == 1
    for work in (near.with_signatures, near.with_sets):
        made.clear()
        assert list(work(iter([]), 4)) == []
        encoder()
        assert len(made) == 1


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(1, 200)] + [(500, 400), (400, 400), (7, 7)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()}
    assert got == {**{k: 1 for k in range(2, 201)}, 500: 400}


@pytest.mark.parametrize("most_stretches", [20_000, 1])
def test_repeated_passages_equal_counted_strings(spark, texts, most_stretches):
    length, counts = 400, Counter()
    data = {i: (t or "").encode() for i, t in texts}
    for d in data.values():
        counts.update(d[k : k + length] for k in range(len(d) - length + 1))
    expected = {}
    for i, d in data.items():
        gone = set()
        for k in range(len(d) - length + 1):
            if counts[d[k : k + length]] > 1:
                gone.update(range(k, k + length))
        expected[i] = bytes(b for k, b in enumerate(d) if k not in gone)
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffixes.without_repeats(table(spark, texts), length, most_stretches).collect()}
    assert got == expected
    assert any(len(got[i]) < len(d) for i, d in data.items())


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(3)
    for _ in range(100):
        text = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 40)))
        assert suffixes.suffix_array(text, 50) == sorted(range(len(text)), key=lambda k: text[k:])


def test_leaks_are_found_with_replaced_words(spark):
    rng = random.Random(8)
    item = sentence(rng, 30).split()
    spoilt = [w if k % 6 else "other" for k, w in enumerate(item)]
    half = item[:8] + sentence(rng, 22).split()
    docs = [(1, sentence(rng, 50) + " " + " ".join(item).upper()), (2, " ".join(spoilt) + " " + sentence(rng, 9)), (3, " ".join(half)), (4, None), (5, ""), (6, ", ".join(item[10:25]))]
    items = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    for most in (100_000, 10):
        got = decontaminate.benchmark_leaks(table(spark, docs), items, most).collect()
        assert sorted((r["doc_id"], r["item_id"], r["first_word"]) for r in got) == [(1, 9, 50), (2, 9, 0), (6, 9, -10)]


def test_short_items_are_found_with_every_allowed_replacement(spark):
    docs, items, expected = [], [], set()
    for size in range(1, 14):
        words = [f"w{size}x{k}" for k in range(size)]
        items.append((size, " ".join(words)))
        for gone in combinations(range(size), 3 * size // 13 if size > 5 else 0):
            expected.add((len(docs), size))
            docs.append((len(docs), " ".join("other" if k in gone else w for k, w in enumerate(words))))
    docs.append((len(docs), "w5x0 w5x1 other w5x3 w5x4"))
    got = decontaminate.benchmark_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == expected


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (exact.exact_duplicates(none), near.near_duplicates(none), suffixes.without_repeats(none), decontaminate.benchmark_leaks(none, items)):
        assert result.count() == 0
