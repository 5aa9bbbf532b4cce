"""Source divergence equals a plain count over made-up documents; skybands never lose a leading term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from ledgerlake.llm import divergence

COLUMNS = "text string, lang string, source string, term int, n string, rank int"


def plain(rows, least_docs, k):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang or "", source or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang, source in groups:
        terms = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

        own, sources = shares(counts[lang, source]), [s for other, s in groups if other == lang]
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        far = [(-sum((own[t] - q) ** 2 // (own[t] + q) for t, q in shares(counts[lang, s]).items()), s.encode()) for s in sources if s != source]
        marks = [(-((own[t] - whole[t]) ** 2 // (own[t] + whole[t])), t.encode()) for t in terms if counts[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(far)), ("term", sorted(marks)[:k])):
            found += [(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(items)]
    return sorted(found)


def test_equals_a_plain_count(spark):
    rng = random.Random(5)
    words = ["Été", "ete", "Ärger", "漢字", "don't", "a1b", "É", "É", "\U0001F600", *(f"w{c}" for c in "abcdefghijklmnopq")]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ç", "", None]), 1, "x", 2) for _ in range(150)]
    rows += [(None, "en", "silent", 1, "x", 2), ("only once", "xx", "lone", 1, "x", 2), ("", "xx", "other", 1, "x", 2), rows[0], rows[0]]
    got = divergence.source_divergence(spark.createDataFrame(rows, COLUMNS).repartition(4), least_docs=3, k=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 3, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_skyband_keeps_every_term_with_few_above_it():
    rng = random.Random(6)
    rows = [("en", rng.choice("ab"), f"t{k}", rng.randint(1, 9), rng.randint(9, 20)) for k in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "source", "term", "n", "lang_n"])
    got = {(r["source"], r["term"]) for part in divergence.skyband(3)(iter([batch.slice(0, 700), batch.slice(700)])) for r in part.to_pylist()}
    above = {r[1:3]: sum(o[1] == r[1] and o[3] >= r[3] and o[4] <= r[4] and o[2] < r[2] for o in rows) for r in rows}
    assert got == {key for key, n in above.items() if n < 3}
