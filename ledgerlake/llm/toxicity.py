"""Toxicity scores: a learned lexicon, matched with misspellings by a Levenshtein automaton over its trie, read in context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.lookup import WordLookup
from ledgerlake.llm.words import slices
from ledgerlake.sources.tables import read_table

#: Labelled documents that a lexicon and its weights are learned from, at most.
SAMPLE_ROWS = 10_000
#: Lexicon entries, at most.
MOST_TERMS = 500
#: Counts of word beginnings that a task gathers before it hands them on.
MOST_COUNTS = 500_000
#: Words on each side of a term that are searched for quotation marks.
CONTEXT = 12
LETTERS = re.compile(r"[^\W\d_]+")
OPENING, CLOSING = re.compile(r"(^|[\s(])[\"“«„']"), re.compile(r"[\"”»“'][\s).,;:!?]*$")
#: What a word can be: no term, a term, a misspelt term, a word that begins with a stem.
NONE, TERM, MISSPELT, STEM = range(4)


class TermAutomaton:
    """Recognises terms, terms with one letter wrong, missing or added, and words that begin with a stem.

    It is the product of the lexicon's trie and a Levenshtein automaton for one error:
    a state is the set of (trie node, errors so far) that the letters read can have led
    to. States are made when first reached and steps are remembered, up to `limit`; then
    all are forgotten and made again as needed. Terms of fewer than five letters and stems
    must be spelt as they are.
    """

    def __init__(self, terms: list[str], stems: list[str], limit: int = 500_000) -> None:
        self.limit = limit
        self.children: list[dict[str, int]] = [{}]
        self.kind: dict[int, int] = {}
        self.depth = [0]
        for words, kind in ((terms, TERM), (stems, STEM)):
            for word in words:
                node = 0
                for letter in word:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.depth.append(self.depth[node] + 1)
                    node = self.children[node][letter]
                self.kind.setdefault(node, kind)
        self.sets = [self.closed({(0, 0)})]
        self.numbers = {self.sets[0]: 0}
        self.steps: dict[tuple[int, str], int] = {}

    def closed(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add what is reached by leaving out a letter of the term."""
        return frozenset(places | {(child, 1) for node, errors in places if not errors for child in self.children[node].values()})

    def step(self, state: int, letter: str) -> int:
        places = set()
        for node, errors in self.sets[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], errors))
            if not errors:
                places.add((node, 1))
                places |= {(child, 1) for child in self.children[node].values()}
        after = self.closed(places)
        if after not in self.numbers:
            self.numbers[after] = len(self.sets)
            self.sets.append(after)
        return self.numbers[after]

    def forget(self, state: int) -> int:
        """Drop all steps and all states but the first and the given one, whose new number is returned."""
        self.sets = list(dict.fromkeys((self.sets[0], self.sets[state])))
        self.numbers = {places: k for k, places in enumerate(self.sets)}
        self.steps = {}
        return len(self.sets) - 1

    def __call__(self, word: str) -> int:
        state, stem = 0, False
        for letter in word:
            if (state, letter) not in self.steps:
                if len(self.steps) >= self.limit:
                    state = self.forget(state)
                self.steps[state, letter] = self.step(state, letter)
            state = self.steps[state, letter]
            places = self.sets[state]
            if not places:
                break
            stem = stem or any(not errors and self.kind.get(node) == STEM for node, errors in places)
        kinds = {errors for node, errors in self.sets[state] if self.kind.get(node) == TERM and (not errors or self.depth[node] >= 5)}
        return TERM if 0 in kinds else STEM if stem else MISSPELT if kinds else NONE


@dataclass
class ToxicityModel:
    """A lexicon and the logistic weights of what is found with it."""

    terms: list[str]
    stems: list[str]
    weights: np.ndarray


def features(texts: list[str], words: WordLookup) -> np.ndarray:
    """For each text: terms, misspelt terms, stems and quoted terms found, the share of stems, and its length."""
    parts = [t.split(" ") for t in texts]
    rows = np.zeros((len(texts), 6))
    for row, own, kinds in zip(rows, parts, words(parts)):
        quoted = 0
        hits = [k for k, kind in enumerate(kinds) if kind]
        count = Counter(kinds[k] for k in hits)
        for k in hits:
            if kinds[k] != STEM and is_quoted(own, k):
                quoted += 1
                count[kinds[k]] -= 1
        row[:] = np.log1p([count[TERM], count[MISSPELT], count[STEM], quoted, 1000 * count[STEM] / (len(own) + 20), len(own)])
    return rows


def is_quoted(words: list[str], at: int) -> bool:
    """Whether a quotation opens at or before a word and closes at or after it, within the context window."""
    before = next((k for k in range(at, max(-1, at - CONTEXT), -1) if OPENING.search(words[k]) or k < at and CLOSING.search(words[k])), None)
    if before is None or not OPENING.search(words[before]):
        return False
    return any(CLOSING.search(w) for w in words[at : at + CONTEXT])


def word_kinds(automaton: TermAutomaton, words: list[str]) -> Iterator[int]:
    for word in words:
        yield max((automaton(part) for part in LETTERS.findall(word.lower())), default=NONE, key=(NONE, STEM, MISSPELT, TERM).index)


def count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents words begin with each string of 3 to 12 letters ('$' ends a word).

    A string can come more than once; its counts are then to be added.
    """
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            found = {w + "$" for w in LETTERS.findall((text or "").lower())}
            counts[toxic].update({w[:k] for w in found for k in range(3, 1 + min(len(w), 13))})
            if len(counts[0]) + len(counts[1]) > MOST_COUNTS:
                yield from counted_rows(counts)
                counts = {0: Counter(), 1: Counter()}
    yield from counted_rows(counts)


def counted_rows(counts: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
    words = list(counts[0] | counts[1])
    for at in range(0, len(words), 50_000):
        part = words[at : at + 50_000]
        yield pa.RecordBatch.from_pydict({"word": part, "toxic": pa.array([counts[1][w] for w in part], pa.int64()), "other": pa.array([counts[0][w] for w in part], pa.int64())})


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, other: int, lift: float = 4.5) -> tuple[list[str], list[str]]:
    """Terms and stems from the counts of word beginnings, those with the most evidence first.

    The shortest beginnings that are `lift` times as frequent in toxic documents are
    taken, each followed to longer ones while a single one of them covers nearly all its
    documents. One that so ends with the word is a term, another is a stem.
    """
    def stands_out(word: str) -> bool:
        a, b = counts[word]
        return (a + 0.5) * (other + 1) >= lift * (b + 0.5) * (toxic + 1)

    longer: dict[str, list[str]] = {}
    for word in counts:
        longer.setdefault(word[:-1], []).append(word)
    terms, stems = set(), set()
    for word in sorted(counts, key=len):
        if not stands_out(word) or any(word[:k] in counts and stands_out(word[:k]) for k in range(3, len(word))):
            continue
        while (after := max(longer.get(word, []), key=lambda w: counts[w][0], default=None)) and counts[after][0] >= 0.85 * counts[word][0]:
            word = after
        if word[-1] == "$":
            terms.add(word)
        elif len(word) >= 4:
            stems.add(word)

    def rank(word: str) -> tuple[float, str]:
        a, b = counts[word]
        return -(a + 0.5) / (b + 0.5) * a**0.5, word

    return [w[:-1] for w in sorted(terms, key=rank)], sorted(stems, key=rank)


def logistic_weights(x: np.ndarray, y: np.ndarray, strength: float = 0.5) -> np.ndarray:
    """Weights of a logistic regression with a ridge penalty, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), strength * np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(x.T * (p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn a lexicon and its weights from labelled documents.

    `labels` has `doc_id` and `toxic` (1 or 0; rows with another value or null are left
    out). At most `sample_rows` of them are used, those with the least hash of `doc_id`;
    only counts of word beginnings and six numbers a document reach the driver. Without
    any toxic or any other document the model scores all texts alike.
    """
    rows = labels.filter("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "toxic")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel([], [], np.array([0.0] * 6 + [5.0 if toxic else -5.0]))
    counted = texts.mapInArrow(count_beginnings, "word string, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counted = counted.filter(F.col("toxic") >= max(4, 0.025 * toxic)).orderBy(F.desc(F.expr("(toxic + 0.5) / (other + 0.5) * sqrt(toxic)")), "word").limit(20 * MOST_TERMS)
    terms, stems = choose_terms({r["word"]: (r["toxic"], r["other"]) for r in counted.collect()}, toxic, other)
    terms, stems = terms[:MOST_TERMS], stems[:MOST_TERMS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms, stems)
        words = WordLookup(lambda missing: word_kinds(automaton, missing))
        for batch in batches:
            for part in slices(batch, "text"):
                found = features([t or "" for t in part["text"].to_pylist()], words)
                yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(found.tolist(), pa.list_(pa.float64()))], ["toxic", "features"])

    sample = texts.mapInArrow(measure, "toxic int, features array<double>").collect()
    return ToxicityModel(terms, stems, logistic_weights(np.array([r["features"] for r in sample]), np.array([r["toxic"] for r in sample])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """`docs` with the toxicity (0 to 1) of each whole text in a column `name`, which replaces one of that name.

    Null and empty texts get the score of a text without terms. Rows stay in their
    partitions; the model, of bounded size, travels with the job.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(model.terms, model.stems)
        words = WordLookup(lambda missing: word_kinds(automaton, missing))
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = features([t or "" for t in part["text"].to_pylist()], words)
                scores = 1 / (1 + np.exp(-np.clip(found @ model.weights[:-1] + model.weights[-1], -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(name, "double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the labels of held-out ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
