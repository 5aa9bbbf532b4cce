"""Benchmark decontamination: spaced-seed hashing finds test passages in documents, even with replaced words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

#: Word positions that a seed reads; the others are ignored. Of any 13 words in a row with
#: 3 replaced, at least one placement of the first two seeds reads none of the replaced ones.
#: With the third this holds for shorter items of 6 words or more too. The others read an
#: item of 1 to 5 words as a whole.
SEEDS = ((0, 1, 3, 4), (0, 1, 2, 5), (0, 2, 3, 4), *(tuple(range(n)) for n in range(1, 6)))
#: Words in a row that are compared, and how many of them must agree.
WINDOW, AGREE = 13, 10
#: Seed hashes of the benchmark that are sent to the executors at once (some hundred bytes each with the item's words).
MOST_HASHES = 100_000


def plain_words(text: Column) -> Column:
    """The words of a text: runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def item_seeds(size: int) -> list[int]:
    """The numbers of the seeds that an item of so many words is looked for with."""
    return [0, 1] if size >= WINDOW else [0, 1, 2] if size >= 6 else [2 + size] if size else []


def seeded(table: DataFrame, text: str, keep: list[str], seeds: list[int], own: bool = False) -> DataFrame:
    """One row for each seed at each word position where it fits, with the words themselves; with `own`, only the seeds for a text's size."""
    words = table.select(*keep, plain_words(F.col(text)).alias("words"))
    last = F.size("words") - min(SEEDS[k][-1] + 1 for k in seeds)
    placed = words.select(*keep, "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    hashes = []
    for k in seeds:
        fits = F.col("at") + SEEDS[k][-1] < F.size("words")
        if own:
            fits &= F.least(F.size("words"), F.lit(WINDOW)).isin([n for n in range(1, WINDOW + 1) if k in item_seeds(n)])
        hashes.append(F.when(fits, F.xxhash64(F.lit(k), *(F.get("words", F.col("at") + o) for o in SEEDS[k]))))
    return placed.select(*keep, "words", "at", F.explode(F.array(*hashes)).alias("seed")).filter("seed is not null")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, most_hashes: int = MOST_HASHES) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    A document holds a passage of an item when 13 words in a row of the item agree with
    the document in at least 10 places (for a shorter item all its words, with the same
    share). Columns: `doc_id`, `item_id`, `agreeing` (most agreeing words in such a run)
    and `first_word` (where in the document the item begins, from 0). An item of fewer
    than 6 words must occur as a whole. Null and empty texts match nothing. A repeated
    item gives one pair.

    Seeds that agree in document and item only say where to look; around each, the words
    themselves are compared. The item side of the join is counted first and sent to the
    executors in parts of at most `most_hashes` rows, so documents are never shuffled; a
    larger benchmark takes more passes.
    """
    benchmark = benchmark.select("item_id", "text").distinct()
    sizes = benchmark.select(F.least(F.size(plain_words(F.col("text"))), F.lit(WINDOW)).alias("size")).distinct().collect()
    seeds = sorted({k for r in sizes for k in item_seeds(max(0, r["size"] or 0))}) or [0]
    items = seeded(benchmark, "text", ["item_id"], seeds, own=True)
    items = items.select("item_id", F.col("words").alias("item_words"), F.col("at").alias("item_at"), "seed")
    parts = max(1, -(-items.count() // most_hashes))
    placed = seeded(docs.select("doc_id", "text"), "text", ["doc_id"], seeds)

    # Each step stands in a projection of its own: the join then runs inside generated code, where
    # a document's words are only referred to, and the slice around a hit is all that is copied.
    begin = F.col("at") - F.col("item_at")
    skipped = F.greatest(-begin, F.lit(0))
    own = F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.size("item_words") - skipped)
    same = F.zip_with("own", F.slice("item_words", F.col("skipped") + 1, F.size("own")), lambda a, b: F.when(a == b, 1).otherwise(0))
    sums = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("same") - F.col("width") + 1, F.lit(1))),
        lambda k: F.aggregate(F.slice("same", k, F.col("width")), F.lit(0), lambda total, x: total + x),
    )
    found = None
    for part in range(parts):
        some = items.filter(F.pmod("seed", F.lit(parts)) == part) if parts > 1 else items
        hits = placed.join(F.broadcast(some), "seed")
        hits = hits.select("doc_id", "item_id", "item_words", begin.alias("first_word"), skipped.alias("skipped"), own.alias("own"), F.least(F.lit(WINDOW), F.size("item_words")).alias("width"))
        found = hits if found is None else found.union(hits)
    found = found.withColumn("same", same).select("doc_id", "item_id", "first_word", "width", F.array_max(sums).alias("agreeing"))
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("agreeing", (-F.col("first_word")).alias("back"), "width")).alias("best")).select("doc_id", "item_id", "best.*")
    return best.filter(F.col("agreeing") * WINDOW >= F.col("width") * AGREE).select("doc_id", "item_id", "agreeing", (-F.col("back")).alias("first_word"))


def leaked_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
