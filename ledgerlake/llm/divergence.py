"""How sources of one language differ in their words: distances between sources, and the words that mark each."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices
from ledgerlake.session import fresh_dir
from ledgerlake.sources.tables import read_table

#: Folds A-Z to a-z and turns every other ASCII character but a-z into a space.
FOLD = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: About the bytes of counted terms that a task holds before it passes them on.
HELD_BYTES = 96 << 20
COUNTS = "lang string, source string, term string, n long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed as far as memory allows."""
    n: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counted in n.items():
            terms = list(counted)
            for at in range(0, len(terms), 50_000):
                part = terms[at : at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(part)), pa.repeat(source, len(part)), pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array([counted[t] for t in part], pa.int64()), pa.array([docs[lang, source][t] for t in part], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
        n.clear()
        docs.clear()

    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            for lang, source, text in zip(part["lang"].to_pylist(), part["source"].to_pylist(), part["text"].to_pylist()):
                terms = text.encode().translate(FOLD).split()
                n[lang, source].update(terms)
                docs[lang, source].update(set(terms))
            if sum(map(len, n.values())) * 250 > HELD_BYTES:
                yield from passed_on()
    yield from passed_on()


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """`lang`, `source`, `term`, `n` and `lang_n` of the terms that are in `least_docs` or more documents of the language.

    Sums by source come first, so that a frequent term brings a language no more rows
    than it has sources.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return whole.filter(F.col("docs") >= least_docs).select("lang", "term", "lang_n", "sources")


def share(n: Column | str, total: str) -> Column:
    """The smoothed share of a term that occurs `n` times, in billionths: 1 + floor(10^9 * (n + 2) / (total + 2 * terms)).

    Decimals keep it exact beyond 64 bits.
    """
    times = (F.col(n) if isinstance(n, str) else n).cast("decimal(18,0)") + 2
    return F.call_function("div", times * F.lit(10**9).cast("decimal(10,0)"), (F.col(total) + 2 * F.col("terms")).cast("decimal(20,0)")) + 1


def distance(p: str, q: str) -> Column:
    """floor((p - q)^2 / (p + q)) of two shares; both fit in 31 bits, so 64 bits hold the square."""
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(p) + F.col(q))


def skyband(k: int):
    """A map over batches that keeps, of each language and source, the terms that fewer than `k` others dominate.

    A term dominates another if its count in the source is no lower, its count in the
    language no higher and its UTF-8 form earlier. Whatever totals the shares are taken
    from later, a dominating term then ranks first, so the top `k` are never lost. The
    task holds the terms kept so far and a bounded number of new ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = None, []
        for batch in batches:
            fresh.append(batch)
            if sum(map(len, fresh)) >= 200_000:
                held, fresh = undominated(pa.Table.from_batches([*(held.to_batches() if held else []), *fresh]), k), []
        if fresh:
            held = undominated(pa.Table.from_batches([*(held.to_batches() if held else []), *fresh]), k)
        if held:
            yield from held.to_batches(max_chunksize=50_000)

    return run


def undominated(rows: pa.Table, k: int) -> pa.Table:
    """The rows that fewer than `k` rows of their language and source dominate."""
    rows = rows.combine_chunks()
    place = np.asarray(pc.rank(rows["term"], tiebreaker="dense"), np.int64)
    n, lang_n = -rows["n"].to_numpy(), rows["lang_n"].to_numpy()
    group = np.unique(np.stack([np.asarray(pc.rank(rows[c], tiebreaker="dense"), np.int64) for c in ("lang", "source")]), axis=1, return_inverse=True)[1].ravel()
    # In this order no row comes before one that dominates it.
    order = np.lexsort([place, lang_n, n, group])
    keys = np.stack([n, lang_n, place])[:, order]
    kept = []
    for a, b in zip(*(lambda cut: (cut[:-1], cut[1:]))(np.append(np.flatnonzero(np.diff(group[order], prepend=-1)), len(order)))):
        band = np.zeros((3, 0), np.int64)
        for at in range(a, b, 512):
            part = keys[:, at : min(at + 512, b)]
            others = np.concatenate([band, part], axis=1)
            above = (others[0] <= part[0][:, None]) & (others[1] <= part[1][:, None]) & (others[2] < part[2][:, None])
            stays = above.sum(axis=1) < k
            band = np.concatenate([band, part[:, stays]], axis=1)
            kept.append(order[at : at + len(stays)][stays])
    return rows.take(pa.array(np.concatenate(kept)))


def source_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of `distance` over terms for each two sources of a language, a bounded number of terms at a time.

    A row has the places of the sources that use a term (`at`), the term's share in each,
    and the share that an absent term has in every source (`rest`).
    """
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            rest = np.asarray(rows["rest"][0].values, np.int64)
            step = max(1, 4_000_000 // len(rest))
            for begin in range(0, len(rows), step):
                part = rows.slice(begin, step)
                table = np.repeat(rest[:, None], len(part), axis=1)
                term = np.repeat(np.arange(len(part)), np.asarray(pc.list_value_length(part["at"])))
                table[np.asarray(pc.list_flatten(part["at"])), term] = np.asarray(pc.list_flatten(part["shares"]))
                for k in range(len(rest) - 1):
                    gap = table[k + 1 :] - table[k]
                    sums = (gap * gap // (table[k + 1 :] + table[k])).sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(sums)), pa.repeat(pa.scalar(k, pa.int32()), len(sums)), pa.array(np.arange(k + 1, len(rest)), pa.int32()), pa.array(sums)],
                        ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, k: int = 10) -> DataFrame:
    """How the word use of each source departs from that of other sources and of its whole language.

    Terms are runs of letters A-Z (folded) and characters beyond ASCII; a language keeps
    those in `least_docs` or more of its documents. Gives `lang`, `source`, `part`,
    `item`, `value` and `rank`: part 'pair' holds the distance to every other source of
    the language, part 'term' the `k` terms that most exceed their share in the language.

    Null texts, languages and sources count as ''. Repeated rows count as often as they
    occur. A source without terms is still compared; ties rank by the item's UTF-8 form.
    An empty table gives no rows. Other columns are ignored.

    Counts are summed before any group is formed. Words of a language are spread over all
    tasks; a group never meets in one task but for the few terms its skybands keep.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "divergence")
    term_counts(docs, least_docs).write.parquet(f"{path}/terms")
    terms = spark.read.parquet(f"{path}/terms")
    counts = terms.select("lang", "term", "lang_n", F.explode("sources").alias("of")).select("lang", "of.source", "term", "of.n", "lang_n")

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    (named.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
     .withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).write.parquet(f"{path}/groups"))
    groups = spark.read.parquet(f"{path}/groups")

    band = counts.mapInArrow(skyband(k), counts.schema).repartition("lang", "source").mapInArrow(skyband(k), counts.schema)
    marks = band.join(groups, ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("lang_n", "lang_total")}).filter("p > q")
    marks = ranked(marks.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value")))

    used = counts.join(groups, ["lang", "source"]).select("lang", "term", F.struct("at", share("n", "total").alias("share")).alias("of"))
    rest = groups.filter("terms > 0").select("lang", F.struct("at", share(F.lit(0), "total").alias("share")).alias("of"))
    rest = rest.groupBy("lang").agg(F.sort_array(F.collect_list("of"))["share"].alias("rest"))
    used = used.groupBy("lang", "term").agg(F.collect_list("of").alias("of")).join(rest, "lang")
    sums = used.select("lang", F.col("of.at").alias("at"), F.col("of.share").alias("shares"), "rest").mapInArrow(source_distances, "lang string, a int, b int, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sums = sums.select("lang", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("of"), "value")
    pairs = groups.select("lang", "source", F.col("at").alias("a")).join(groups.select("lang", F.col("source").alias("item"), F.col("at").alias("b")), "lang").filter("a != b")
    pairs = pairs.join(sums.select("lang", "of.a", "of.b", "value"), ["lang", "a", "b"], "left")
    pairs = ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")))
    return pairs.union(marks.filter(F.col("rank") <= k))


def ranked(found: DataFrame) -> DataFrame:
    """Add the `rank` of each item of a language and source: higher values first, then the earlier UTF-8 form."""
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source of the documents table against the other sources and the whole of its language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
