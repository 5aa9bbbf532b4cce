"""Near-duplicate detection: SuperMinHash signatures, banding, exact verification and union-find grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.graph import Forest, components
from ledgerlake.llm.lookup import forget_kept
from ledgerlake.llm.words import scramble, shingles, slices
from ledgerlake.session import cut_lineage
from ledgerlake.sources.tables import read_table

BANDS, ROWS = 36, 6
#: Shingles of one side of a comparison; larger candidate clusters are compared block by block.
BLOCK_SHINGLES = 500_000
#: Cells of a matrix that common elements are counted with.
MATRIX_CELLS = 2 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)


def super_minhash(items: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    Each element deals the ranks 0, 1, 2 ... to the `size` places in an order of its
    own; a place keeps the least rank plus random fraction that it is dealt. Dealing
    stops as soon as the next rank can't lower any place, which for a large set is
    after the first one. Two sets agree in a place with a probability equal to their
    Jaccard similarity, with less variance than independent permutations give.
    """
    least = np.full(size, float(size))
    for at in range(0, len(items), 4096):
        part = items[at : at + 4096]
        lane, order = np.arange(len(part)), None
        for rank in range(size):
            if rank > least.max():
                break
            draw = scramble(part + np.uint64((int(STEP) * (2 * rank + 1)) & (2**64 - 1)))
            swap = rank + (draw % np.uint64(size - rank)).astype(np.int64)
            if rank == 0:
                place = first = swap
            else:
                if order is None:
                    order = np.tile(np.arange(size, dtype=np.int32), (len(part), 1))
                    order[lane, first] = 0
                place = order[lane, swap]
                order[lane, swap] = order[:, rank]
            value = rank + (scramble(draw + STEP) >> np.uint64(11)) * 2.0**-53
            np.minimum.at(least, place, value)
    return least


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    cells = signature.view(np.uint64).reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(cells.shape[1]):
        keys = scramble(keys * STEP + cells[:, k])
    return keys.view(np.int64)


def with_signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    forget_kept()
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingles(part["text"], width)
            marks = [(int(np.bitwise_xor.reduce(scramble(s + STEP)).view(np.int64)), int(s.sum().view(np.int64))) if len(s) else (None, None) for s in sets]
            keys = [band_keys(super_minhash(s)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([m[0] for m in marks], pa.int64()), pa.array([m[1] for m in marks], pa.int64()), pa.array(keys, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "mark_1", "mark_2", "keys"])


def with_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    forget_kept()
    for batch in batches:
        for part in slices(batch, "text"):
            sets = pa.array([s.tobytes() for s in shingles(part["text"], width)], pa.binary())
            yield pa.RecordBatch.from_arrays([part["cluster"], part["blocks"], part["doc_id"], sets], ["cluster", "blocks", "doc_id", "items"])


def similar_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets which a chain of similar ones connects: exact, by counted common elements.

    Every pair is tested on its full sets, but only links that join two trees are given,
    so there are fewer links than sets. The counts come from products of 0/1 matrices
    over the elements that occur in two sets or more. A few sets at a time are compared with
    those before them, over the elements that these few hold, so memory doesn't grow with
    the number of pairs.
    """
    size = np.array([len(s) for s in sets], np.int64)
    item = np.concatenate(sets)
    order = np.argsort(item, kind="stable")
    owner, item = np.repeat(np.arange(len(sets), dtype=np.int32), size)[order], item[order]
    column = np.cumsum(np.diff(item, prepend=item[:1]) != 0, dtype=np.int32)
    del item, order
    shared = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    owner, column = owner[shared], column[shared]
    columns = int(column.max(initial=-1)) + 1
    forest = Forest()
    few = max(16, MATRIX_CELLS // max(1, len(sets)))
    for low in range(0, len(sets), few):
        high = min(low + few, len(sets))
        held = np.zeros(columns, bool)
        held[column[(owner >= low) & (owner < high)]] = True
        wanted = held[column] & (owner < high)
        row, place = owner[wanted], (np.cumsum(held, dtype=np.int32) - 1)[column[wanted]]
        common = np.zeros((high - low, high), np.float32)
        strip = max(64, MATRIX_CELLS // high)
        for at in range(0, int(place.max(initial=-1)) + 1, strip):
            a, b = np.searchsorted(place, [at, at + strip])
            cells = np.zeros((high, int(place[b - 1]) + 1 - at), np.float32)
            cells[row[a:b], place[a:b] - at] = 1
            common += cells[low:] @ cells.T
        for x in range(max(low, 1), high):
            both = common[x - low, :x].astype(np.int64)
            for y in np.flatnonzero(100 * both >= percent * (size[x] + size[:x] - both)):
                if forest.link(x, int(y)):
                    yield x, int(y)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the group of near-duplicates that it belongs to.

    Words are runs of characters other than white space, with A-Z folded to lower case.
    A document's set holds its distinct runs of `width` words (its whole sequence when it
    has fewer words). Two documents are linked when they share at least `percent` per
    cent of the union of their sets; `component_id` is the smallest `doc_id` that a chain
    of links reaches and `kept` marks that document. Null, empty and blank texts have an
    empty set and are linked with nothing. Other columns of `docs` are ignored.

    Documents with equal sets are first reduced to one. Bands of SuperMinHash
    signatures gather the others into candidate clusters (a pair at the threshold shares
    no band once in about 50,000), inside which all links are confirmed on full sets. A
    cluster that is too large for one task is cut into blocks, and each task compares
    two blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marked = cut_lineage(docs.mapInArrow(lambda rows: with_signatures(rows, width), "doc_id long, n_shingles long, mark_1 long, mark_2 long, keys array<long>"))
    same = ["n_shingles", "mark_1", "mark_2"]
    firsts = marked.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min_by("keys", "doc_id").alias("keys"))
    firsts = cut_lineage(firsts)

    banded = firsts.select("first_id", "n_shingles", F.explode("keys").alias("key"))
    hubs = banded.groupBy("key").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).filter("n > 1").select("key", "hub")
    clusters = components(banded.join(hubs, "key").filter("first_id <> hub").select(F.col("first_id").alias("a"), F.col("hub").alias("b")))
    members = clusters.union(clusters.select("component", "component").distinct()).toDF("doc_id", "cluster")
    members = members.join(firsts.select(F.col("first_id").alias("doc_id"), "n_shingles"), "doc_id")
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(sizes, "cluster").select("doc_id", "cluster", "blocks")

    sets = docs.join(members, "doc_id").mapInArrow(lambda rows: with_sets(rows, width), "cluster long, blocks int, doc_id long, items binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "items")

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_pylist()
        links = list(similar_links([np.frombuffer(x.as_buffer(), np.uint64) for x in group["items"]], percent)) if len(ids) > 1 else []
        return pa.table({"a": pa.array([ids[x] for x, _ in links], pa.int64()), "b": pa.array([ids[y] for _, y in links], pa.int64())})

    # Stored, so that the workers that compare sets aren't joined by as many that group links.
    links = cut_lineage(dealt.groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long"))
    grouped = components(links).withColumnRenamed("node", "first_id")
    firsts = firsts.select(*same, "first_id").join(grouped, "first_id", "left")
    found = firsts.select(*same, F.coalesce("component", "first_id").alias("reached"))
    return marked.select("doc_id", *same).join(found, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("reached", "doc_id").alias("component_id"), (F.coalesce("reached", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates on runs of four words, over the whole documents table."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)
