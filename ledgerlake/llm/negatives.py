"""Hard negatives for contrastive training: rows of other labels that score close below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir

#: Anchors that travel to the workers at once, and anchors and rows that are scored in one step.
SHARED_ANCHORS, ANCHOR_STEP, ROW_STEP = 50_000, 256, 4096


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """One row for each `vec_id` with its `label` and the integers floor(scale * x) as `vector`, saved for several passes.

    Rows without an id, a label or a whole finite vector are left out. The number of
    partitions is given, so that Spark doesn't join them: scoring a row costs far more than reading it.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("of"))
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "vectors")
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "vec_id").groupBy("vec_id").agg(F.min("of").alias("of"))
    rows.select("vec_id", "of.*").write.parquet(path)
    return spark.read.parquet(path)


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row of integers for each vector; shorter ones end in zeros."""
    size = np.asarray(vectors.value_lengths(), np.int64)
    out = np.zeros((len(size), int(size.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = np.asarray(vectors.flatten(), np.int64)
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices; floating point serves while it is exact, as it is faster."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the first `k` entries of each group, higher scores first, then smaller ids."""
    order = np.lexsort([ids, -scores, groups])
    first = np.flatnonzero(np.diff(groups[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order))) < k]


def search(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """For each anchor and slot, the best `k` rows of all that fall into the slot: `anchor_id`, `slot`, `vec_id`, `score`.

    `anchors` have `vec_id`, `label`, `vector` and `limits`. Without limits, an anchor's
    one slot takes other rows of its label. With limits, descending upper bounds, it
    takes rows of other labels, and slot j those that score above limit j + 1 but not
    above limit j. Each row so belongs to one slot at most.

    Anchors go to the workers in parts of about `SHARED_ANCHORS`, each part against all
    rows where they lie. A task keeps the best `k` for each slot as it reads, so few rows
    are shuffled and no label or group of equal vectors meets in one task.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "anchors")
    parts = max(1, -(-anchors.count() // SHARED_ANCHORS))
    anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).write.parquet(path)
    found, stored = [], spark.read.parquet(path)
    for part in range(parts):
        own = stored.filter(F.col("part") == part).drop("part")
        shared = spark.sparkContext.broadcast(own.toArrow().combine_chunks())
        found.append(rows.mapInArrow(scorer(shared, k), "anchor_id long, slot int, vec_id long, score long"))
    union = found[0]
    for other in found[1:]:
        union = union.union(other)
    return top(union, ["anchor_id", "slot"], k, "score", "vec_id").drop("rank")


def scorer(shared, k: int):
    """A map over batches of rows that gives the best `k` of them for each slot of the shared anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: pa.Table = shared.value
        if not len(anchors):
            return
        column = {c: anchors[c].combine_chunks() for c in anchors.column_names}
        vectors, limits = matrix(column["vector"]), matrix(column["limits"])
        ids, labels = np.asarray(column["vec_id"]), np.asarray(column["label"])
        mining, slots = limits.shape[1] > 0, max(1, limits.shape[1])
        held = [np.zeros((3, 0), np.int64) for _ in range(0, len(ids), ANCHOR_STEP)]
        for part in growing_parts(batches):
            their, row_ids, row_labels = matrix(part["vector"]), np.asarray(part["vec_id"]), np.asarray(part["label"])
            for step, begin in enumerate(range(0, len(ids), ANCHOR_STEP)):
                own = slice(begin, begin + ANCHOR_STEP)
                scores = inner_products(vectors[own], their)
                same = labels[own, None] == row_labels
                if mining:
                    # How many limits a score doesn't exceed: with none it lies above all slots.
                    slot = sum((scores <= limits[own, j, None]).astype(np.int64) for j in range(slots)) - 1
                    fits = ~same & (slot >= 0)
                else:
                    slot, fits = np.zeros_like(scores), same & (ids[own, None] != row_ids)
                fits &= scores >= floor_of(held[step], slots, k, len(scores))[np.arange(len(scores))[:, None], slot]
                anchor, row = np.nonzero(fits)
                new = np.stack([anchor * slots + slot[anchor, row], scores[anchor, row], row_ids[row]])
                both = np.concatenate([held[step], new], axis=1)
                held[step] = both[:, best(*both, k)]
        for step, (group, score, row_id) in enumerate(held):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[step * ANCHOR_STEP + group // slots]), pa.array((group % slots).astype(np.int32)), pa.array(row_id), pa.array(score)],
                ["anchor_id", "slot", "vec_id", "score"])

    return run


def growing_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small parts first, up to `ROW_STEP` rows, since without a score to beat every row is a candidate."""
    seen = 0
    for batch in batches:
        at = 0
        while at < len(batch):
            part = batch.slice(at, min(ROW_STEP, max(64, seen)))
            yield part
            at += len(part)
            seen += len(part)


def floor_of(held: np.ndarray, slots: int, k: int, anchors: int) -> np.ndarray:
    """The score that a further row must reach in each slot of each anchor: the last one held if `k` are, else any."""
    floor = np.full(anchors * slots, np.iinfo(np.int64).min)
    group, score, _ = held
    last = np.flatnonzero(np.diff(group, append=-1))
    full = np.diff(last, prepend=-1) >= k
    floor[group[last[full]]] = score[last[full]]
    return floor.reshape(anchors, slots)


def top(found: DataFrame, by: list[str], k: int, score: str, row_id: str) -> DataFrame:
    """The first `k` rows of each group with their `rank`: higher scores first, then smaller ids."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the `negatives` best rows of other labels that score `low` to `high` percent of the positive.

    `rows` have `vec_id`, `label` and `embedding`; components count as floor(scale * x)
    and a score is the inner product of the integers. An anchor's positives are its best
    `positives` other rows of its label. Gives `anchor_id`, `positive_id`, `rank`,
    `negative_id`, `positive_score` and `negative_score`.

    Rows without an id, a label or a whole finite vector take no part. Of rows that share
    a `vec_id`, the one of least label, then vector counts. Missing components of a
    shorter vector count as 0. Equal scores rank by smaller id. Scores must fit in 64
    bits. Other columns are ignored; an empty table or one without anchors gives no rows.

    The upper limits of an anchor's positives cut the scores into slots. A window
    consists of the slots from its own limit down, so one search that keeps the best of
    each slot answers all windows of an anchor, however they overlap.
    """
    rows = usable(rows, scale)
    anchors = rows.filter(is_anchor)
    found = search(rows, anchors.withColumn("limits", F.array().cast("array<long>")), positives)
    path = fresh_dir(rows.sparkSession, "positives")
    # A window around a score below 0 is empty.
    found.filter("score >= 0").selectExpr("anchor_id", "vec_id AS positive_id", "score AS positive_score", f"{high} * score DIV 100 AS upper").write.parquet(path)
    pairs = rows.sparkSession.read.parquet(path)

    # Every anchor gets as many limits; those added lie below all scores.
    limits = F.concat(F.sort_array(F.collect_list("upper"), asc=False), F.array_repeat(F.lit(-(1 << 63)), positives))
    limits = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.slice(limits, 1, positives).alias("limits"))
    found = search(rows, anchors.join(limits, "vec_id"), negatives)
    # A slot lies wholly inside a window or outside, so this adds up the slots from each limit down.
    windows = pairs.join(found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}), "anchor_id").filter(
        f"negative_score <= upper AND 100 * negative_score >= {low} * positive_score")
    return top(windows, ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
