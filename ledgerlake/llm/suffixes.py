"""Removal of long repeated byte strings: content-chosen anchors bring equal strings together, two-stage suffix sorting finds them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import BASE, BYTE_KEYS, power_tables, scramble, slices, text_bytes
from ledgerlake.session import fresh_dir
from ledgerlake.sources.tables import read_table

#: Bytes of the strings that anchors are chosen from, and of the common core that strings around an anchor share.
GRAM, CORE = 32, 200
#: Bytes of stretches that one suffix array covers.
BLOCK_BYTES = 1 << 19
#: Different stretches with one core; beyond this, their strings are counted by hash instead of sorted in one task.
MOST_STRETCHES = 20_000


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` bytes from each position on."""
    n = len(data)
    up, down = power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_KEYS[data] * up[:n], out=sums[1:])
    return scramble((sums[width:] - sums[:-width]) * down[: n + 1 - width])


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all `length`-byte strings into stretches with one anchor each: first start, end of starts, anchor.

    The anchor of a string is the place of its least gram hash (the first of equal
    ones), so equal strings have their anchors at the same distance, wherever they are.
    `ends` gives for each byte the end of its text; strings never cross it. A stretch is
    cut where the `CORE` bytes after the anchor no longer lie in the string; from there
    on, those before it do.
    """
    width = length - GRAM + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    marks = gram_hashes(data, GRAM)
    low = np.uint64((1 << 28) - 1)
    keyed = np.full(-(-len(marks) // width) * width, np.iinfo(np.uint64).max)
    keyed[: len(marks)] = marks & ~low | np.arange(len(marks), dtype=np.uint64)
    rows = keyed.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    anchor = (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & low).astype(np.int64)
    start = np.arange(starts)
    valid = start + length <= ends[:starts]
    after = anchor + CORE <= start + length
    key = np.where(valid, anchor * 2 + after, -1)
    first = np.flatnonzero(np.diff(key, prepend=-2))
    last = np.append(first[1:], starts)
    kept = key[first] >= 0
    return first[kept], last[kept], anchor[first[kept]]


def find_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for each stretch: document, first start, number of starts, hash of the core, hash of all bytes; the hashes make 128 bits."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 21):
            data, at = text_bytes(part["text"])
            first, last, anchor = stretches(data, np.repeat(at[1:], np.diff(at)), length)
            owner = np.searchsorted(at, first, "right") - 1
            cores = gram_hashes(data, CORE) if len(first) else np.zeros(0, np.uint64)
            after = anchor + CORE <= first + length
            core = scramble(cores[np.where(after, anchor, anchor + GRAM - CORE)] + after.astype(np.uint64)) if len(first) else cores
            raw = data.tobytes()
            marks = b"".join(hashlib.blake2b(raw[a : b + length - 1], digest_size=8).digest() for a, b in zip(first.tolist(), last.tolist()))
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].take(pa.array(owner)), pa.array(first - at[owner], pa.int64()), pa.array(last - first, pa.int32()),
                pa.array(core.view(np.int64)), pa.array(np.frombuffer(marks, np.int64)),
            ], ["doc_id", "first", "starts", "core", "mark"])


def suffix_array(text: bytes, depth: int) -> list[int]:
    """Suffix positions of `text` in order of their first `depth` bytes at least, by two-stage sorting.

    Only suffixes smaller than their successor are sorted directly. Each of the others
    is larger than its successor, so a scan over the array from the left meets the
    successor first and puts the suffix in the next free place of its first byte.
    """
    n = len(text)
    data = np.frombuffer(text, np.uint8)
    change = np.flatnonzero(np.diff(data.astype(np.int16), append=-1))
    run_end = change[np.searchsorted(change, np.arange(n))]
    following = np.append(data, 0)[run_end + 1]
    smaller = (following > data) & (run_end < n - 1)
    direct = np.flatnonzero(smaller).tolist()
    direct.sort(key=lambda k: text[k : k + depth])
    sizes = np.bincount(data, minlength=256)
    bucket_end = np.cumsum(sizes)
    free = (bucket_end - sizes).tolist()
    array = np.full(n, -1, np.int64)
    owners = data[direct] if direct else np.zeros(0, np.uint8)
    counts = np.bincount(owners, minlength=256)
    array[np.arange(len(direct)) + np.repeat(bucket_end - np.cumsum(counts), counts)] = direct
    order = array.tolist()
    is_direct = smaller.tolist()
    byte = text[n - 1]
    order[free[byte]] = n - 1
    free[byte] += 1
    for k in order:  # the list is filled while it is read
        before = k - 1
        if before >= 0 and not is_direct[before]:
            byte = text[before]
            order[free[byte]] = before
            free[byte] += 1
    return order


def repeated_starts(texts: list[bytes], starts: list[int], length: int) -> list[np.ndarray]:
    """For each text, which of its first `starts` positions begin a `length`-byte string that begins at another such position too."""
    whole = b"".join(texts)
    at = np.cumsum([0, *map(len, texts)])
    wanted = np.zeros(len(whole), bool)
    for begin, count in zip(at, starts):
        wanted[begin : begin + count] = True
    order = np.array(suffix_array(whole, length), np.int64)
    order = order[wanted[order]].tolist()
    found = np.zeros(len(whole), bool)
    last, string = -1, b""
    for k in order:
        this = whole[k : k + length]
        if this == string:
            found[last] = found[k] = True
        last, string = k, this
    return [np.flatnonzero(found[begin : begin + count]) for begin, count in zip(at, starts)]


def spans_of(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The bytes covered by strings of `length` that begin at sorted `starts`, as (start, end) runs."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.insert(cut + 1, 0, 0)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist()))


def cut_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted stretch, from documents joined with their lists of stretches."""
    for batch in batches:
        for at in range(0, len(batch), 64):
            rows = [
                {"core": w["core"], "alone": w["alone"], "doc_id": row["doc_id"], "first": w["first"], "starts": w["starts"], "bytes": data[w["first"] : w["first"] + w["starts"] + length - 1]}
                for row in batch.slice(at, 64).to_pylist() for data in [(row["text"] or "").encode()] for w in row["wanted"]
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=STRETCH)


STRETCH = pa.schema([("core", pa.int64()), ("alone", pa.bool_()), ("doc_id", pa.int64()), ("first", pa.int64()), ("starts", pa.int32()), ("bytes", pa.binary())])
SPAN = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def sorted_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings from stretches ordered by core: whole cores are gathered into blocks, each with a suffix array of its own."""

    def block(rows: list[dict]) -> pa.RecordBatch:
        repeated = repeated_starts([r["bytes"] for r in rows], [r["starts"] for r in rows], length)
        spans = [(r["doc_id"], r["first"] + a, r["first"] + b) for r, starts in zip(rows, repeated) if r["alone"] for a, b in spans_of(starts, length)]
        return pa.RecordBatch.from_arrays([pa.array([s[k] for s in spans], pa.int64()) for k in range(3)], schema=SPAN)

    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), 256):
            for row in batch.slice(at, 256).to_pylist():
                if size >= BLOCK_BYTES and row["core"] != held[-1]["core"]:
                    yield block(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
    if held:
        yield block(held)


def hashed_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Two hashes of every string that begins in a stretch, for cores with too many stretches to sort in one task."""
    for batch in batches:
        for at in range(0, len(batch), 64):
            for row in batch.slice(at, 64).to_pylist():
                marks = [hashlib.blake2b(row["bytes"][k : k + length], digest_size=16).digest() for k in range(row["starts"])]
                marks = np.frombuffer(b"".join(marks), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([
                    pa.array(marks[:, 0]), pa.array(marks[:, 1]), pa.array([row["doc_id"]] * row["starts"], pa.int64()), pa.array(row["first"] + np.arange(row["starts"])), pa.array([row["alone"]] * row["starts"]),
                ], ["mark_1", "mark_2", "doc_id", "start", "alone"])


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 64):
            rows = []
            for row in batch.slice(at, 64).to_pylist():
                data, runs = (row["text"] or "").encode(), []
                for start, end in sorted((s["start"], s["end"]) for s in row["spans"] or []):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    else:
                        runs.append({"start": start, "end": end})
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
                rows.append({"doc_id": row["doc_id"], "n_bytes": len(data), "removed": runs, "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))})
            run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(run)), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame, length: int = 400, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Documents without the bytes of any `length`-byte string that begins at a second place too.

    Texts are read as UTF-8; strings never cross documents, may overlap, and are judged
    on the whole input, so every copy is removed. Returns `doc_id`, `n_bytes`, `removed`
    (maximal runs of removed bytes) and `kept` (the other bytes, which may begin or end
    inside a character). Null and empty texts have nothing to remove; `doc_id` must be
    unique. Other columns are ignored.

    Equal strings choose equal anchors, so it is enough to compare the stretches of text
    around anchors with an equal core. Stretches that are equal as a whole are found by
    128 bits of hashes. Of each kind of the others one is sent, with all that share its core,
    to a task that finds equal strings as neighbours in a suffix array.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    kinds = "doc_id long, first long, starts int, core long, mark long"
    docs.mapInArrow(lambda rows: find_stretches(rows, length), kinds).write.parquet(f"{path}/stretches")
    found = spark.read.parquet(f"{path}/stretches")

    kind = ["core", "mark"]
    found.groupBy(*kind).agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "starts")).alias("at")).write.parquet(f"{path}/kinds")
    different = spark.read.parquet(f"{path}/kinds")
    cores = different.groupBy("core").agg(F.count("*").alias("stretches")).filter("stretches > 1")

    wanted = different.join(cores, "core").select("at.*", "core", (F.col("copies") == 1).alias("alone"), (F.col("stretches") > most_stretches).alias("many"))
    hot = not cores.filter(F.col("stretches") > most_stretches).isEmpty()

    def texts(some: DataFrame) -> DataFrame:
        lists = some.groupBy("doc_id").agg(F.collect_list(F.struct("first", "starts", "core", "alone")).alias("wanted"))
        return docs.join(lists, "doc_id").mapInArrow(lambda rows: cut_stretches(rows, length), "core long, alone boolean, doc_id long, first long, starts int, bytes binary")

    dealt = texts(wanted.filter("not many")).repartition("core").sortWithinPartitions("core")
    spans = dealt.mapInArrow(lambda rows: sorted_spans(rows, length), "doc_id long, start long, end long")
    copies = different.filter("copies > 1").select(*kind)
    spans = spans.union(found.join(copies, kind).select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("starts") + (length - 1)).alias("end")))
    if hot:
        strings = texts(wanted.filter("many")).mapInArrow(lambda rows: hashed_strings(rows, length), "mark_1 long, mark_2 long, doc_id long, start long, alone boolean")
        twice = strings.groupBy("mark_1", "mark_2").agg(F.count("*").alias("n")).filter("n > 1")
        spans = spans.union(strings.filter("alone").join(twice, ["mark_1", "mark_2"]).select("doc_id", "start", (F.col("start") + length).alias("end")))
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kinds = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return docs.join(lists, "doc_id", "left").mapInArrow(remove_spans, kinds)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    cleaned = without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
