"""Token-id files: canonical length-limited Huffman codes in independent blocks, with bit offsets to start decoding from."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerlake.llm.bpe import COMMON, COMMON_SPLIT, part_words
from ledgerlake.llm.lookup import WordLookup, joined_values, kept_by_worker
from ledgerlake.llm.words import slices
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import remove_folder
from ledgerlake.sources.tables import read_table

#: Longest code in bits; the decoding table has two to this power entries.
LONGEST = 18
#: Ids between two bit offsets inside a document.
STRIDE = 512
#: Bytes of codes in a block, at which the next one begins.
BLOCK_BYTES = 1 << 20
#: The character that stands for each byte in a byte-level vocabulary: its own if it is visible, else the next one from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: chr(b) for b in VISIBLE} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code lengths of at most `longest` bits that make the counted symbols shortest in total; 0 where the count is 0.

    Package-merge: in each round the cheapest packages of the round before are paired
    and merged with the single symbols; a symbol's length is the number of rounds in
    which it is among the chosen.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    rounds, packages = [], np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        place = np.argsort(merged, kind="stable")
        rounds.append(place < len(weights))
        merged = merged[place]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(used) - 2
    for single in reversed(rounds):
        symbols = int(single[:chosen].sum())
        lengths[order[:symbols]] += 1
        chosen = 2 * (chosen - symbols)
    return lengths


class Codes:
    """The canonical codes of given lengths: symbols by length, then by number, take consecutive codes."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort([np.arange(len(lengths)), lengths])
        self.order = order[lengths[order] > 0]
        spans = 1 << (LONGEST - self.lengths[self.order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = (np.cumsum(spans) - spans).astype(np.uint64) >> (LONGEST - self.lengths[self.order]).astype(np.uint64)
        self.symbols = np.zeros(1 << LONGEST, np.int32)
        self.symbols[: spans.sum()] = np.repeat(self.order, spans)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of `ids` in a row, padded to whole bytes, and the bit at which every `STRIDE`th id starts."""
        length = self.lengths[ids]
        at = np.cumsum(length) - length
        total = int(length.sum())
        word, free = at >> 6, 64 - (at & 63) - length
        code = self.codes[ids]
        high = np.where(free >= 0, code << np.maximum(free, 0).astype(np.uint64), code >> np.maximum(-free, 0).astype(np.uint64))
        out = np.zeros(total // 64 + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(high, first) if len(first) else 0
        over = np.flatnonzero(free < 0)
        out[word[over] + 1] |= code[over] << (64 + free[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[: (total + 7) // 8], at[::STRIDE]

    def unpack(self, data: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids from bit offsets `starts`, `counts` at each, in that order: all offsets advance together, one table look-up an id."""
        words = np.frombuffer(data + bytes(16 + -len(data) % 8), ">u8").astype(np.uint64)
        begin = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        bit, begin, counts = starts[order].astype(np.int64), begin[order], counts[order]
        out = np.zeros(int(counts.sum()), np.int32)
        for k in range(int(counts.max(initial=0))):
            lanes = int(np.searchsorted(-counts, -k, "left"))
            bit, begin = bit[:lanes], begin[:lanes]
            word, shift = bit >> 6, (bit & 63).astype(np.uint64)
            window = words[word] << shift | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
            symbol = self.symbols[window >> np.uint64(64 - LONGEST)]
            out[begin + k] = symbol
            bit = bit + self.lengths[symbol]
        return out


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """`doc_id` and the ids of each whole text with `end_id` after them, as little-endian 32-bit integers.

    The tokenizer must be one in which a space that precedes a word belongs to it, so
    words can be encoded apart. No begin or end tokens of its own are added. Null and
    empty texts give the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text", 1 << 21):
                data, ends = joined_values(words, part_words(part["text"]))
                data, ends = data.to_pybytes(), ends.tolist()
                ids = [data[a:b] + end for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


@kept_by_worker
def word_encoder(definition: str) -> WordLookup:
    """Gives words their ids; a worker keeps it, with all it has learned, for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordLookup(word_ids(Tokenizer.from_str(definition)), limit=24 << 20)


def piece_ids(model: models.Model) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """A function that gives the ids of pieces of the split pattern by the library's model alone; pieces hold no zero character."""

    def run(pieces: Iterable[str]) -> Iterator[bytes]:
        signs = "\0".join(pieces).encode().decode("latin-1").translate(BYTE_SIGNS)
        return (array("I", [token.id for token in model.tokenize(piece)]).tobytes() for piece in (signs.split(BYTE_SIGNS[0]) if signs else []))

    return run


def word_ids(tokenizer: Tokenizer) -> Callable[[list[str]], Iterator[bytes]]:
    """A function that gives the ids of words, many of them in one call.

    A byte-level tokenizer splits words of common characters as `COMMON_SPLIT` does, so
    their pieces go straight to its model, which spares the library keeping track of
    places in the text. Of the others, words that start with a space and hold no other
    follow each other in one text, in which a token that starts with a space begins a
    word. What is left is encoded alone.
    """
    level, added = tokenizer.pre_tokenizer, [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    direct = isinstance(level, pre_tokenizers.ByteLevel) and level.use_regex and not level.add_prefix_space and tokenizer.normalizer is None
    special = re.compile("|".join(added) or "(?!)").search
    pieces = WordLookup(piece_ids(tokenizer.model), limit=24 << 20)
    spaced = np.zeros(max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1, bool)
    spaced[[number for token, number in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True

    def run(words: list[str]) -> Iterator[bytes]:
        common = [w for w in words if not w or direct and COMMON.fullmatch(w) and not special(w)]
        found = dict(zip(common, map(b"".join, pieces(map(COMMON_SPLIT.findall, common))), strict=True))
        joined = [w for w in words if w not in found and w[0] == " " and w.count(" ") == 1]
        for at in range(0, len(joined), 5_000):
            part = joined[at : at + 5_000]
            ids = np.array(tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(spaced[ids])
            data = ids.tobytes()
            found.update((w, data[4 * a : 4 * b]) for w, a, b in zip(part, starts, [*starts[1:], len(ids)], strict=True))
        return (found[w] if w in found else np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words)

    return run


def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 256):
            own = np.bincount(np.frombuffer(b"".join(batch["ids"].slice(at, 256).to_pylist()), "<u4"), minlength=len(total))
            own[: len(total)] += total
            total = own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write `doc_id` and `ids` (32-bit integers) below a new folder `path`, in ascending order of `doc_id`.

    `path/codes` holds the code length of each id, `path/blocks` one row for each block:
    its place, its documents with their numbers of ids, their codes one after the other,
    each from a whole byte, and a bit offset for each document's start and every
    `STRIDE`th id after it. A block can be decoded without any other.

    Ids are counted over the whole table and the sums, no more than the vocabulary has
    entries, give the codes. Documents are dealt out by ranges of `doc_id`.
    """
    spark = tokens.sparkSession
    tokens.write.option("compression", "zstd").parquet(f"{path}/ids")
    tokens = spark.read.parquet(f"{path}/ids")
    counted = tokens.mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in counted), default=0) + 1, np.int64)
    for row in counted:
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(int(k), int(lengths[k])) for k in np.flatnonzero(lengths)], "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(lengths)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [np.frombuffer(x, "<u4") for x in part["ids"].to_pylist()]
                packed = [codes.pack(x) for x in ids]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array([p for p, _ in packed], pa.binary()), pa.array([o for _, o in packed], pa.list_(pa.int64())),
                ], ["doc_id", "n_ids", "codes", "offsets"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before, held, size = None, 0, [], 0

        def block() -> pa.RecordBatch:
            starts = np.cumsum([0, *(len(r["codes"]) for r in held)]) * 8
            return pa.RecordBatch.from_pylist([{
                "part": first, "before": before, "docs": [r["doc_id"] for r in held], "n_ids": [r["n_ids"] for r in held],
                "offsets": np.concatenate([r["offsets"] + s for r, s in zip(held, starts)]).astype(np.int64).tolist(), "codes": b"".join(r["codes"] for r in held),
            }], schema=schema)

        schema = pa.schema([("part", pa.int64()), ("before", pa.int64()), ("docs", pa.list_(pa.int64())), ("n_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("codes", pa.binary())])
        for batch in batches:
            for at in range(0, len(batch), 256):
                for row in batch.slice(at, 256).to_pylist():
                    first = row["doc_id"] if first is None else first
                    held.append(row | {"offsets": np.array(row["offsets"], np.int64)})
                    size += len(row["codes"])
                    if size >= BLOCK_BYTES:
                        yield block()
                        before += sum(r["n_ids"] for r in held)
                        held, size = [], 0
        if held:
            yield block()

    # Ranges are found by reading what is dealt out twice, so codes are stored before that; they take a third of the ids' space.
    tokens.mapInArrow(encoded, "doc_id long, n_ids long, codes binary, offsets array<long>").write.option("compression", "none").parquet(f"{path}/unordered")
    remove_folder(spark, f"{path}/ids")
    dealt = spark.read.parquet(f"{path}/unordered").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kinds = "part long, before long, docs array<long>, n_ids array<long>, offsets array<long>, codes binary"
    dealt.mapInArrow(blocks, kinds).write.option("compression", "none").parquet(f"{path}/blocks")
    remove_folder(spark, f"{path}/unordered")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it) and `ids` (32-bit integers) from the files below `path`."""
    lengths = np.zeros(1 + (spark.read.parquet(f"{path}/codes").agg(F.max("id")).first()[0] or 0), np.uint8)
    for row in spark.read.parquet(f"{path}/codes").collect():
        lengths[row["id"]] = row["bits"]
    blocks = spark.read.parquet(f"{path}/blocks")
    sums = blocks.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("part").collect()
    starts = dict(zip([r["part"] for r in sums], np.cumsum([0, *(r["n"] for r in sums)]).tolist()))
    shared = spark.sparkContext.broadcast((lengths, starts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, starts = shared.value
        codes = Codes(lengths)
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch[name][row] for name in batch.schema.names}
                n_ids, offsets = block["n_ids"].values.to_numpy(), block["offsets"].values.to_numpy()
                lanes = -(-n_ids // STRIDE)
                counts = np.full(int(lanes.sum()), STRIDE, np.int64)
                counts[np.cumsum(lanes) - 1] = n_ids - (lanes - 1) * STRIDE
                ids = codes.unpack(block["codes"].as_py(), offsets, counts).astype("<u4")
                ends = np.cumsum([0, *n_ids])
                start = ends[:-1] + starts[block["part"].as_py()] + block["before"].as_py()
                data = pa.Array.from_buffers(pa.binary(), len(n_ids), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([block["docs"].values, pa.array(start, pa.int64()), data], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of every document to token files and report each document's place and checksum as read back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_dir(spark, "token-files")
    write_token_files(token_ids(read_table(spark, data_dir, "documents"), tokenizer, end_id), path)

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.as_buffer() for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["start"], pa.array([x.size // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")
