"""SentencePiece BPE encoding with merges made for many words at once, and decoding by the library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.lookup import WordLookup, kept_by_worker
from ledgerlake.llm.words import slices
from ledgerlake.sources.tables import read_table

#: The sign that stands for a space in normalised text.
SPACE = "▁"
#: A rank later than all others: the two symbols never join.
NEVER = np.int64(1) << 40


class Merger:
    """Encodes words by a BPE model, all words of a list together, in rounds over flat arrays.

    The symbols of all words lie in one array, in order. In each round every word looks
    up the least rank among its neighbouring pairs and joins all pairs of that rank, from
    the left; words without a pair that can join leave the arrays. A word joins only up
    to the first pair whose join makes a new pair of equal or lesser rank, since that one
    comes next in the library's order. The result is that of joining one pair at a time.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        size = model.get_piece_size()
        if not all(model.is_byte(model.piece_to_id(f"<0x{k:02X}>")) for k in range(256)) or any(model.is_unused(k) for k in range(size)):
            raise ValueError("the model needs byte fallback and no unused pieces")
        self.size, self.bytes = size, np.array([model.piece_to_id(f"<0x{k:02X}>") for k in range(256)], np.int32)
        pieces = {model.id_to_piece(k): k for k in range(size) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))}
        # A character's symbol is its piece; without one it is a number above all pieces.
        self.symbol = np.arange(size, size + 0x110000, dtype=np.int64)
        for piece, k in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = k
        order = {score: rank for rank, score in enumerate(sorted({model.get_score(k) for k in pieces.values()}, reverse=True))}
        pairs = []
        for piece, k in pieces.items():
            for cut in range(1, len(piece)):
                parts = [int(self.symbol[ord(x)]) if len(x) == 1 else pieces.get(x, -1) for x in (piece[:cut], piece[cut:])]
                if min(parts) >= 0:
                    pairs.append((parts[0] << 32 | parts[1], k, order[model.get_score(k)]))
        table = np.array(sorted(pairs) or np.zeros((0, 3)), np.int64)
        # The added entry is larger than any pair, so that a search always ends inside the table.
        self.pairs, self.joined, self.ranks = (np.append(table[:, k], last) for k, last in enumerate((np.iinfo(np.int64).max, 0, NEVER)))
        self.words = re.compile(self.word_pattern(pieces), re.DOTALL)

    def word_pattern(self, pieces: dict[str, int]) -> str:
        """Cuts normalised text where no piece can cross, before a space sign that follows another character.

        If every long run of space signs is shown to begin with the longest such piece,
        those pieces are cut off too, so that the runs don't take a round for each sign.
        """
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            return ".+"
        longest = max((len(piece) for piece in pieces if not piece.strip(SPACE)), default=0)
        runs = self([SPACE * k for k in range(2 * longest, 6 * longest)])
        if longest > 1 and all(run == pieces[SPACE * longest].to_bytes(4, "little") + rest for rest, run in zip(runs, runs[longest:])):
            return f"{SPACE}{{{longest}}}(?={SPACE}{{{2 * longest}}})|{SPACE}*[^{SPACE}]+|{SPACE}+"
        return f"{SPACE}*[^{SPACE}]+|{SPACE}+"

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols joins to, and its rank."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return self.joined[at], np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def __call__(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word, as little-endian 32-bit integers."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        joined, rank = self.find(symbols[:-1], symbols[1:])
        rank, joined = np.append(rank, NEVER), np.append(joined, 0)
        rank[np.cumsum(sizes) - 1] = NEVER
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(first, append=len(word))
            least = np.repeat(np.minimum.reduceat(rank, first), length)
            ended = least == NEVER
            if ended.any():
                done.append((word[ended], symbols[ended]))
                word, symbols, rank, joined, least = (x[~ended] for x in (word, symbols, rank, joined, least))
                if not len(symbols):
                    break
            # Of pairs that share a symbol, the left one joins.
            at = np.flatnonzero(rank == least)
            fresh = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(fresh, np.diff(fresh, append=len(at)))) % 2 == 0]
            new = joined[at]
            before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
            left = symbols[before]
            touching = np.flatnonzero(np.diff(at) == 2) + 1
            left[touching] = new[touching - 1]
            left_joined, left_rank = self.find(left, new)
            right_joined, right_rank = self.find(new, symbols[after])
            left_rank[(at == 0) | (word[before] != word[at])] = NEVER
            right_rank[(after != at + 2) | (word[after] != word[at])] = NEVER
            early = np.minimum(left_rank, right_rank) <= least[at]
            if early.any():
                # What follows such a join in its word waits for the next round.
                owner, count = word[at], np.cumsum(early) - early
                start = np.flatnonzero(np.diff(owner, prepend=-1))
                kept = count == np.repeat(count[start], np.diff(start, append=len(owner)))
                at, new, left_joined, left_rank, right_joined, right_rank = (x[kept] for x in (at, new, left_joined, left_rank, right_joined, right_rank))
            symbols[at], rank[at], joined[at] = new, right_rank, right_joined
            inner = at > 0
            # The symbol before a join is two places back if it was joined in this round too.
            back = np.where(np.diff(at, prepend=-9) == 2, at - 2, at - 1)[inner]
            same = word[back] == word[at[inner]]
            rank[back[same]], joined[back[same]] = left_rank[inner][same], left_joined[inner][same]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            word, symbols, rank, joined = word[stays], symbols[stays], rank[stays], joined[stays]
        return self.cut(np.concatenate([a for a, _ in done]), np.concatenate([b for _, b in done]), len(words))

    def cut(self, word: np.ndarray, symbols: np.ndarray, n: int) -> list[bytes]:
        """The ids of each word from the symbols left; a character without a piece becomes its UTF-8 bytes."""
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        strange = np.flatnonzero(symbols >= self.size)
        if len(strange):
            coded = [chr(c).encode() for c in (symbols[strange] - self.size).tolist()]
            times = np.ones(len(symbols), np.int64)
            times[strange] = list(map(len, coded))
            word, symbols = np.repeat(word, times), np.repeat(symbols, times)
            symbols[symbols >= self.size] = self.bytes[np.frombuffer(b"".join(coded), np.uint8)]
        whole, ends = symbols.astype("<i4").tobytes(), np.searchsorted(word, np.arange(n + 1)) * 4
        return [whole[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]


@kept_by_worker
def word_encoder(definition: bytes) -> tuple[SentencePieceProcessor, re.Pattern, WordLookup]:
    """The model, the pattern of its words and their ids; a worker keeps them for its next tasks."""
    model = SentencePieceProcessor(model_proto=definition)
    merger = Merger(model)
    return model, merger.words, WordLookup(merger)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """`doc_id` and the ids of each whole text, as a SentencePiece BPE model with byte fallback gives them, with an end id.

    Texts are normalised by the model's own rules. Null and empty texts give the end id
    alone. Repeated rows are encoded each on its own; other columns are ignored. Rows stay
    in their partitions; workers remember the ids of words, within a bound.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pattern, words = word_encoder(shared.value)
        end = int(model.eos_id()).to_bytes(4, "little")
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = model.normalize([text or "" for text in part["text"].to_pylist()])
                ids = [b"".join(x) + end for x in words(map(pattern.findall, texts))]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the `text` that the column `ids` stands for; null ids give a null text."""
    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _, _ = word_encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [None if ids is None else model.decode(ids) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields]).add("text", StringType()))


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into pieces, decode the ids again, and give digests of both."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode(encode(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
