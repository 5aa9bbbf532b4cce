"""Byte-level BPE as a finite-state transducer, and streaming decoding of its ids."""

from __future__ import annotations

import base64
import codecs
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerlake.llm.exact import stored
from ledgerlake.llm.lookup import WordLookup, forget_kept, joined_values, kept_by_worker
from ledgerlake.llm.words import slices
from ledgerlake.sources.tables import read_table

#: The published split pattern of the vocabulary: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that every version of Unicode puts in the same classes, and the split pattern for words of such characters alone.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
COMMON = re.compile(f"[\t\n\r -~{LATIN}]*")
COMMON_SPLIT = re.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{LATIN}0-9]").replace(r"\p{L}", f"[{LATIN}]").replace(r"\p{N}", "[0-9]"))
ANY_SPLIT = regex.compile(SPLIT)
#: A space that doesn't begin a word.
LOOSE = re.compile(r" (?!\S)")
LOOSE_ARROW = f" (?:[{''.join(c for c in map(chr, range(0x3001)) if c.isspace())}]|\\z)"
ROOT, DEAD = 0, -1
#: A rank above all others.
LATE = 1 << 40


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and rank from the lines of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Reads bytes and writes BPE tokens, with states and steps made when first needed.

    The BPE encoding of a string is the only split into tokens in which each token and
    each pair of neighbours encodes to itself. Hence the last token of every prefix is
    fixed by the encodings of shorter prefixes. A state holds the encodings that can
    still matter: those of prefixes after which a vocabulary token may be under way,
    without the tokens that all of them share. Shared tokens are written out at once,
    so output lags behind input by no more than the longest token.

    A state is a tuple of entries (entry before it, last token, place in the vocabulary
    tree), oldest first; steps are remembered by state and byte. Many short pieces are read
    side by side instead (`read_all`): then all their entries stand in common arrays.
    """

    #: Longest piece in bytes that is read side by side with others, and bytes of such pieces at a time.
    SHORT, TOGETHER = 64, 1 << 20
    #: Places for pairs of tokens whose fit is remembered while pieces are read side by side.
    PLACES = 1 << 20

    def __init__(self, ranks: dict[bytes, int], limit: int = 400_000) -> None:
        self.ranks, self.limit = ranks, limit
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.tree: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        nodes = 1
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                key = node << 8 | byte
                node = self.tree.setdefault(key, nodes)
                nodes += node == nodes
            self.ends[node] = rank
        self.spines: dict[int, tuple | None] = {}
        self.start = ((-1, -1, ROOT),)
        self.edge_keys = np.array(sorted(self.tree), np.int64)
        self.edge_nodes = np.array([self.tree[key] for key in self.edge_keys.tolist()], np.int32)
        self.token_at = np.full(nodes, -1, np.int32)
        self.token_at[list(self.ends)] = list(self.ends.values())
        self.known_pairs = np.full(self.PLACES, -1, np.int64)
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple, int] = {self.start: 0}
        self.entries = [self.start]
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.seen: set[int] = set()
        self.pairs: dict[int, bool] = {}
        self.lasts: dict[int, list[int]] = {}

    def merge(self, piece: bytes) -> tuple[list[bytes], list[tuple[bytes, int, int]]]:
        """Join, again and again, the neighbours of least rank: what is left, and the (start, length) of parts with the rank that took them up."""
        parts, at, taken = [piece[k : k + 1] for k in range(len(piece))], list(range(len(piece))), []
        while len(parts) > 1:
            rank, k = min((self.ranks.get(a + b, LATE), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == LATE:
                break
            taken += [(parts[k], at[k], rank), (parts[k + 1], at[k + 1], rank)]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del at[k + 1]
        return parts, taken

    def edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """The parts that stand at a token's left and right end while it is merged, each with the rank that takes it up; none if the token can't arise."""
        if token not in self.spines:
            whole = self.token_bytes[token]
            parts, taken = self.merge(whole)
            left = [(p, rank) for p, at, rank in taken if at == 0]
            right = [(p, rank) for p, at, rank in taken if at + len(p) == len(whole)]
            self.spines[token] = ([*left, (whole, LATE)], [*right, (whole, LATE)]) if len(parts) == 1 else None
        return self.spines[token]

    def fits(self, before: int, token: int) -> bool:
        """Whether the two tokens (the second alone if `before` is -1) encode to themselves.

        They do unless, while both are merged side by side, some part at the end of the
        first and some part at the start of the second would be joined before either is
        taken up by its own token.
        """
        key = before << 32 | token
        if key not in self.pairs:
            self.pairs[key] = self.stays_split(before, token)
        return self.pairs[key]

    def stays_split(self, before: int, token: int) -> bool:
        own = self.edges(token)
        if before < 0 or own is None:
            return own is not None
        ends, starts = self.edges(before)[1], own[0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            rank = self.ranks.get(a + b, LATE)
            if rank < a_until and rank <= b_until and rank != LATE:
                return False
            if a_until == b_until == LATE:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens written on reading `byte`."""
        ups, tokens, nodes = [], [], []
        grow, ends, found = self.tree.get, self.ends, None
        for up, token, node in self.entries[state]:
            if node >= 0:
                node = grow(node << 8 | byte, DEAD)
                if found is None and node in ends and self.fits(token, ends[node]):
                    found = len(ups), ends[node]
            ups.append(up)
            tokens.append(token)
            nodes.append(node)
        ups.append(found[0])
        tokens.append(found[1])
        nodes.append(ROOT)
        # An entry stays while a token may be under way after it, or an entry that stays follows from it.
        follow = [0] * len(ups)
        for k in range(len(ups) - 1, 0, -1):
            if follow[k] or nodes[k] >= 0:
                follow[ups[k]] += 1
        out, first = [], 0
        while nodes[first] < 0 and follow[first] == 1:
            up, first = first, first + 1
            while ups[first] != up or not follow[first] and nodes[first] < 0:
                first += 1
            out.append(tokens[first])
        place, left = {first: 0}, [(-1, tokens[first], nodes[first])]
        for k in range(first + 1, len(ups)):
            if (follow[k] or nodes[k] >= 0) and ups[k] in place:
                place[k] = len(left)
                left.append((place[ups[k]], tokens[k], nodes[k]))
        key = tuple(left)
        after = self.states.setdefault(key, len(self.entries))
        if after == len(self.entries):
            self.entries.append(key)
        return after, tuple(out)

    def follow(self, state: int, piece: bytes) -> list[int]:
        """The ids of the rest of a piece, without making states: every entry is kept to the end."""
        ups, tokens, under_way = [], [], []
        for up, token, node in self.entries[state]:
            if node >= 0:
                under_way.append((len(ups), node))
            ups.append(up)
            tokens.append(token)
        grow, ends, fits = self.tree.get, self.ends, self.fits
        for byte in piece:
            still, found = [], None
            for k, node in under_way:
                node = grow(node << 8 | byte, DEAD)
                if node >= 0:
                    still.append((k, node))
                    if found is None and node in ends and fits(tokens[k], ends[node]):
                        found = k
                        token = ends[node]
            still.append((len(ups), ROOT))
            ups.append(found)
            tokens.append(token)
            under_way = still
        ids, at = [], len(ups) - 1
        while ups[at] >= 0:
            ids.append(tokens[at])
            at = ups[at]
        return ids[::-1]

    def __call__(self, piece: bytes) -> list[int]:
        """The ids of one piece of the split pattern. A step becomes part of the transducer when it is needed a second time."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.steps) + len(self.seen) + len(self.pairs) > self.limit:
            self.forget()
        steps, state, ids = self.steps, 0, []
        for k, byte in enumerate(piece):
            key = state << 8 | byte
            found = steps.get(key)
            if found is None:
                if key not in self.seen:
                    self.seen.add(key)
                    return ids + self.follow(state, piece[k:])
                found = steps[key] = self.step(state, byte)
            state = found[0]
            if found[1]:
                ids += found[1]
        if state not in self.lasts:
            self.lasts[state] = self.follow(state, b"")
        return ids + self.lasts[state]


    def fit_together(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """`fits` for many pairs; each pair has one place where its answer is remembered until another pair needs the place."""
        key = (before.astype(np.int64) + 1) << 32 | token
        place = (key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % self.PLACES
        known = self.known_pairs[place]
        fit = (known & 1).astype(bool)
        new = np.flatnonzero(known >> 1 != key)
        if len(new):
            pairs, which = np.unique(key[new], return_inverse=True)
            answers = np.array([self.stays_split((pair >> 32) - 1, pair & 0xFFFFFFFF) for pair in pairs.tolist()])
            fit[new] = answers[which]
            self.known_pairs[place[new]] = key[new] << 1 | fit[new]
        return fit

    def read_together(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pieces, longest first, as 32-bit integers: each round reads the next byte of every piece that has one.

        An entry of a piece is the encoding of one of its prefixes: its last token and the
        entry before that. Entries after which a token is under way are listed with their
        place in the vocabulary tree, in the order in which they were made, so the first
        token that ends and fits is the one that `step` finds.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.array(list(map(len, pieces)))
        first = np.cumsum(lengths + 1) - lengths - 1
        begin = np.cumsum(lengths) - lengths
        token, before = np.full(len(data) + len(pieces), -1, np.int32), np.zeros(len(data) + len(pieces), np.int64)
        owner, entry, node = (np.zeros(0, np.int64),) * 3
        for k in range(int(lengths[0])):
            reading = int(np.searchsorted(-lengths, -k, "left"))
            own = np.arange(reading)
            still = owner < reading
            owner, entry, node = np.concatenate([owner[still], own]), np.concatenate([entry[still], first[:reading] + k]), np.concatenate([node[still], np.full(reading, ROOT)])
            key = node << 8 | data[begin[owner] + k]
            edge = np.minimum(np.searchsorted(self.edge_keys, key), len(self.edge_keys) - 1)
            grown = np.flatnonzero(self.edge_keys[edge] == key)
            owner, entry, node = owner[grown], entry[grown], self.edge_nodes[edge[grown]].astype(np.int64)
            ended = np.flatnonzero(self.token_at[node] >= 0)
            ended = ended[self.fit_together(token[entry[ended]], self.token_at[node[ended]])][::-1]
            found = np.zeros(reading, np.int64)
            found[owner[ended]] = ended  # of several, the last one written stays: the oldest entry
            token[first[:reading] + k + 1] = self.token_at[node[found]]
            before[first[:reading] + k + 1] = entry[found]
        last, used = first + lengths, np.zeros(len(token), bool)
        while len(last):
            used[last] = True
            last = before[last]
            last = last[token[last] >= 0]
        ends = np.cumsum(used)[first + lengths] * 4
        ids = token[used].tobytes()
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def read_all(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as 32-bit integers."""
        found: dict[bytes, bytes] = {}
        raw = [piece.encode() for piece in pieces]
        short = sorted({piece for piece in raw if 0 < len(piece) <= self.SHORT}, key=len, reverse=True)
        for at in range(0, len(short), self.TOGETHER // self.SHORT):
            part = short[at : at + self.TOGETHER // self.SHORT]
            found.update(zip(part, self.read_together(part), strict=True))
        return [found[piece] if piece in found else np.array(self(piece), np.int32).tobytes() for piece in raw]


def split_word(word: str) -> list[str]:
    """The matches of the split pattern."""
    return COMMON_SPLIT.findall(word) if COMMON.fullmatch(word) else ANY_SPLIT.findall(word)


@kept_by_worker
def word_encoder(ranks: bytes) -> WordLookup:
    """Gives words their ids as 32-bit integers; a worker keeps it, with all it has learned, for its next tasks."""
    pieces = WordLookup(Transducer(read_ranks(ranks.splitlines())).read_all)
    return WordLookup(lambda missing: map(b"".join, pieces(map(split_word, missing))))


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """`doc_id` and the ids of each whole text, by the ranks of a .tiktoken file.

    Each match of the split pattern is encoded on its own; special tokens are not used.
    Null and empty texts give an empty list. Other columns are ignored. Rows stay in
    their partitions; workers remember the ids of words, within a bound.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = joined_values(words, part_words(part["text"]))
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]) // 4, [None, ids])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def spaced_words(text: str | None) -> list[str]:
    """Cut a text where no piece of the split pattern can cross: before a space that other than white space follows."""
    if not text:
        return []
    if not LOOSE.search(text):
        words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else None
        if words:
            return words if words[0] else words[1:]
    first, *rest = text.split(" ")
    words = [first] if first else []
    held = ""
    for word in rest:
        if word and not word[0].isspace():
            if held:
                words.append(held)
                held = ""
            words.append(" " + word)
        elif words and not held:
            held = words.pop() + " " + word
        else:
            held += " " + word
    return [*words, held] if held else words


def part_words(texts: pa.Array) -> pa.Array:
    """`spaced_words` of each text, as a list of UTF-8 strings; a text that begins with a space or is empty has an empty one first.

    Words are parted by a byte that UTF-8 never uses.
    """
    texts = texts.cast(pa.string()).fill_null("")
    loose = pc.match_substring_regex(texts, LOOSE_ARROW)
    parted = pc.replace_substring(texts.cast(pa.binary()), b" ", b"\xff ")
    if loose.true_count:
        parted = pc.replace_with_mask(parted, loose, pa.array([b"\xff".join(w.encode() for w in spaced_words(t)) for t in texts.filter(loose).to_pylist()], pa.binary()))
    return pc.split_pattern(parted, b"\xff")


def decoded_text(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text from a stream of byte chunks that may cut characters apart.

    The decoder keeps the state of an unfinished character between chunks; bytes that
    belong to no character become the replacement sign.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield decoder.decode(chunk)
    yield decoder.decode(b"", final=True)


def decode(encoded: DataFrame, ranks_file: str, block: int = 4096) -> DataFrame:
    """Add the `text` that the column `ids` stands for, decoded `block` ids at a time.

    Null ids give a null text; an id outside the vocabulary stops the job. Workers free
    what they kept for encoding, so large tables of ids are best `stored` before: decoded in
    the stage that encodes them, they need twice the workers, and each learns words anew.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    shared = encoded.sparkSession.sparkContext.broadcast(lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        token_bytes = {rank: token for token, rank in read_ranks(shared.value.splitlines()).items()}.__getitem__

        def text(ids: np.ndarray | None) -> str | None:
            if ids is None:
                return None
            return "".join(decoded_text(b"".join(map(token_bytes, ids[k : k + block].tolist())) for k in range(0, len(ids), block)))

        for batch in batches:
            column = batch["ids"]
            for at in range(0, len(batch), 256):
                part = column.slice(at, 256)
                texts = [text(x.values.to_numpy() if x.is_valid else None) for x in part]
                yield pa.RecordBatch.from_arrays([*(c.slice(at, 256) for c in batch.columns), pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields]).add("text", StringType()))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode(stored(encode(read_table(spark, data_dir, "documents"), ranks)), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
