"""A bounded per-worker cache of values computed for the words of texts."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable
from functools import wraps
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa

#: The one object that a worker keeps between tasks, by what made it.
_kept: dict[tuple, Any] = {}


def kept_by_worker(make: Callable[..., Any]) -> Callable[..., Any]:
    """Let a worker keep what `make` returned for its next tasks, until it works for another purpose.

    Workers outlive the stage that they were started for, so an encoder and all that it has
    learned must not stay in memory once a later stage looks up words of its own.
    """

    @wraps(make)
    def get(*key: Any) -> Any:
        if (make, *key) not in _kept:
            made = make(*key)
            _kept[(make, *key)] = made
        return _kept[(make, *key)]

    return get


def forget_kept() -> None:
    """Free what this worker kept for an earlier stage, for tasks that need the memory and look up no words."""
    _kept.clear()


class WordLookup:
    """Values of words: from a fixed table first, then a cache that computes what it misses in bulk.

    The cache has two generations. When the newer one holds about `limit` bytes it
    becomes the older one, which is forgotten at the next such change; a word met
    meanwhile moves to the newer one. So frequent words stay, memory is bounded however
    many different words a worker meets, and results never depend on what is held.
    """

    #: About the bytes that a word, its value and their place in a table take beyond their content.
    OVERHEAD = 180

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], table: dict[str, Any] | None = None, limit: int = 48 << 20) -> None:
        forget_kept()
        self.compute, self.table, self.limit = compute, table or {}, limit
        self.held, self.older, self.size = dict(self.table), {}, 0
        # Lists of words are many objects without cycles; searching them for cycles often only costs time.
        gc.set_threshold(200_000, 20, 100)

    def __call__(self, texts: Iterable[list[str]]) -> list[list[Any]]:
        """For each list of words the list of their values."""
        texts = list(texts)
        if self.size > self.limit:
            self.held, self.older, self.size = dict(self.table), self.held, 0
        # Words keep the order of the texts: neighbours in memory are then looked up one after the other.
        older, held = self.older, self.held
        fresh = [w for w in dict.fromkeys(chain.from_iterable(texts)) if w not in held]
        self.held.update((w, older[w]) for w in fresh if w in older)
        missing = [w for w in fresh if w not in older]
        self.held.update(zip(missing, self.compute(missing), strict=True))
        self.size += len(fresh) * self.OVERHEAD + 3 * sum(map(len, fresh))
        get = self.held.__getitem__
        return [list(map(get, words)) for words in texts]


def joined_values(words: WordLookup, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The values (bytes) of all words in a row, and where those of each text begin (with the total at the end).

    `texts` has a list of UTF-8 words for each text. Each different word is looked up once.
    """
    coded = texts.flatten().dictionary_encode()
    values = pa.array(words([coded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()])[0], pa.large_binary()).take(coded.indices)
    ends = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1) if len(values) else np.zeros(1, np.int64)
    return values.buffers()[2] or pa.py_buffer(b""), ends[texts.offsets.to_numpy()]
