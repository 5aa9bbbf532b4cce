"""Token counts of documents: frequent words from a broadcast table, the rest from worker caches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.lookup import WordLookup
from ledgerlake.llm.words import slices
from ledgerlake.sources.tables import read_table

#: Words in the broadcast table, and counters of the sketch that finds them.
FREQUENT_WORDS, TRACKED_WORDS = 20_000, 100_000
#: A character that no text should hold; it parts the words that are encoded in one call.
MARK = "\x01"


def token_lengths(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    """The number of tokens of each word, from a few calls on many words each."""
    plain = [w for w in words if MARK not in w]
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    found: dict[str, int] = {}
    for at in range(0, len(plain), 5_000):
        part = plain[at : at + 5_000]
        ids = np.array(tokenizer.encode_batch_fast([f" {MARK} ".join(["", *part, ""])], add_special_tokens=False)[0].ids)
        places = np.flatnonzero(ids == mark[0])
        found.update(zip(part, (np.diff(places) - 1).tolist(), strict=True))
    return [found[w] if w in found else len(tokenizer.encode(w, add_special_tokens=False).ids) for w in words]


def frequent_words(docs: DataFrame, k: int = FREQUENT_WORDS, tracked: int = TRACKED_WORDS) -> list[str]:
    """About the `k` most frequent space-separated words of all texts.

    Each task keeps a sketch of `tracked` counters and only sketches are merged, so no
    words are shuffled. The result has `k` entries at most, whatever the input's size.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).filter("length(word) <= 40")
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top")).first()["top"]
    return [row["item"] for row in top or [] if row["item"] is not None]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """`doc_id`, UTF-8 bytes and tokens of each whole text, as the tokenizers library counts them.

    `tokenizer_file` is a tokenizer that drops white space and never joins characters
    across it, so a text's tokens are the sum over its space-separated words. No begin
    or end tokens are added; special strings inside a text count as the library treats
    them. Null and empty texts have no bytes and no tokens. Other columns are ignored.

    Lengths of frequent words travel to the executors once, in a table of bounded size;
    each worker encodes other words itself and remembers them. There is no shuffle.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    words = frequent_words(docs)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((definition, dict(zip(words, token_lengths(Tokenizer.from_str(definition), words)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition, table = shared.value
        tokenizer = Tokenizer.from_str(definition)
        lengths = WordLookup(lambda words: token_lengths(tokenizer, words), table)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = [x or "" for x in part["text"].to_pylist()]
                n_tokens = [sum(x) for x in lengths(t.split(" ") for t in texts)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of `limit` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
