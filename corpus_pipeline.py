"""A training corpus from raw documents: five stages, each written as Parquet and read again by the next.

Toxic documents, copies, near-copies and documents that hold benchmark passages go;
what is left is encoded. `run(spark, data_dir)` starts from the documents table. Each
stage takes the documents that the one before it kept. Of equal texts one row stays; the
stages after that decide by `doc_id`: rows that share one are treated alike, and a row
without one is told from others by its text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import decode, encode
from ledgerlake.llm.decontaminate import benchmark_leaks
from ledgerlake.llm.exact import stored, without_copies
from ledgerlake.llm.near import near_duplicates
from ledgerlake.llm.toxicity import fit_toxicity, held_out, score_toxicity
from ledgerlake.session import fresh_dir
from ledgerlake.sources.tables import read_table

#: Documents with this toxicity or more are rejected.
TOXIC = 0.5


def number() -> Column:
    """The `doc_id` of a row or, without one, a large number made from its text, so that rows with a `doc_id` come first."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labels table doesn't find toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    return score_toxicity(docs, model, "toxicity_score").filter(f"toxicity_score < {TOXIC}").drop("toxicity_score")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; documents without words are kept."""
    kept = near_duplicates(docs.withColumn("doc_id", number())).filter("kept").select(F.col("doc_id").alias("_number"))
    return docs.join(kept, number() == F.col("_number"), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    leaks = benchmark_leaks(docs.withColumn("doc_id", number()), read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("_number")).distinct(), number() == F.col("_number"), "left_anti")


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """`doc_id`, the byte-level BPE `ids` of each document and the `text` decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(stored(encode(docs, ranks)), ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; what each keeps is written to the shared folder."""
    docs, path = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
