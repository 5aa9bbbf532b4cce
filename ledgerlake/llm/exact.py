"""Exact deduplication of documents by a 128-bit content hash with a byte comparison inside groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage, fresh_dir
from ledgerlake.sources.tables import read_table

#: White space that is ignored when texts are compared: space and the control characters 9 to 13.
IGNORED = " \t\n\x0b\x0c\r"


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document with the document that stays for its text.

    Two texts are equal when they are identical without white space. Of equal texts the
    longest original stays, then the smallest `doc_id`; one without `doc_id` stays only
    where no other has one. Exactly one row of a group is `kept`, also when a `doc_id`
    is repeated. Rows are grouped by `digest` of the text; the texts of a group are then
    compared byte by byte, and where they differ (hash collisions) each text forms a group
    of its own.

    A null text counts as empty, so all null, empty and blank texts form one group.
    Other columns of `docs` are ignored. An empty table gives an empty result.

    Only hashes and ids are shuffled for the grouping. Texts are read once more, and only
    those that share a digest are compared: each partition keeps the least and greatest
    text of a digest, so a large group adds two texts for each partition. The list of
    shared digests is a stored table, which Spark sends to where the texts are while it
    is small, so that texts without a partner are not shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, IGNORED, "")
    rows = cut_lineage(docs.select(
        "doc_id", F.unhex(digest(bare)).alias("digest"), F.sha2(bare, 256).alias("text_sha256"), F.length(text).alias("n_chars"),
        F.monotonically_increasing_id().alias("row"),
    ))
    shared = stored(rows.groupBy("digest").count().filter("count > 1").select("digest"))
    compared = docs.select(F.unhex(digest(bare)).alias("digest"), bare.alias("bare")).join(shared, "digest", "left_semi")
    mixed = stored(compared.groupBy("digest").agg(F.min("bare").alias("least"), F.max("bare").alias("greatest")).filter("least <> greatest").select("digest"))

    # Different texts with one digest are told apart by a second, longer hash.
    classed = rows.join(mixed.withColumn("several", F.lit(True)), "digest", "left").withColumn("class", F.when(F.col("several"), F.col("text_sha256")).otherwise(F.lit("")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), (-F.col("n_chars")).alias("order"), F.col("doc_id").alias("id"), "row"))
    groups = classed.groupBy("digest", "class").agg(first.alias("first"), F.count("*").alias("group_size"))
    return classed.join(groups, ["digest", "class"]).select(
        "doc_id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )


def stored(rows: DataFrame) -> DataFrame:
    """`rows` written to the shared folder and read back, so that Spark knows their size when it plans a join and later steps run in stages of their own."""
    path = fresh_dir(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def without_copies(docs: DataFrame) -> DataFrame:
    """One whole row of `docs` for each text, chosen as `exact_duplicates` does.

    Where the chosen `doc_id` is repeated with equal texts, the row with the longest original stays.
    Rows to drop are listed rather than rows to keep: the list is short, and while it is,
    Spark filters the documents where they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.sha2(F.translate(text, IGNORED, ""), 256) == F.col("_sha256"))
    named = exact_duplicates(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"))
    unsure = stored(named.agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows")).filter("not _kept or _rows > 1"))
    left = docs.join(unsure, same, "left_anti")
    repeated = unsure.filter("_kept")
    if repeated.isEmpty():
        return left
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row")).join(repeated, same)
    best = rows.groupBy("_id", "_sha256").agg(F.max_by("_row", F.struct(F.length(text), text)).alias("_row"))
    return left.union(best.select("_row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text, over the whole documents table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
