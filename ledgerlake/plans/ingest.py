"""Ingest jobs over delivered files: verdicts, quarantine, the silver sales snapshot and dimension tables.

Each job takes (spark, data_dir) and returns a DataFrame. Jobs that write put their
output below a folder the caller names, or a fresh folder below the session's
checkpoint folder, and return what they wrote as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.columns import conform
from ..operators import ingest as I
from ..session import fresh_dir
from ..sources.sinks import ZSTD
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = ("validate_extract_files", "quarantine_rejected_files", "ingest_sales_extracts", "ingest_dimension_extracts")

QUARANTINE_COLUMNS = "pipeline string, source_path string, reason string, details string, run_date date, content binary"
SILVER_SALES_COLUMNS = (
    "feed string, snapshot_date date, entity string, doc_entry bigint, doc_num bigint, doc_date date, doc_type string, "
    "line_num int, card_code string, item_code string, description string, quantity decimal(19,6), "
    "net_revenue decimal(19,6), slp_code int, update_date date, source_file string"
)
SILVER_PARTITIONS = ["feed", "snapshot_date", "entity", "doc_year"]


def _verdicts(spark: SparkSession, data_dir: str, feeds=None) -> tuple[DataFrame, DataFrame]:
    files = I.distinct_files(Lake(spark, data_dir).table("delivered_files"))
    if feeds is not None:
        files = files.filter(F.split_part(F.col("file_path"), F.lit("/"), F.lit(1)).isin(*feeds))
    return I.validate_files(files)


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict per distinct delivered file: status, sorted errors, warnings and data rows."""
    verdicts, _ = _verdicts(spark, data_dir)
    return conform(verdicts, I.VERDICT_COLUMNS)


def quarantine_rejected_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every rejected file whole to the dead-letter table, mark sales dates without an accepted file.

    Returns the dead-letter table read back. Failed sales dates go to `run_status`.
    """
    root = root or fresh_dir(spark, "quarantine")
    verdicts, _ = _verdicts(spark, data_dir)
    verdicts = verdicts.select("file_path", "feed", "folder_date", "status", "errors", "content")
    dead = I.quarantine_rows(verdicts)
    dead.write.mode("overwrite").option("compression", ZSTD).partitionBy("pipeline").parquet(f"{root}/dead_letter")
    I.failed_sales_dates(verdicts).write.mode("overwrite").parquet(f"{root}/run_status")
    back = spark.read.schema("source_path string, reason string, details string, run_date date, content binary, "
                             "pipeline string").parquet(f"{root}/dead_letter")
    return conform(back, QUARANTINE_COLUMNS)


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def ingest_sales_extracts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse, validate, quarantine, deduplicate and write the silver sales snapshot.

    Messages already processed by an earlier run under the same `root` are skipped
    (their ids are recorded per run), so a rerun adds nothing. Accepted rows are added to
    Parquet partitioned by feed, snapshot date, entity and document year, each stamped
    with the run's single UTC load time; rows of earlier runs stay, and of several
    versions of a line the one from the later-received file is read. Rejected files go to
    the dead-letter table with their reason. Returns the silver table read back.
    """
    root = root or fresh_dir(spark, "sales-ingest")
    load_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    deliveries = Lake(spark, data_dir).table("delivered_files").filter(
        F.split_part(F.col("file_path"), F.lit("/"), F.lit(1)).isin(*I.SALES_FEEDS))
    seen = _read_or_none(spark, f"{root}/processed_messages", "message_id string, load_ts timestamp_ntz")
    if seen is not None:
        deliveries = deliveries.join(seen.select("message_id"), "message_id", "left_anti")
    verdicts, sales = I.validate_files(I.distinct_files(deliveries))
    rows = I.accepted_sales(verdicts, sales).withColumns({
        "doc_year": F.year("doc_date"), "load_ts": F.lit(load_ts).cast("timestamp_ntz")})
    silver = conform(rows, SILVER_SALES_COLUMNS + ", doc_year int, load_ts timestamp_ntz, received_ts timestamp_ntz, pos int")
    (silver.hint("rebalance", *SILVER_PARTITIONS).write.mode("append").option("compression", ZSTD).partitionBy(*SILVER_PARTITIONS).parquet(f"{root}/silver_sales"))
    I.quarantine_rows(verdicts).write.mode("append").option("compression", ZSTD).parquet(f"{root}/dead_letter")
    (deliveries.select("message_id").distinct().withColumn("load_ts", F.lit(load_ts).cast("timestamp_ntz"))
     .write.mode("append").parquet(f"{root}/processed_messages"))
    back = _read_or_none(spark, f"{root}/silver_sales",
                         "doc_num bigint, doc_date date, doc_type string, line_num int, doc_entry bigint, card_code string, "
                         "item_code string, description string, quantity decimal(19,6), net_revenue decimal(19,6), "
                         "slp_code int, update_date date, source_file string, load_ts timestamp_ntz, "
                         "received_ts timestamp_ntz, pos int, "
                         "feed string, snapshot_date date, entity string, doc_year int")
    if back is None:
        return spark.createDataFrame([], SILVER_SALES_COLUMNS)
    key = ["feed", "snapshot_date", "entity", "doc_type", "doc_entry", "line_num"]
    return conform(I.keep_newest(back, key), SILVER_SALES_COLUMNS)


# Dimension tables of the file drop: target -> columns kept (as delivered, text).
DIMENSION_TABLE_COLUMNS = {
    "customer": ["Entity", "CardCode", "CardName", "BillToCity", "BillToCountry", "GroupName", "TerritoryID",
                 "SlpCode", "CreateDate", "UpdateDate", "IsActive"],
    "product": ["Entity", "ItemCode", "Description", "ItemGroup", "IsActive", "ProductLine", "CreateDate"],
    "salesperson": ["Entity", "SlpCode", "SlpName", "Active", "Commission", "Locked"],
}
DIMENSION_SUMMARY_COLUMNS = "target string, files bigint, rejected_files bigint, rows bigint, path string"


def ingest_dimension_extracts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Route a mixed drop of dimension files to customer, product and salesperson tables and publish them.

    Each file goes to the target its name names (first matching word); files of a
    target are validated, rejected ones quarantined, and the accepted rows of each
    target published as one Parquet table (columns as delivered, blank as null,
    with the source file and date folder). The newest date folder's file wins per
    target key. Returns, per target, files, rejected files, published rows and path.
    """
    from ..operators import files as O

    root = root or fresh_dir(spark, "dimension-ingest")
    files = I.distinct_files(Lake(spark, data_dir).table("delivered_files")).filter(
        F.col("file_path").startswith("dim_tables/"))
    verdicts, _ = I.validate_files(files)
    routed = O.route_files(files).select("file_path", "target")
    verdicts.join(routed, "file_path", "left").write.option("compression", ZSTD).mode("overwrite").parquet(f"{root}/verdicts")
    verdicts = spark.read.parquet(f"{root}/verdicts")
    I.quarantine_rows(verdicts.drop("target")).write.mode("overwrite").parquet(f"{root}/dead_letter")
    _, lines = I.file_lines(verdicts.filter(F.col("status") == "accepted").select("file_path", "received_ts", "content"))
    lines = lines.join(routed, "file_path")
    summaries = []
    for target, cols in DIMENSION_TABLE_COLUMNS.items():
        rows = lines.filter(F.col("target") == target).select(
            *[I.field(c).alias(c) for c in cols], F.col("name").alias("source_file"),
            F.col("folder_date").alias("snapshot_date"), "received_ts", "pos")
        rows = I.keep_newest(rows, I.DIMENSION_REQUIRED[target])
        path = f"{root}/{target}"
        rows.write.mode("overwrite").option("compression", ZSTD).parquet(path)
        published = spark.read.parquet(path)
        vt = verdicts.filter(F.col("target") == target)
        counts = vt.select(F.lit(1).alias("f"), (F.col("status") == "rejected").cast("int").alias("r"), F.lit(0).alias("n"))
        counts = counts.unionByName(published.select(F.lit(0).alias("f"), F.lit(0).alias("r"), F.lit(1).alias("n")))
        summaries.append(counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(a) for c, a in
                                       [("f", "files"), ("r", "rejected_files"), ("n", "rows")]])
                         .select(F.lit(target).alias("target"), "files", "rejected_files", "rows", F.lit(path).alias("path")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return conform(out, DIMENSION_SUMMARY_COLUMNS)
