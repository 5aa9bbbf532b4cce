"""Budget source jobs: source inventory, normalised reconciliation, summary-sheet sections and fallbacks,
the cell reader and the whole planning-workbook job.

Each job takes (spark, data_dir) and returns a DataFrame. Planning workbooks arrive as
the table of their non-empty cells; spreadsheet decoding happens before that table is
landed, so `read_workbook_cells` serves the typed cell view every other job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.columns import conform
from ..operators import reconcile as RC
from ..operators import sheets as W
from ..session import fresh_dir
from ..sources.sinks import ZSTD
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "budget_source_inventory",
    "reconcile_normalized",
    "extract_section_rows",
    "fill_missing_from_fallback",
    "read_workbook_cells",
    "canonical_budget_from_workbooks",
)


def budget_source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expected budget source (workbook families and comparison files) with presence, rows and metadata."""
    lake = Lake(spark, data_dir)
    return RC.budget_source_inventory(spark, lake.table("budget_detail"), lake.table("reference_budget"))


def reconcile_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our euro budget against the comparison budget per region and month after the declared fixes."""
    lake = Lake(spark, data_dir)
    return RC.reconcile_normalized(lake.budget, lake.table("reference_budget"))


def extract_section_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly values of summary-sheet lines with their section, in whole units."""
    return conform(W.extract_section_rows(Lake(spark, data_dir).table("sheet_cells")), W.SECTION_COLUMNS)


def fill_missing_from_fallback(spark: SparkSession, data_dir: str, plan_year: int = P.PLAN_YEAR) -> DataFrame:
    """Monthly budget per workbook: detail rows where present, the summary's total line where a month is missing.

    The detail of a workbook is its landed budget detail together with the account
    rows unpivoted from its planning sheets; the fallback is the total net sales line
    of the same workbook's summary sheet, scaled from thousands.
    """
    lake = Lake(spark, data_dir)
    cells = lake.table("sheet_cells")
    landed = lake.table("budget_detail").select(F.col("workbook_name").alias("workbook"), "budget_month",
                                                F.col("budget_amount").cast("double").alias("amount"))
    unpivoted = W.unpivot_monthly_budget(cells, plan_year).select("workbook", "budget_month", "amount")
    fallback = (W.extract_labelled_rows(cells).where(F.col("line") == W.FALLBACK_LINE)
                .select("workbook", "budget_month", F.col("amount").cast("double").alias("amount")))
    return W.fill_missing_from_fallback(landed.unionByName(unpivoted), fallback)


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty cell of the planning workbooks with its position, type and value as text."""
    return W.read_workbook_cells(Lake(spark, data_dir).table("sheet_cells"))


CANONICAL_SUMMARY_COLUMNS = "table_name string, rows bigint, versions bigint, path string"


def canonical_budget_from_workbooks(spark: SparkSession, data_dir: str, root: str | None = None,
                                    plan_year: int = P.PLAN_YEAR) -> DataFrame:
    """Planning workbooks in; versioned canonical budget detail, account and report tables out.

    The detail (one row per account row and month, with its workbook's version date)
    is written partitioned by version with dynamic overwrite, so earlier versions stay
    untouched; the account table holds one row of planning attributes per account; the
    report sums each version by region and month in thousands. Returns each table's
    rows and versions as read back.
    """
    root = root or fresh_dir(spark, "canonical-budget")
    cells = Lake(spark, data_dir).table("sheet_cells")
    versions = W.tag_budget_version(cells)
    detail = W.unpivot_monthly_budget(cells, plan_year).join(versions, "workbook", "left").withColumn(
        "budget_version", F.coalesce("budget_version", F.lit("unversioned")))
    (detail.hint("rebalance", "budget_version").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", ZSTD).partitionBy("budget_version").parquet(f"{root}/budget_detail"))
    W.budget_customer_snapshot(cells, plan_year).write.mode("overwrite").option("compression", ZSTD).parquet(
        f"{root}/budget_accounts")
    back = spark.read.parquet(f"{root}/budget_detail")
    report = back.groupBy("budget_version", "region", "budget_month").agg(
        F.round(F.sum("amount") / 1000.0, 1).alias("amount_k"), F.count(F.lit(1)).alias("rows"))
    report.write.mode("overwrite").option("compression", ZSTD).parquet(f"{root}/budget_report")
    out = None
    for name in ("budget_detail", "budget_accounts", "budget_report"):
        t = spark.read.parquet(f"{root}/{name}")
        v = F.count_distinct("budget_version") if "budget_version" in t.columns else F.lit(0).cast("bigint")
        part = t.agg(F.count(F.lit(1)).alias("rows"), v.alias("versions")).select(
            F.lit(name).alias("table_name"), "rows", "versions", F.lit(f"{root}/{name}").alias("path"))
        out = part if out is None else out.unionByName(part)
    return conform(out, CANONICAL_SUMMARY_COLUMNS)
