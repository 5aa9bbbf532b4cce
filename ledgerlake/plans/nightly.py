"""The nightly job: delivered files in, silver sales, dimension tables and the sales fact out.

Everything a run writes lies in folders named by the run, and one row in the run ledger,
written last, makes all of them count at once. A run that stops halfway therefore leaves
all tables as they were, and the next one takes in the same messages again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.columns import conform, month_start, strip_ws
from ..operators import files as O
from ..operators import ingest as I
from ..operators import silver as S
from ..operators import star as G
from ..session import fresh_dir
from ..sources.sinks import ZSTD
from ..sources.tables import read_table

REVENUE_COLUMNS = "entity string, month date, lines bigint, revenue_eur decimal(38,8), customer_lines bigint, product_lines bigint"
SALES_ROWS = (
    "file_path string, pos int, feed string, snapshot_date date, entity string, doc_entry bigint, doc_num bigint, doc_date date, "
    "doc_type string, line_num int, card_code string, item_code string, description string, quantity decimal(19,6), "
    "net_revenue decimal(19,6), slp_code int, update_date date, source_file string"
)
DIMENSION_ROWS = "file_path string, pos int, target string, snapshot_date date, entity string, code string, name string"
DELIVERIES = "message_id string, file_path string, received_ts timestamp_ntz"
REPORT = "feed string, folder_date date, files_read bigint, files_rejected bigint, rows_written bigint"
LEDGER = "number int, run string, finished timestamp_ntz"

#: Delivered columns that hold the code and the name of each dimension's members.
MEMBERS = {"customer": ("CardCode", "CardName"), "product": ("ItemCode", "Description"), "salesperson": ("SlpCode", "SlpName")}


class Warehouse:
    """The tables below one root folder, as the finished runs of the ledger left them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        try:
            runs = spark.read.schema(LEDGER).parquet(f"{root}/ledger").orderBy("number").collect()
        except AnalysisException:
            runs = []
        self.runs = [r["run"] for r in runs]
        self.number = runs[-1]["number"] + 1 if runs else 0

    def read(self, table: str, schema: str, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], schema)
        path = f"{self.root}/{table}"
        return self.spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/run={run}" for run in runs]).drop("run")

    def write(self, df: DataFrame, table: str, run: str, by: list[str] | None = None) -> None:
        """Write one run's part of a table; `by` names the columns that it is partitioned by."""
        writer = (df.hint("rebalance", *by) if by else df).write.option("compression", ZSTD)
        (writer.partitionBy(*by) if by else writer).parquet(f"{self.root}/{table}/run={run}")

    def finish(self, run: str) -> None:
        """Add the run to the ledger: one file that appears whole."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(self.number, run, now)], LEDGER).coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")


def first_received(deliveries: DataFrame) -> DataFrame:
    """`file_path` and when it was first received, whichever runs took in its deliveries."""
    first = deliveries.groupBy("message_id").agg(F.min(F.struct("received_ts", "file_path")).alias("f"))
    return first.groupBy(F.col("f.file_path").alias("file_path")).agg(F.min("f.received_ts").alias("received_ts"))


def take_in(house: Warehouse, files: DataFrame, run: str) -> None:
    """Parse new files, quarantine rejected ones and write the rows of accepted ones as this run's part.

    Lines are parsed once and saved; verdicts, sales and dimension rows read them back.
    """
    heads, lines = I.file_lines(files)
    kept = ["file_path", "feed", "folder_date", "name", "received_ts", "header", "pos", "fields"]
    house.write(lines.select(*kept), "parsed", run)
    lines = house.read("parsed", lines.select(*kept).schema, [run])
    verdicts, sales = I.judge_files(heads, lines)
    small = verdicts.drop("content", "header", "parsed")
    house.write(small, "verdicts", run)
    small = house.read("verdicts", small.schema, [run])
    rejected = small.filter("status = 'rejected'").drop("received_ts").join(files.select("file_path", "content"), "file_path")
    house.write(I.quarantine_rows(rejected), "dead_letter", run)

    rows = conform(I.accepted_rows(small, sales), SALES_ROWS).withColumn("doc_year", F.year("doc_date"))
    house.write(rows, "silver_sales", run, ["feed", "snapshot_date", "entity", "doc_year"])
    accepted = small.filter("status = 'accepted'").select("file_path")
    routed = lines.join(accepted, "file_path", "left_semi").join(O.route_files(files).select("file_path", "target"), "file_path")
    members = None
    for target, (code, name) in MEMBERS.items():
        part = routed.filter(F.col("target") == target).withColumns({
            "snapshot_date": F.col("folder_date"), "entity": strip_ws(I.field("Entity")), "code": strip_ws(I.field(code)), "name": I.field(name)})
        members = conform(part, DIMENSION_ROWS) if members is None else members.unionByName(conform(part, DIMENSION_ROWS))
    house.write(members, "dimension_rows", run)


def report(house: Warehouse, run: str) -> DataFrame:
    """Files read, files rejected and rows written by a run, per feed and date."""
    verdicts = house.read("verdicts", "feed string, folder_date date, status string, rows bigint", [run])
    rejected = F.col("status") == "rejected"
    return conform(verdicts.groupBy("feed", "folder_date").agg(
        F.count("*").alias("files_read"), F.count_if(rejected).alias("files_rejected"),
        F.sum(F.when(rejected, 0).otherwise(F.col("rows"))).alias("rows_written")), REPORT)


def publish(house: Warehouse, run: str) -> None:
    """Write the dimension tables and the sales fact over the rows of all finished runs and this one."""
    runs = [*house.runs, run]
    received = first_received(house.read("deliveries", DELIVERIES, runs))
    newest = [F.desc("received_ts"), F.desc("pos")]

    members = house.read("dimension_rows", DIMENSION_ROWS, runs).join(received, "file_path")
    # A member's newest row counts, but an account that was ever an intercompany one stays one.
    ever = members.groupBy("target", "entity", "code").agg(F.max(F.coalesce(F.lower("name").contains("intercompany"), F.lit(False))).alias("is_intercompany"))
    latest = S.keep_latest(members, ["target", "entity", "code"], [F.desc("snapshot_date"), *newest])
    keys = F.expr("l.target = r.target AND l.entity <=> r.entity AND l.code = r.code")
    house.write(latest.alias("l").join(ever.alias("r"), keys).select("l.target", "l.entity", "l.code", "l.name", "r.is_intercompany", "l.snapshot_date"),
                "dimensions", run, ["target"])
    members = house.read("dimensions", "entity string, code string, name string, is_intercompany boolean, target string", [run])

    sales = house.read("silver_sales", SALES_ROWS, runs).join(received, "file_path")
    current = S.keep_latest(sales, I.SNAPSHOT_KEY, newest).withColumn("file_row", F.col("pos"))
    customers = members.filter("target = 'customer'").select(
        "entity", F.col("code").alias("card_code"), F.when(F.col("is_intercompany"), F.lit("intercompany")).alias("card_name"))
    products = members.filter("target = 'product'").select("entity", F.col("code").alias("item_code"))
    people = members.filter("target = 'salesperson'").select("entity", F.col("code").try_cast("int").alias("slp_code")).distinct()
    house.write(G.build_fact_sales(S.merge_sales_history(current), customers, products, people), "fact_sales", run)


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Lines and euro revenue per entity and month, with the lines whose customer or product is known."""
    return conform(fact.groupBy("entity", month_start("doc_date").alias("month")).agg(
        F.count("*").alias("lines"), F.sum("revenue_eur").alias("revenue_eur"),
        F.count("customer_key").alias("customer_lines"), F.count("product_key").alias("product_lines")), REVENUE_COLUMNS)


def nightly_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take in all deliveries that no earlier run below `root` has processed, and refresh every published table.

    Returns revenue per entity and month from the published sales fact. Delivering a
    message again, running again or spreading messages over runs gives the same tables:
    rows are compared by when their file was first received, in whichever run that was.
    Below `root`, `silver_sales`, `dimensions`, `fact_sales`, `dead_letter` and `report`
    hold one folder per run; the last run of `ledger` has the current dimensions and fact.
    """
    house = Warehouse(spark, root or fresh_dir(spark, "nightly"))
    delivered = read_table(spark, data_dir, "delivered_files")
    known = house.read("deliveries", DELIVERIES, house.runs)
    unheard = delivered.select("message_id", "file_path", "received_ts").distinct().join(known, ["message_id", "file_path", "received_ts"], "left_anti")
    if not unheard.isEmpty():
        run = f"{house.number:06d}-{uuid.uuid4().hex[:8]}"
        house.write(unheard, "deliveries", run)
        unseen = delivered.join(known.select("message_id"), "message_id", "left_anti")
        # A fixed number of parts keeps Spark from joining them: parsing a file costs far more than reading it.
        house.write(I.distinct_files(unseen).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path"), "files", run)
        take_in(house, house.read("files", "file_path string, received_ts timestamp_ntz, content binary", [run]), run)
        house.write(report(house, run), "report", run)
        publish(house, run)
        house.finish(run)
        house.runs.append(run)
    return revenue_by_month(house.read("fact_sales", G.FACT_SALES_COLUMNS, house.runs[-1:]))
