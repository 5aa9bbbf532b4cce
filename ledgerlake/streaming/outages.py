"""When pipelines were down: outages from a stream of run results that may arrive late, repeated or in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import conform
from ..session import fresh_dir
from ..sources.sinks import ZSTD
from .jobs import RUN_EVENT_SCHEMA, _run, _table_stream

OUTAGE_COLUMNS = "pipeline string, started_ts timestamp_ntz, ended_ts timestamp_ntz, failed_runs bigint, seconds bigint, errors array<string>"
RUN = ["pipeline", "run_ts"]


def merged_runs(results: DataFrame) -> DataFrame:
    """One row per run: whether any of its results failed, and their different errors.

    `results` has pipeline, run_ts, failed and errors. Merging merged rows again gives the
    same, so runs can be merged per batch first and over all batches later.
    """
    return results.groupBy(*RUN).agg(F.max("failed").alias("failed"), F.array_distinct(F.flatten(F.collect_set("errors"))).alias("errors"))


def run_results(events: DataFrame) -> DataFrame:
    failed = (F.size("errors") > 0) | (F.col("status") == "error") | (F.size("dead_letter_paths") > 0)
    return events.select(*RUN, F.coalesce(failed, F.lit(False)).alias("failed"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"))


def outages(runs: DataFrame) -> DataFrame:
    """One row for each longest series of failed runs of a pipeline.

    Runs with equally many successes before them are one series and the success that ends
    it, so one running count and one aggregate give start, end and errors together.
    """
    before = F.count_if(~F.col("failed")).over(Window.partitionBy("pipeline").orderBy("run_ts").rowsBetween(Window.unboundedPreceding, -1))
    series = runs.withColumn("successes", F.coalesce(before, F.lit(0))).groupBy("pipeline", "successes").agg(
        F.min(F.when(F.col("failed"), F.col("run_ts"))).alias("started_ts"), F.min(F.when(~F.col("failed"), F.col("run_ts"))).alias("ended_ts"),
        F.count_if("failed").alias("failed_runs"), F.flatten(F.collect_set(F.when(F.col("failed"), F.col("errors")))).alias("errors"))
    return conform(series.filter("failed_runs > 0").withColumns({
        "seconds": F.expr("floor(cast(cast(ended_ts - started_ts as interval second) as decimal(18, 6)))"),
        "errors": F.array_sort(F.array_distinct(F.array_compact("errors")))}), OUTAGE_COLUMNS)


def pipeline_outages(spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Outages of every pipeline after all run results that have arrived below `root` so far.

    Each micro-batch stores its merged runs in a folder of its own, which a retry
    overwrites. These folders are the job's state: calling it again with the same `root`
    reads only new results, and a late success splits an outage that was one before.
    """
    root = root or fresh_dir(spark, "outages")

    def store(batch: DataFrame, batch_id: int) -> None:
        merged_runs(run_results(batch)).write.mode("overwrite").option("compression", ZSTD).parquet(f"{root}/runs/batch_id={batch_id}")

    _run(_table_stream(spark, data_dir, "run_events", RUN_EVENT_SCHEMA, files_per_batch).writeStream.foreachBatch(store), f"{root}/checkpoint")
    runs = spark.read.schema("pipeline string, run_ts timestamp_ntz, failed boolean, errors array<string>").parquet(f"{root}/runs")
    return outages(merged_runs(runs))
