"""Sinks: partitioned snapshot writes, dimension publishing and the gold star schema.

Writers never delete folders they did not make: snapshot replacement uses Spark's
dynamic partition overwrite, which rewrites exactly the partitions present in the
written data, and every run of a job writes below a folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZSTD = "zstd"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all files. Callers pass only folders that they wrote themselves in the same run."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def write_per_partition_csv(df: DataFrame, path: str, by: list[str]) -> None:
    """One CSV file (with header) per combination of `by`; hash-partitioning first gives one writer per value."""
    (df.repartition(*by).write.mode("overwrite").partitionBy(*by)
     .option("header", True).option("quoteAll", True).option("escape", '"').csv(path))


def write_partitioned_snapshot(df: DataFrame, path: str, by: list[str]) -> None:
    """zstd Parquet partitioned by `by`, replacing only the partitions that `df` holds.

    Rows are gathered by the partition columns first, which avoids many small files;
    Spark splits a partition above the advisory size among several tasks.
    """
    (df.hint("rebalance", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", ZSTD)
     .partitionBy(*by).parquet(path))


def publish_dimension(current: DataFrame, dated: DataFrame, root: str) -> DataFrame:
    """Write dated copies (one partition per snapshot_date) and replace the current table.

    Dated partitions of snapshots not in `dated` are left untouched. Returns the current
    table as read back from storage.
    """
    write_partitioned_snapshot(dated, f"{root}/dated", ["snapshot_date"])
    current.write.mode("overwrite").option("compression", ZSTD).parquet(f"{root}/current")
    spark = current.sparkSession
    return spark.read.schema(current.schema).parquet(f"{root}/current")


def publish_gold(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Overwrite each gold table, register it as a temp view and return the tables read back."""
    out = {}
    for name, df in tables.items():
        df.write.mode("overwrite").option("compression", ZSTD).parquet(f"{root}/{name}")
        back = spark.read.schema(df.schema).parquet(f"{root}/{name}")
        back.createOrReplaceTempView(name)
        out[name] = back
    return out
