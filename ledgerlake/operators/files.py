"""Operators over the table of delivered files (one row per received message and file).

A delivered file is addressed by its path `feed/folder_date/base_name`. File contents
can be large, so every operator reduces a content to its size (and, where needed, its
SHA-256) in the scan stage; only those small columns cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import conform

INVENTORY_COLUMNS = "feed string, rank int, file_path string, received_ts timestamp_ntz, size bigint"
SNAPSHOT_COLUMNS = "feed string, folder_date date, file_path string"
SNAPSHOT_ERROR_COLUMNS = "feed string, requested_date date, available_dates array<date>, error string"
ROUTE_COLUMNS = "file_path string, target string, skipped boolean"
CHANGE_COLUMNS = ("feed string, check_date date, file_path string, received_ts timestamp_ntz, size bigint, "
                  "sha256 string, changed boolean")
STATE_COLUMNS = "feed string, check_date date, file_path string, received_ts timestamp_ntz, size bigint, sha256 string"
PERIOD_COLUMNS = "snapshot_date date, source_file string, name_year int, years array<int>, warning boolean"

# Dimension targets by file name: the first substring (case-insensitive) found in the
# base name decides the target table.
DIMENSION_ROUTES = [("customer", "customer"), ("product", "product"), ("salesperson", "salesperson")]

# A yearly full sales extract names its year as 20yy right before '_sales_extract'.
YEARLY_EXTRACT_PATTERN = r"(20[0-9]{2})_sales_extract"


def feed_of(path) -> F.Column:
    """First path segment."""
    return F.substring_index(path, "/", 1)


def folder_date_of(path) -> F.Column:
    """Second path segment read as a date (null when it is not one)."""
    return F.try_to_date(F.split_part(path, F.lit("/"), F.lit(2)), "yyyy-MM-dd")


def base_name_of(path) -> F.Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def latest_deliveries(files: DataFrame) -> DataFrame:
    """One row per file_path: the time and content size of its newest delivery.

    The struct maximum orders by time first; equal times of one path fall back to the
    larger size, so the pick is deterministic. Aggregation combines map-side.
    """
    picked = (files.select("file_path", F.struct("received_ts", F.octet_length("content").cast("bigint").alias("size"))
                           .alias("d"))
              .groupBy("file_path").agg(F.max("d").alias("d")))
    return picked.select("file_path", "d.received_ts", "d.size")


def file_inventory(files: DataFrame, n: int = 5) -> DataFrame:
    """The n newest distinct files per feed, newest first, with the size of their latest delivery.

    `row_number() <= n` over a per-feed window is planned with a group limit, so each
    map task keeps at most n rows per feed before the shuffle; a feed holding most of
    the files does not flow whole into one task.
    """
    latest = latest_deliveries(files).withColumn("feed", feed_of("file_path"))
    w = Window.partitionBy("feed").orderBy(F.col("received_ts").desc(), F.col("file_path").asc())
    ranked = latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return conform(ranked, INVENTORY_COLUMNS)


def _distinct_folders(files: DataFrame) -> DataFrame:
    paths = files.select("file_path").distinct()
    return paths.select(feed_of("file_path").alias("feed"), folder_date_of("file_path").alias("folder_date"), "file_path")


def select_snapshot(files: DataFrame, requested_date: str | None = None) -> DataFrame:
    """Files of the newest date folder per feed, or of the requested date folder.

    The newest folder per feed is a one-row-per-feed aggregate joined back on
    (feed, folder_date); adaptive execution broadcasts it when it is small at run time.
    """
    folders = _distinct_folders(files)
    if requested_date is not None:
        kept = folders.where(F.col("folder_date") == F.to_date(F.lit(requested_date)))
    else:
        newest = folders.groupBy("feed").agg(F.max("folder_date").alias("folder_date"))
        kept = folders.join(newest, ["feed", "folder_date"], "left_semi")
    return conform(kept, SNAPSHOT_COLUMNS)


def snapshot_errors(files: DataFrame, requested_date: str) -> DataFrame:
    """Feeds that have no folder for the requested date, with the dates they do have."""
    folders = _distinct_folders(files).where(F.col("folder_date").isNotNull())
    req = F.to_date(F.lit(requested_date))
    per_feed = folders.groupBy("feed").agg(
        F.array_sort(F.collect_set("folder_date")).alias("available_dates"),
        F.max(F.when(F.col("folder_date") == req, F.lit(True))).alias("_has"))
    missing = per_feed.where(F.col("_has").isNull()).withColumn("requested_date", req)
    missing = missing.withColumn("error", F.concat(
        F.lit("no folder "), F.lit(requested_date), F.lit(" for feed "), F.col("feed"),
        F.lit("; available: "), F.array_join(F.transform("available_dates", lambda d: d.cast("string")), ", ")))
    return conform(missing, SNAPSHOT_ERROR_COLUMNS)


def route_files(files: DataFrame, prefix: str = "dim_tables/", routes=DIMENSION_ROUTES) -> DataFrame:
    """Target dimension table of each distinct file below `prefix`, chosen by its base name."""
    paths = files.select("file_path").where(F.col("file_path").startswith(prefix)).distinct()
    base = F.lower(base_name_of("file_path"))
    target = None
    for needle, table in routes:
        target = (F.when(base.contains(needle), F.lit(table)) if target is None
                  else target.when(base.contains(needle), F.lit(table)))
    routed = paths.withColumn("target", target.otherwise(F.lit(None).cast("string")))
    return conform(routed.withColumn("skipped", F.col("target").isNull()), ROUTE_COLUMNS)


def newest_per_feed_day(files: DataFrame) -> DataFrame:
    """Per feed and arrival day (UTC date of received_ts): the newest delivery with its size and SHA-256.

    Hashing happens in the scan stage; the per-day maximum combines map-side, so only
    one small struct per feed, day and map task is shuffled.
    """
    pick = F.struct("received_ts", "file_path",
                    F.octet_length("content").cast("bigint").alias("size"),
                    F.sha2(F.col("content"), 256).alias("sha256"))
    daily = (files.select(feed_of("file_path").alias("feed"), F.to_date("received_ts").alias("check_date"),
                          pick.alias("d"))
             .groupBy("feed", "check_date").agg(F.max("d").alias("d")))
    return conform(daily.select("feed", "check_date", "d.*"), STATE_COLUMNS)


def flag_changes(daily: DataFrame, prior_state: DataFrame | None = None) -> DataFrame:
    """Mark each feed-day whose newest file differs from the feed's previous day.

    `prior_state` holds feed-days seen by earlier runs; they serve only as the
    previous row of this run's earliest days (a day present in both is taken from
    `daily`). A feed with no earlier day at all is changed. The window holds one row
    per feed and day, so it stays small however many files a feed receives.
    """
    rows = daily.withColumn("_current", F.lit(True))
    if prior_state is not None:
        prior = (conform(prior_state, STATE_COLUMNS)
                 .join(daily.select("feed", "check_date"), ["feed", "check_date"], "left_anti")
                 .withColumn("_current", F.lit(False)))
        rows = rows.unionByName(prior)
    w = Window.partitionBy("feed").orderBy("check_date")
    prev = F.lag(F.struct("file_path", "size", "sha256")).over(w)
    changed = (prev.isNull()
               | ~prev["file_path"].eqNullSafe(F.col("file_path"))
               | ~prev["size"].eqNullSafe(F.col("size"))
               | ~prev["sha256"].eqNullSafe(F.col("sha256")))
    flagged = rows.withColumn("changed", changed).where(F.col("_current"))
    return conform(flagged, CHANGE_COLUMNS)


def last_state(changes: DataFrame) -> DataFrame:
    """The newest feed-day of each feed, kept for the next run's comparison."""
    last = (changes.groupBy("feed")
            .agg(F.max_by(F.struct("check_date", "file_path", "received_ts", "size", "sha256"), "check_date").alias("s")))
    return conform(last.select("feed", "s.*"), STATE_COLUMNS)


def merge_state(state: DataFrame) -> DataFrame:
    """One row per feed and day from appended state versions (the newest delivery wins)."""
    pick = F.struct("received_ts", "file_path", "size", "sha256")
    merged = state.groupBy("feed", "check_date").agg(F.max(pick).alias("d"))
    return conform(merged.select("feed", "check_date", "d.*"), STATE_COLUMNS)


def check_file_period(sales_lines: DataFrame, feed: str = "full") -> DataFrame:
    """Per yearly extract file: the document years it holds, and a warning when its named year is absent."""
    name_year = F.regexp_extract("source_file", YEARLY_EXTRACT_PATTERN, 1)
    files = (sales_lines.where((F.col("feed") == feed) & F.col("source_file").rlike(YEARLY_EXTRACT_PATTERN))
             .select("snapshot_date", "source_file", name_year.cast("int").alias("name_year"),
                     F.year("doc_date").alias("y")))
    per_file = files.groupBy("snapshot_date", "source_file", "name_year").agg(
        F.array_sort(F.collect_set("y")).alias("years"))
    flagged = per_file.withColumn("warning", ~F.array_contains("years", F.col("name_year")))
    return conform(flagged, PERIOD_COLUMNS)
