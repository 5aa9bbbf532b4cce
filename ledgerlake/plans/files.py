"""Jobs over delivered files: inventory, snapshot selection, routing, change detection, period checks.

Each job takes (spark, data_dir) and returns a DataFrame. `<NAME>_SQL` constants state
the same result in plain SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ..operators import files as O
from ..session import fresh_dir
from ..sources.tables import read_table

# Jobs of this module that are registered as queries.
QUERIES = (
    "file_inventory",
    "select_snapshot",
    "route_files",
    "detect_source_changes",
    "check_file_period",
)


def file_inventory(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n newest files per feed with the size of their latest delivery."""
    return O.file_inventory(read_table(spark, data_dir, "delivered_files"), n)


FILE_INVENTORY_SQL = """
WITH d AS (
  SELECT file_path, received_ts, octet_length(content)::BIGINT AS size,
         row_number() OVER (PARTITION BY file_path ORDER BY received_ts DESC, octet_length(content) DESC) AS rn
  FROM delivered_files),
l AS (SELECT split_part(file_path, '/', 1) AS feed, file_path, received_ts, size FROM d WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY received_ts DESC, file_path ASC) AS rank FROM l)
SELECT feed, rank::INTEGER AS rank, file_path, received_ts, size FROM r WHERE rank <= 5
"""


def select_snapshot(spark: SparkSession, data_dir: str, requested_date: str | None = None) -> DataFrame:
    """Files of the newest (or the requested) date folder per feed.

    With a requested date, feeds lacking that folder yield no rows here; the
    `select_snapshot_errors` job lists them with the dates they do have.
    """
    return O.select_snapshot(read_table(spark, data_dir, "delivered_files"), requested_date)


def select_snapshot_errors(spark: SparkSession, data_dir: str, requested_date: str) -> DataFrame:
    """Feeds without a folder for `requested_date`, each with its available dates and an error text."""
    return O.snapshot_errors(read_table(spark, data_dir, "delivered_files"), requested_date)


SELECT_SNAPSHOT_SQL = """
WITH f AS (
  SELECT split_part(file_path, '/', 1) AS feed,
         try_strptime(split_part(file_path, '/', 2), '%Y-%m-%d')::DATE AS folder_date, file_path
  FROM (SELECT DISTINCT file_path FROM delivered_files) p)
SELECT feed, folder_date, file_path FROM f
WHERE folder_date = (SELECT max(folder_date) FROM f g WHERE g.feed = f.feed)
"""


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target table (customer, product or salesperson) of each file in the dimension drop."""
    return O.route_files(read_table(spark, data_dir, "delivered_files"))


ROUTE_FILES_SQL = """
WITH p AS (
  SELECT file_path, lower(regexp_extract(file_path, '[^/]*$')) AS b
  FROM (SELECT DISTINCT file_path FROM delivered_files WHERE starts_with(file_path, 'dim_tables/')) t),
r AS (
  SELECT file_path, CASE WHEN contains(b, 'customer') THEN 'customer'
                         WHEN contains(b, 'product') THEN 'product'
                         WHEN contains(b, 'salesperson') THEN 'salesperson' END AS target
  FROM p)
SELECT file_path, target, target IS NULL AS skipped FROM r
"""


def read_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """All feed-days recorded below `state_dir` by earlier runs, or None before the first run."""
    try:
        state = spark.read.schema(O.STATE_COLUMNS).parquet(state_dir)
    except AnalysisException:
        return None
    return O.merge_state(state)


def detect_source_changes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per feed and arrival day, the newest file and whether it changed since the previous check.

    `state_dir` carries the last seen file per feed from one run to the next: earlier
    runs' feed-days are read from it, and this run appends its newest feed-day per
    feed. Without it, a fresh state folder is used, so the run compares only within
    the given deliveries. The result is written once and read back, so appending the
    state does not compute the changes twice.
    """
    files = read_table(spark, data_dir, "delivered_files")
    prior = read_state(spark, state_dir) if state_dir else None
    changes = O.flag_changes(O.newest_per_feed_day(files), prior)
    run = fresh_dir(spark, "source-changes")
    changes.write.mode("errorifexists").parquet(f"{run}/changes")
    done = spark.read.schema(O.CHANGE_COLUMNS).parquet(f"{run}/changes")
    O.last_state(done).write.mode("append").parquet(state_dir or f"{run}/state")
    return done


DETECT_SOURCE_CHANGES_SQL = """
WITH d AS (
  SELECT split_part(file_path, '/', 1) AS feed, CAST(received_ts AS DATE) AS check_date, file_path, received_ts,
         octet_length(content)::BIGINT AS size, sha256(content) AS sha256
  FROM delivered_files),
n AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, check_date
                                 ORDER BY received_ts DESC, file_path DESC, size DESC, sha256 DESC) AS rn
    FROM d) t WHERE rn = 1)
SELECT feed, check_date, file_path, received_ts, size, sha256,
       (row_number() OVER w = 1
        OR lag(file_path) OVER w IS DISTINCT FROM file_path
        OR lag(size) OVER w IS DISTINCT FROM size
        OR lag(sha256) OVER w IS DISTINCT FROM sha256) AS changed
FROM n
WINDOW w AS (PARTITION BY feed ORDER BY check_date)
"""


def check_file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales extract files whose documents miss the year in their name."""
    return O.check_file_period(read_table(spark, data_dir, "sales_lines"))


CHECK_FILE_PERIOD_SQL = """
WITH f AS (
  SELECT snapshot_date, source_file,
         CAST(regexp_extract(source_file, '(20[0-9]{2})_sales_extract', 1) AS INTEGER) AS name_year,
         list_sort(list(DISTINCT year(doc_date)::INTEGER)) AS years
  FROM sales_lines
  WHERE feed = 'full' AND regexp_matches(source_file, '(20[0-9]{2})_sales_extract')
  GROUP BY ALL)
SELECT snapshot_date, source_file, name_year, years, NOT list_contains(years, name_year) AS warning FROM f
"""
