"""Streaming jobs as queries: each runs its stream to the end of the table and returns the final output.

The stream logic lives in `ledgerlake.streaming.jobs`; `<NAME>_SQL` states the batch
result each stream must reach, however its input is split into micro-batches.
"""

from __future__ import annotations

from ..streaming.jobs import compact_sales_upsert, ingest_new_deliveries_stream, suppress_repeat_failures, upsert_sales_stream
from ..streaming.outages import pipeline_outages

# Jobs of this module that are registered as queries.
QUERIES = ("upsert_sales_stream", "compact_sales_upsert", "ingest_new_deliveries_stream", "suppress_repeat_failures", "pipeline_outages")
__all__ = list(QUERIES)

UPSERT_SALES_STREAM_SQL = """
SELECT entity, doc_type, doc_entry, line_num, doc_num, doc_date, card_code, item_code, quantity, net_revenue,
       slp_code, update_date, feed, snapshot_date
FROM (SELECT *, row_number() OVER (PARTITION BY entity, doc_type, doc_entry, line_num
                                   ORDER BY snapshot_date DESC NULLS LAST, (feed = 'daily') DESC NULLS LAST,
                                            source_file DESC NULLS LAST, file_row DESC NULLS LAST) AS rn
      FROM sales_lines
      WHERE entity IS NOT NULL AND doc_type IS NOT NULL AND doc_entry IS NOT NULL AND line_num IS NOT NULL) t
WHERE rn = 1"""

COMPACT_SALES_UPSERT_SQL = UPSERT_SALES_STREAM_SQL.replace("snapshot_date\nFROM", "snapshot_date, source_file, file_row\nFROM", 1)

INGEST_NEW_DELIVERIES_STREAM_SQL = """
SELECT message_id, file_path, split_part(file_path, '/', 1) AS feed,
       TRY_CAST(split_part(file_path, '/', 2) AS DATE) AS folder_date, received_ts,
       CAST(octet_length(content) AS BIGINT) AS size
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_ts, file_path) AS rn
      FROM delivered_files) t
WHERE rn = 1"""

SUPPRESS_REPEAT_FAILURES_SQL = """
WITH f AS (
  SELECT pipeline, run_ts, run_date, status,
         list_sort(errors)
         || CASE WHEN transform.status = 'error' THEN ['transform:' || coalesce(transform.error, '')] ELSE [] END
         || list_sort(dead_letter_paths) AS parts
  FROM run_events
  WHERE len(errors) > 0 OR status = 'error' OR len(dead_letter_paths) > 0),
k AS (
  SELECT pipeline, run_ts, run_date,
         pipeline || ':' || strftime(run_date, '%Y-%m-%d') || ':'
         || substr(sha1(CASE WHEN len(parts) = 0 THEN status ELSE array_to_string(parts, '|') END), 1, 12) AS alert_key
  FROM f)
SELECT pipeline, run_ts, run_date, alert_key
FROM (SELECT *, lag(alert_key) OVER (PARTITION BY pipeline ORDER BY run_ts, alert_key) AS prev FROM k) t
WHERE prev IS NULL OR prev <> alert_key"""


PIPELINE_OUTAGES_SQL = """
WITH r AS (
  SELECT pipeline, run_ts, bool_or(len(errors) > 0 OR status = 'error' OR len(dead_letter_paths) > 0) AS failed, flatten(list(errors)) AS errors
  FROM run_events GROUP BY pipeline, run_ts),
m AS (SELECT *, failed AND NOT coalesce(lag(failed) OVER w, false) AS begins,
             min(CASE WHEN NOT failed THEN run_ts END) OVER (PARTITION BY pipeline ORDER BY run_ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ok
      FROM r WINDOW w AS (PARTITION BY pipeline ORDER BY run_ts)),
g AS (SELECT *, sum(begins::INT) OVER (PARTITION BY pipeline ORDER BY run_ts) AS outage FROM m)
SELECT pipeline, min(run_ts) AS started_ts, min(next_ok) AS ended_ts, count(*) AS failed_runs,
       CAST(floor(epoch(min(next_ok) - min(run_ts))) AS BIGINT) AS seconds,
       list_sort(list_distinct(list_filter(flatten(list(errors)), lambda x: x IS NOT NULL))) AS errors
FROM g WHERE failed GROUP BY pipeline, outage"""
