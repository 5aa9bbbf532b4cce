"""Change detection carries its state between runs; snapshot errors list the available dates."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerlake.operators import files as O
from ledgerlake.plans import files as J

from .oracle import rows_of_spark


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "message_id string, received_ts timestamp_ntz, file_path string, content binary")


def _small(spark):
    # Made-up deliveries: a re-sent identical file, a changed file, two files on one day, an empty file.
    t = dt.datetime
    return _deliveries(spark, [
        ("m1", t(2026, 1, 1, 6), "feed_a/2026-01-01/a.csv", b"x,y\n1,2\n"),
        ("m2", t(2026, 1, 2, 6), "feed_a/2026-01-02/a.csv", b"x,y\n1,2\n"),
        ("m3", t(2026, 1, 3, 6), "feed_a/2026-01-03/a.csv", b"x,y\n1,3\n"),
        ("m4", t(2026, 1, 3, 7), "feed_a/2026-01-03/b.csv", b"x,y\n1,3\n"),
        ("m5", t(2026, 1, 4, 6), "feed_a/2026-01-03/b.csv", b"x,y\n1,3\n"),
        ("m6", t(2026, 1, 2, 5), "feed_b/2026-01-02/c.csv", b""),
        ("m7", t(2026, 1, 2, 5), "feed_b/2026-01-02/c.csv", b""),
    ])


def test_changes_on_small_rows(spark):
    got = O.flag_changes(O.newest_per_feed_day(_small(spark))).select("feed", "check_date", "file_path", "changed")
    assert rows_of_spark(got) == [
        ("feed_a", dt.date(2026, 1, 1), "feed_a/2026-01-01/a.csv", True),
        ("feed_a", dt.date(2026, 1, 2), "feed_a/2026-01-02/a.csv", True),
        ("feed_a", dt.date(2026, 1, 3), "feed_a/2026-01-03/b.csv", True),
        ("feed_a", dt.date(2026, 1, 4), "feed_a/2026-01-03/b.csv", False),
        ("feed_b", dt.date(2026, 1, 2), "feed_b/2026-01-02/c.csv", True),
    ]


def test_state_carries_between_runs(spark, sf001):
    deliveries = spark.read.parquet(os.path.join(sf001, "delivered_files.parquet"))
    whole = O.flag_changes(O.newest_per_feed_day(deliveries))
    days = sorted(r[0] for r in deliveries.selectExpr("to_date(received_ts)").distinct().collect())
    cut = days[len(days) // 2]
    work = tempfile.mkdtemp(prefix="files-test-")
    parts = []
    for i, part in enumerate([deliveries.where(f"to_date(received_ts) < '{cut}'"),
                              deliveries.where(f"to_date(received_ts) >= '{cut}'")]):
        folder = os.path.join(work, f"run{i}")
        part.write.parquet(os.path.join(folder, "delivered_files.parquet"))
        parts.append(J.detect_source_changes(spark, folder, state_dir=os.path.join(work, "state")))
    assert rows_of_spark(parts[0].unionByName(parts[1])) == rows_of_spark(whole)


def test_snapshot_errors_list_dates(spark):
    errs = O.snapshot_errors(_small(spark), "2026-01-01").select("feed", "available_dates")
    assert rows_of_spark(errs) == [("feed_b", (dt.date(2026, 1, 2),))]
    kept = O.select_snapshot(_small(spark), "2026-01-01").select("file_path")
    assert rows_of_spark(kept) == [("feed_a/2026-01-01/a.csv",)]
