"""Streams reach their batch result when the input arrives in several files and the job restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import streams
from ledgerlake.streaming.jobs import SalesTarget, run_upsert

from .oracle import assert_same, duck

CASES = [
    ("sales_lines", "snapshot_date", streams.upsert_sales_stream, streams.UPSERT_SALES_STREAM_SQL),
    ("delivered_files", "received_ts", streams.ingest_new_deliveries_stream, streams.INGEST_NEW_DELIVERIES_STREAM_SQL),
    ("run_events", "run_ts", streams.suppress_repeat_failures, streams.SUPPRESS_REPEAT_FAILURES_SQL),
    ("run_events", "run_ts", streams.pipeline_outages, streams.PIPELINE_OUTAGES_SQL),
]


def _split(src: str, dst: str, name: str, order: str, parts: int) -> list[str]:
    """Write the table as `parts` files in arrival order; return their paths."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"{name}-{i}.parquet.part")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_landing_keeps_first_delivery_in_any_batch_order(spark, sf001):
    data = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    for path in reversed(_split(sf001, data, "delivered_files", "received_ts", 3)):
        os.rename(path, path[: -len(".part")])
        got = streams.ingest_new_deliveries_stream(spark, data, root=root, files_per_batch=1)
    assert_same(got, duck(sf001), streams.INGEST_NEW_DELIVERIES_STREAM_SQL, "reversed")


@pytest.mark.parametrize("name,order,job,sql", CASES, ids=[c[2].__name__ for c in CASES])
def test_stream_restarts_reach_batch_result(spark, sf001, name, order, job, sql):
    data = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    staged = _split(sf001, data, name, order, 3)
    # First run sees two files, one per micro-batch; the second run resumes from the checkpoint.
    for path in staged[:2]:
        os.rename(path, path[: -len(".part")])
    job(spark, data, root=root, files_per_batch=1)
    os.rename(staged[2], staged[2][: -len(".part")])
    got = job(spark, data, root=root, files_per_batch=1)
    assert_same(got, duck(sf001), sql, job.__name__)


def _stored(root: str) -> set[str]:
    return {name for name in os.listdir(f"{root}/target") if not name.startswith(".")}


def test_compaction_between_batches_and_interrupted_writes_change_nothing(spark, sf001, tmp_path):
    data, root = str(tmp_path / "in"), str(tmp_path / "out")
    os.mkdir(data)
    staged = _split(sf001, data, "sales_lines", "file_row", 4)
    expected = duck(sf001)

    def arrive(path):
        os.rename(path, path[: -len(".part")])

    # Newer and older versions are mixed over the files: compaction must keep what later batches are compared by.
    arrive(staged[0])
    arrive(staged[1])
    streams.compact_sales_upsert(spark, data, root)
    assert len(_stored(root)) == 1
    # A compaction that stops before it is logged leaves its folder behind, without effect.
    half = SalesTarget(spark, root)
    half.rows().limit(10).write.parquet(f"{root}/target/compacted-1-half")
    arrive(staged[2])
    target = SalesTarget(spark, root)
    run_upsert(spark, data, target)
    # A batch that is applied again after it was compacted doesn't count twice.
    target.compact()
    before = target.rows().count()
    target.apply(spark.read.parquet(staged[2][: -len(".part")]), 2)
    assert target.rows().count() == before
    arrive(staged[3])
    got = streams.compact_sales_upsert(spark, data, root)
    assert_same(got, expected, streams.COMPACT_SALES_UPSERT_SQL, "compacted in steps")
    folders = _stored(root)
    SalesTarget(spark, root).compact()
    assert _stored(root) == folders


def test_each_message_is_stored_once(spark, sf001, tmp_path):
    data, root = str(tmp_path / "in"), str(tmp_path / "out")
    os.mkdir(data)
    for path in reversed(_split(sf001, data, "delivered_files", "received_ts", 3)):
        os.rename(path, path[: -len(".part")])
        streams.ingest_new_deliveries_stream(spark, data, root=root, files_per_batch=1)
    stored = spark.read.parquet(f"{root}/landed")
    assert stored.count() == stored.select("message_id").distinct().count() == spark.read.parquet(data).select("message_id").distinct().count()
    row = stored.select("feed", "folder_date", "name", "file_path").first()
    assert row["file_path"] == f"{row['feed']}/{row['folder_date']}/{row['name']}"
