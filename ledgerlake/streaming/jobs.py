"""Structured Streaming jobs: landing deliveries once, upserting sales snapshots, de-duplicating alerts.

Each job reads its table as a file stream, keeps its progress in a checkpoint folder
below the session's `spark.checkpoint.dir` (or a folder the caller names, so a restart
resumes it), runs with an available-now trigger, and returns its output as read back
from storage. Every micro-batch writes to folders of its own, so a batch that is retried
after a failure overwrites exactly its own output and nothing else.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from ..functions.columns import conform
from ..operators import files as O
from ..operators.silver import keep_latest
from ..session import fresh_dir
from ..sources.sinks import ZSTD, remove_folder

SALES_LINE_SCHEMA = (
    "entity string, doc_type string, doc_entry bigint, doc_num bigint, doc_date date, line_num int, "
    "card_code string, item_code string, quantity decimal(19,6), net_revenue decimal(19,6), slp_code int, "
    "update_date date, feed string, snapshot_date date, source_file string, file_row int"
)
UPSERT_COLUMNS = (
    "entity string, doc_type string, doc_entry bigint, line_num int, doc_num bigint, doc_date date, "
    "card_code string, item_code string, quantity decimal(19,6), net_revenue decimal(19,6), slp_code int, "
    "update_date date, feed string, snapshot_date date"
)
COMPACTED_COLUMNS = UPSERT_COLUMNS + ", source_file string, file_row int"
LINE_KEY = ["entity", "doc_type", "doc_entry", "line_num"]

DELIVERY_SCHEMA = "message_id string, received_ts timestamp_ntz, file_path string, content binary"
LANDED_COLUMNS = "message_id string, file_path string, feed string, folder_date date, received_ts timestamp_ntz, size bigint"

RUN_EVENT_SCHEMA = (
    "pipeline string, run_date date, run_ts timestamp_ntz, status string, errors array<string>, "
    "dead_letter_paths array<string>, transform struct<status: string, error: string>"
)
ALERT_COLUMNS = "pipeline string, run_ts timestamp_ntz, run_date date, alert_key string"


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{name}*.parquet")


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


# ---------------------------------------------------------------- sales upsert

def newest_version(df: DataFrame) -> DataFrame:
    """One row per line key: greatest snapshot, then daily over full, then greater file and file row."""
    order = [F.col("snapshot_date").desc_nulls_last(), (F.col("feed") == "daily").desc_nulls_last(),
             F.col("source_file").desc_nulls_last(), F.col("file_row").desc_nulls_last()]
    return keep_latest(df.dropna(subset=LINE_KEY), LINE_KEY, order)


def upsert_sales_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Apply every sales snapshot, read as a stream, to a target keeping the newest version of each line.

    Each micro-batch is reduced to its newest version per key and written to a folder of
    its own; the table being read is never overwritten. The result does not depend on
    batch boundaries or arrival order, since the newest version per key over all folders
    is taken by the same total order as within a batch.
    """
    target = SalesTarget(spark, root or fresh_dir(spark, "sales-upsert"))
    run_upsert(spark, data_dir, target, files_per_batch)
    return conform(newest_version(target.rows()), UPSERT_COLUMNS)


def run_upsert(spark: SparkSession, data_dir: str, target: SalesTarget, files_per_batch: int | None = None) -> None:
    """Bring `target` up to date with the sales lines, going on from its checkpoint."""
    stream = _table_stream(spark, data_dir, "sales_lines", SALES_LINE_SCHEMA, files_per_batch)
    _run(stream.writeStream.foreachBatch(target.apply), f"{target.root}/checkpoint")


class SalesTarget:
    """The stored target of the sales upsert: folders of line versions and a log that says which of them count.

    `log` has one row for each finished write: a batch that was applied, or a compaction
    with the last batch it took in. Readers take the newest compaction and the batches
    after it, and look at no other folder. A row is logged after its folder is complete,
    so an interrupted write, whether of a batch or of a compaction, changes nothing. A
    batch that is applied again rewrites its own folder with the same lines, and doesn't
    count again if it was compacted meanwhile. The log and the checkpoint below `root`
    belong together.
    """

    LOG = "kind string, folder string, batch_id bigint"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.made: set[str] = set()

    def write(self, versions: DataFrame, folder: str, kind: str, batch_id: int) -> None:
        versions.write.mode("overwrite").option("compression", ZSTD).parquet(f"{self.root}/target/{folder}")
        self.made.add(folder)
        self.spark.createDataFrame([(kind, folder, batch_id)], self.LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.write(newest_version(batch), f"batch-{batch_id}", "batch", batch_id)

    def folders(self) -> tuple[list[str], int]:
        """The folders that count, and the last batch in them; the log has one row for each write since the start."""
        log = _read_or_none(self.spark, f"{self.root}/log", self.LOG)
        if log is None:
            return [], -1
        base = log.filter("kind = 'compaction'").agg(F.max(F.struct("batch_id", "folder")).alias("base")).first()["base"]
        upto = base["batch_id"] if base else -1
        later = {r["batch_id"]: r["folder"] for r in log.filter((F.col("kind") == "batch") & (F.col("batch_id") > upto)).collect()}
        return ([base["folder"]] if base else []) + [later[k] for k in sorted(later)], max(later, default=upto)

    def rows(self) -> DataFrame:
        """All stored rows that count, as they stand: one per line and folder."""
        folders, _ = self.folders()
        if not folders:
            return self.spark.createDataFrame([], SALES_LINE_SCHEMA)
        return self.spark.read.schema(SALES_LINE_SCHEMA).parquet(*[f"{self.root}/target/{f}" for f in folders])

    def compact(self) -> None:
        """Replace the folders that count by one that holds the newest version of each line.

        The stream may go on meanwhile: batches applied later are newer than the ones taken
        in. Replaced folders are deleted if this object wrote them; those of earlier runs
        stay on disk, where no reader looks at them.
        """
        folders, upto = self.folders()
        if len(folders) < 2 and not any(f.startswith("batch-") for f in folders):
            return
        rows = self.spark.read.schema(SALES_LINE_SCHEMA).parquet(*[f"{self.root}/target/{f}" for f in folders])
        self.write(newest_version(rows), f"compacted-{upto}-{uuid.uuid4().hex[:8]}", "compaction", upto)
        for folder in self.made.intersection(folders):
            remove_folder(self.spark, f"{self.root}/target/{folder}")
            self.made.remove(folder)


def compact_sales_upsert(spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Apply the sales lines in batches of one file each, then store one newest version per line.

    Returns the rows of the target as they stand on disk. Source file and row are kept, so
    that a version arriving later is compared by the same order.
    """
    target = SalesTarget(spark, root or fresh_dir(spark, "sales-upsert"))
    run_upsert(spark, data_dir, target, files_per_batch)
    target.compact()
    return conform(target.rows(), COMPACTED_COLUMNS)


# ---------------------------------------------------------------- landing deliveries

def first_deliveries(batch: DataFrame) -> DataFrame:
    """Per message id, its first delivery: least received_ts, then least file_path (one partial aggregate)."""
    first = batch.groupBy("message_id").agg(
        F.min(F.struct("received_ts", "file_path", "content")).alias("_f"))
    return first.select("message_id", "_f.*")


def ingest_new_deliveries_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                                 files_per_batch: int | None = None,
                                 on_new: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Land every delivered message once, by arrival date, surviving restarts.

    Per micro-batch: the first delivery per message id, unless an earlier batch landed
    that one or one received before it (rows of the batch itself are not looked at, so a
    retry lands them again in place). A message's bytes are landed in a folder of their
    own, `landed/feed=<feed>/folder_date=<date>/name=<file name>/`; when a delivery turns
    up that was received before the one landed, it takes that one's place. When a batch
    lands something new, `on_new(landed_rows, batch_id)` runs (by default the batch id is
    recorded in `transform_runs/`), so the downstream transform only starts when there is
    new input.
    """
    root = root or fresh_dir(spark, "deliveries")
    landed_path = f"{root}/landed"
    landed_schema = ("message_id string, received_ts timestamp_ntz, file_path string, "
                     "content binary, batch_id bigint, feed string, folder_date date, name string")

    def land(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch)
        before = _read_or_none(spark, landed_path, landed_schema)
        if before is not None:
            seen = before.filter(F.col("batch_id") != batch_id).select("message_id", F.struct("received_ts", "file_path").alias("_seen"))
            no_later = F.col("_seen") <= F.struct(new["received_ts"], new["file_path"])
            new = new.join(seen, (new["message_id"] == seen["message_id"]) & no_later, "left_anti")
        new = new.withColumns({
            "feed": O.feed_of(F.col("file_path")),
            "folder_date": O.folder_date_of(F.col("file_path")),
            "name": O.base_name_of(F.col("file_path")),
            "batch_id": F.lit(batch_id).cast("bigint"),
        }).persist()
        try:
            (new.hint("rebalance", "feed", "folder_date", "name").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").option("compression", ZSTD)
             .partitionBy("feed", "folder_date", "name").parquet(landed_path))
            if not new.isEmpty():
                if on_new is not None:
                    on_new(new, batch_id)
                else:
                    (spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite")
                     .parquet(f"{root}/transform_runs/batch_id={batch_id}"))
        finally:
            new.unpersist()

    stream = _table_stream(spark, data_dir, "delivered_files", DELIVERY_SCHEMA, files_per_batch)
    _run(stream.writeStream.foreachBatch(land), f"{root}/checkpoint")
    landed = _read_or_none(spark, landed_path, landed_schema)
    if landed is None:
        return spark.createDataFrame([], LANDED_COLUMNS)
    sized = landed.withColumn("size", F.octet_length("content").cast("bigint"))
    first = sized.groupBy("message_id").agg(F.min(F.struct("received_ts", "file_path", "feed", "folder_date", "size")).alias("_f"))
    return conform(first.select("message_id", "_f.*"), LANDED_COLUMNS)


# ---------------------------------------------------------------- failure alerts

def alert_candidates(events: DataFrame) -> DataFrame:
    """Failed runs with their alert key (a pure map over the events, no shuffle)."""
    failed = ((F.size("errors") > 0) | (F.col("status") == "error") | (F.size("dead_letter_paths") > 0))
    transform_part = F.when(F.col("transform.status") == "error",
                            F.array(F.concat(F.lit("transform:"), F.coalesce(F.col("transform.error"), F.lit("")))))
    parts = F.concat(F.array_sort("errors"), F.coalesce(transform_part, F.array().cast("array<string>")),
                     F.array_sort("dead_letter_paths"))
    fingerprint = F.when(F.size(parts) == 0, F.col("status")).otherwise(F.array_join(parts, "|"))
    key = F.concat_ws(":", F.col("pipeline"), F.date_format("run_date", "yyyy-MM-dd"),
                      F.substring(F.sha1(F.encode(fingerprint, "UTF-8")), 1, 12))
    return events.filter(failed).select("pipeline", "run_ts", "run_date", key.alias("alert_key"))


def suppress_repeats(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per pipeline: emit a failed run when its key differs from the last emitted key (kept as state).

    The last emitted key always equals the key of the pipeline's previous failure (a
    repeat is not emitted because it equals it), so within a batch the decision is a
    comparison with the previous row, seeded with the stored key.
    """
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["run_ts", "alert_key"], kind="stable")
    last = state.get[0] if state.exists else None
    prev = pdf["alert_key"].shift(1)
    if len(pdf):
        prev.iloc[0] = last
    emit = pdf[pdf["alert_key"] != prev]
    if len(pdf):
        state.update((pdf["alert_key"].iloc[-1],))
    yield emit[["pipeline", "run_ts", "run_date", "alert_key"]]


def suppress_repeat_failures(spark: SparkSession, data_dir: str, root: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Failure alerts from a stream of run results, suppressing repeats of a pipeline's last alert.

    The per-pipeline state (the last emitted key) lives in the checkpoint's state
    store, so it survives restarts; the emitted alerts go to an exactly-once file sink.
    """
    root = root or fresh_dir(spark, "alerts")
    events = _table_stream(spark, data_dir, "run_events", RUN_EVENT_SCHEMA, files_per_batch)
    alerts = alert_candidates(events).groupBy("pipeline").applyInPandasWithState(
        suppress_repeats, ALERT_COLUMNS, "last_key string", "append", GroupStateTimeout.NoTimeout)
    _run(alerts.writeStream.format("parquet").option("path", f"{root}/alerts"), f"{root}/checkpoint")
    back = _read_or_none(spark, f"{root}/alerts", ALERT_COLUMNS)
    return back if back is not None else spark.createDataFrame([], ALERT_COLUMNS)


def repeat_failures_batch(events: DataFrame) -> DataFrame:
    """The same alerts computed over a whole table at once: keep a failure whose key differs from the previous one."""
    c = alert_candidates(events)
    w = Window.partitionBy("pipeline").orderBy("run_ts", "alert_key")
    return c.filter(~F.coalesce(F.lag("alert_key").over(w) == F.col("alert_key"), F.lit(False)))
