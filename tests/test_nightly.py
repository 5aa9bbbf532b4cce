"""The nightly job gives the same tables however its messages are spread over runs, and equals a plain reading."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import ingest as I
from ledgerlake.operators import silver as S
from ledgerlake.plans import ingest, nightly

SCHEMA = "message_id string, received_ts timestamp_ntz, file_path string, content binary"
HEADER = "Entity,DocEntry,DocNum,DocDate,DocType,LineNum,CardCode,ItemCode,Description,Quantity,Net Revenue,SlpCode,UpdateDate"


def deliver(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{path}/delivered_files.parquet")


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def made_up_files():
    """Two daily snapshots of the same lines, customers and products in two files each, one file without a needed column."""
    def at(hour):
        return dt.datetime(2026, 2, 1, hour)

    def day(date, *lines):
        return "\n".join([HEADER, *lines]).encode(), f"sales_daily/{date}/lines-{len(lines)}.csv"

    first, first_path = day("2026-02-01", "NORDA,1,1,2026-01-31,Invoice,0,C1,01.0,x,1,10.00,3,2026-02-01", 'NORDA,2,2,2026-01-31,Invoice,0,C2,02,"a\nb",1,5.00,3,2026-02-01')
    second, second_path = day("2026-02-02", "NORDA,1,1,2026-02-01,Invoice,0, C1 ,01,x,1,12.00,3,2026-02-02",
                              "NORDA,3,3,2026-02-01,Invoice,0,C9,09,x,1,1.00,3,2026-02-02", "HELVA,1,1,2026-02-01,Invoice,0,C1,01,x,1,100.00,3,2026-02-02")
    return [
        ("a", at(6), first_path, first), ("b", at(7), second_path, second),
        ("c", at(6), "dim_tables/2026-02-01/customers.csv", b"Entity,CardCode,CardName\nNORDA,C1,One\nNORDA,C2,Two Intercompany\nNORDA,C1,One\n"),
        ("d", at(7), "dim_tables/2026-02-02/customer_2.csv", b"Entity,CardCode,CardName\nNORDA,C2,Two\nNORDA, C1 ,One\n"),
        ("e", at(6), "dim_tables/2026-02-01/products.csv", b"Entity,ItemCode,Description\nNORDA,01,x\nNORDA,01,y\nHELVA,01,z\n"),
        ("f", at(6), "sales_daily/2026-02-02/broken.csv", b"Entity,DocEntry\nNORDA,1\n"),
        ("a", at(9), first_path, first),
    ]


EXPECTED = [("HELVA", dt.date(2026, 2, 1), 1, Decimal("108.00000000"), 0, 1), ("NORDA", dt.date(2026, 2, 1), 2, Decimal("13.00000000"), 1, 1)]


def test_made_up_deliveries_in_one_run_and_in_several(spark, tmp_path):
    rows, data, root = made_up_files(), str(tmp_path / "data"), str(tmp_path / "once")
    deliver(spark, data, rows)
    assert result(nightly.nightly_refresh(spark, data, root)) == EXPECTED
    house = nightly.Warehouse(spark, root)
    dead = [(r["source_path"], r["reason"]) for r in house.read("dead_letter", "source_path string, reason string", house.runs).collect()]
    assert dead == [("sales_daily/2026-02-02/broken.csv", "schema_validation_failed")]
    assert {tuple(r) for r in house.read("report", nightly.REPORT, house.runs).collect()} == {
        ("sales_daily", dt.date(2026, 2, 1), 1, 0, 2), ("sales_daily", dt.date(2026, 2, 2), 2, 1, 3),
        ("dim_tables", dt.date(2026, 2, 1), 2, 0, 6), ("dim_tables", dt.date(2026, 2, 2), 1, 0, 2)}
    # Nothing new: no further run.
    assert result(nightly.nightly_refresh(spark, data, root)) == EXPECTED
    assert nightly.Warehouse(spark, root).runs == house.runs
    # The newest snapshot first, then the rest with what was delivered before.
    parts = str(tmp_path / "parts")
    deliver(spark, data, [rows[1], rows[6], rows[3]])
    nightly.nightly_refresh(spark, data, parts)
    deliver(spark, data, rows)
    assert result(nightly.nightly_refresh(spark, data, parts)) == EXPECTED
    assert len(nightly.Warehouse(spark, parts).runs) == 2


def test_a_run_that_stops_halfway_changes_nothing(spark, tmp_path, monkeypatch):
    rows, data, root = made_up_files(), str(tmp_path / "data"), str(tmp_path / "root")
    deliver(spark, data, rows[:1] + rows[2:3])
    before = result(nightly.nightly_refresh(spark, data, root))
    deliver(spark, data, rows)

    def stop(*_):
        raise RuntimeError("made-up failure")

    for step in ("publish", "take_in"):
        with monkeypatch.context() as patch:
            patch.setattr(nightly, step, stop)
            with pytest.raises(RuntimeError):
                nightly.nightly_refresh(spark, data, root)
        house = nightly.Warehouse(spark, root)
        assert result(nightly.revenue_by_month(house.read("fact_sales", nightly.G.FACT_SALES_COLUMNS, house.runs[-1:]))) == before
    assert result(nightly.nightly_refresh(spark, data, root)) == EXPECTED


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_the_ingested_sales_lines(spark, request, which):
    data = request.getfixturevalue(which)
    sales = ingest.ingest_sales_extracts(spark, data).withColumn("file_row", F.lit(0))
    lines = S.merge_sales_history(sales).withColumn("card_code", F.trim("card_code"))
    files = spark.read.parquet(os.path.join(data, "delivered_files.parquet")).filter("file_path like 'dim_tables/%customer%'")
    _, rows = I.file_lines(I.distinct_files(files))
    own = rows.filter(F.lower(I.field("CardName")).contains("intercompany")).select(I.field("Entity").alias("entity"), I.field("CardCode").alias("card_code"))
    left = lines.join(own, ["entity", "card_code"], "left_anti")
    expected = {(r[0], r[1]): r[2] for r in left.groupBy("entity", F.trunc("doc_date", "month")).count().collect()}
    got = nightly.nightly_refresh(spark, data).collect()
    assert {(r["entity"], r["month"]): r["lines"] for r in got} == expected
    assert all(r["customer_lines"] <= r["lines"] and r["product_lines"] <= r["lines"] for r in got)
