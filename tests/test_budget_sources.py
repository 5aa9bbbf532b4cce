"""Source inventory, normalised reconciliation, section rows and summary fallbacks on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ledgerlake.operators import sheets as W
from ledgerlake.plans import budget_sources

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)


def test_fallback_fills_only_missing_months(spark):
    detail = spark.createDataFrame([("wb", D1, 10.0), ("wb", D1, 5.0), ("wb", D3, 1.0)],
                                   "workbook string, budget_month date, amount double")
    fallback = spark.createDataFrame([("wb", D1, 99.0), ("wb", D2, 20.0), ("other", D2, 7.0)],
                                     "workbook string, budget_month date, amount double")
    got = {(r.workbook, r.budget_month): (float(r.amount), r.source)
           for r in W.fill_missing_from_fallback(detail, fallback).collect()}
    assert got == {("wb", D1): (15.0, "detail"), ("wb", D2): (20.0, "fallback"), ("wb", D3): (1.0, "detail")}


def _cells(spark, rows):
    return spark.createDataFrame(
        [("wb", "Summary", 4, r, c, t, n, d) for r, c, t, n, d in rows],
        "workbook string, sheet string, sheet_idx int, row_idx int, col_idx int, text string, number double, date date")


def test_section_rows_follow_markers(spark):
    # Made-up summary sheet: a titled block and a memo block repeating one label.
    months = [(1, 2 + i, None, None, dt.date(2026, i + 1, 1)) for i in range(3)]
    rows = months + [
        (0, 1, "Plan (kEUR)", None, None),
        (2, 1, "Existing  Business", None, None), (2, 2, None, 1.5, None),
        (3, 1, "Memo: prior year", None, None), (3, 2, None, 2.0, None),
        (4, 1, "Existing Business", None, None), (4, 3, None, 0.25, None),
    ]
    got = {(r.section, r.label, r.budget_month): (r.amount, r.repeated)
           for r in W.extract_section_rows(_cells(spark, rows)).collect()}
    assert got == {
        ("plan (keur)", "existing business", D1): (1500, True),
        ("memo: prior year", "memo: prior year", D1): (2000, False),
        ("memo: prior year", "existing business", D2): (250, True),
    }


def test_inventory_lists_absent_sources(spark, sf001):
    inv = budget_sources.budget_source_inventory(spark, sf001)
    rows = {(r.source_kind, r.source_name): (r.expected, r.present) for r in inv.collect()}
    assert rows[("reference", "group_plan_channels")] == (True, False)
    assert all(present for (kind, _), (_, present) in rows.items() if kind == "workbook_family")
    raw = spark.read.parquet(f"{sf001}/budget_detail.parquet")
    fam_rows = inv.filter(F.col("source_kind") == "workbook_family").agg(F.sum("rows")).first()[0]
    assert fam_rows == raw.count()


def test_repeated_headings_take_free_suffixes(spark):
    # Made-up sheet whose third heading already looks like a suffixed one.
    heads = ["Customer Code", "Total", "Total", "Total 2", "Total"]
    rows = [(0, c, t, None, None) for c, t in enumerate(heads)] + [(1, c, None, float(c), None) for c in range(5)]
    got = {r.col_idx: r.heading for r in W.column_headings(_cells(spark, rows)).collect()}
    assert got == {0: "customer_code", 1: "total", 2: "total_2", 3: "total_2_2", 4: "total_3"}
    assert len(W.sheet_records(_cells(spark, rows)).first().record) == 5
