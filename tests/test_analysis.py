"""Jobs that explain sales, on made-up rows with results worked out by hand, and laws on the regular tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import identities
from ledgerlake.plans import customers
from ledgerlake.plans.lake import Lake
from ledgerlake.streaming import outages

SALES = "entity string, doc_type string, doc_entry long, doc_date date, card_code string, item_code string, quantity decimal(19,6), net_revenue decimal(19,6), revenue_eur decimal(38,8)"


def sales(spark, rows):
    """Invoice lines from (order, date, customer, item, quantity, revenue) of one entity."""
    return spark.createDataFrame(
        [("E", "Invoice", o, dt.date.fromisoformat(d), c, i, Decimal(q), Decimal(r), Decimal(r)) for o, d, c, i, q, r in rows], SALES)


def products(spark, items):
    return spark.createDataFrame([("E", i, "Line", True) for i in items], "entity string, item_code string, product_line_clean string, is_sellable boolean")


def test_a_success_in_between_splits_an_outage(spark):
    def run(minute, *errors):
        return "p", dt.datetime(2025, 1, 1, 0, minute), bool(errors), list(errors)

    rows = [run(0), run(1, "b", None), run(2, "a", "b"), run(2), run(3), run(4, "c")]
    schema = "pipeline string, run_ts timestamp_ntz, failed boolean, errors array<string>"

    def found(more):
        series = outages.outages(outages.merged_runs(spark.createDataFrame(rows + more, schema))).orderBy("started_ts").collect()
        return [(r["started_ts"].minute, r["ended_ts"] and r["ended_ts"].minute, r["failed_runs"], r["seconds"], r["errors"]) for r in series]

    assert found([]) == [(1, 3, 2, 120, ["a", "b"]), (4, None, 1, None, ["c"])]
    assert found([run(5)])[1] == (4, 5, 1, 60, ["c"])


def test_overview_sums_accounts_of_a_business(spark, sf001):
    groups = spark.createDataFrame([("E", "a", "g"), ("E", "b", "g"), ("F", "a", "g"), ("E", "c", "h")], "entity string, card_code string, golden_id string")
    fact = sales(spark, [(1, "2025-01-01", "a", "x", 1, 5), (2, "2026-01-01", "a", "x", 1, 6), (3, "2026-02-01", "b", "x", 1, 20), (4, "2026-03-01", "b", "x", 1, -1), (5, "2026-01-01", "?", "x", 1, 99)])
    budget = spark.createDataFrame([("E", "a", dt.date(2026, m, 1), Decimal(3)) for m in (1, 2)], "entity string, resolved_code string, budget_month date, amount_eur decimal(38,6)")
    owners = spark.createDataFrame([("E", "a", "Ann"), ("E", "b", "Bo")], "entity string, card_code string, owner string")
    got = {r["golden_id"]: tuple(r)[1:] for r in identities.account_overview(groups, fact, budget, owners).collect()}
    assert got == {"g": (3, 2, "Bo", 5, 25, 6, dt.date(2026, 2, 1)), "h": (1, 1, "Unassigned", 0, 0, 0, None)}
    whole = customers.account_overview(spark, sf001)
    assert whole.agg(F.sum("accounts")).first()[0] == Lake(spark, sf001).customers.count()
