"""Customer cascade, staged rules, splits and allocation, and the conservation of budget in the fact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import budget as B
from ledgerlake.plans import gold

CUSTOMER_DDL = "entity string, card_code string, card_name string, group_name string, bill_to_country string, territory_id int"


ROW_DDL = "workbook_name string, sheet_name string, row_idx int, budget_month date, entity string, region string, "
WEIGHT_DDL = "entity string, region string, card_code string, weight decimal(28,8)"


def test_allocation_is_exact_and_proportional(spark):
    # Made-up rows; the last region has a weight far above any customer's revenue.
    d = dt.date(2026, 1, 1)
    rows = spark.createDataFrame(
        [("w", "s", 1, d, "NORDA", "North", Decimal("1000.000000"), Decimal("500.000000")),
         ("w", "s", 2, d, "NORDA", "Nowhere", Decimal("7.000000"), None),
         ("w", "s", 3, d, "NORDA", "South", Decimal("9.000000"), Decimal("9.000000")),
         ("w", "s", 4, d, "NORDA", "West", Decimal("3000000.000000"), Decimal("3000000.000000"))],
        ROW_DDL + "budget_amount decimal(19,6), amount_eur decimal(38,6)")
    weights = [("NORDA", "North", "a", 1), ("NORDA", "North", "b", 2), ("NORDA", "North", "c", 0),
               ("NORDA", "South", "x", 0), ("NORDA", "South", "y", 0), ("NORDA", "West", "p", 10**12), ("NORDA", "West", "q", 2 * 10**12)]
    targets = spark.createDataFrame([(*w[:3], Decimal(w[3])) for w in weights], WEIGHT_DDL)
    got = {(r.row_idx, r.card_code): (r.budget_amount, r.amount_eur) for r in
           B.allocate_by_weight(rows, targets, ("budget_amount", "amount_eur")).collect()}
    assert got == {k: tuple(None if v is None else Decimal(v) for v in pair) for k, pair in {
        (1, "a"): ("333.333333", "166.666667"), (1, "b"): ("666.666667", "333.333333"), (1, "c"): ("0", "0"),
        (2, None): ("7", None), (3, "x"): ("4.5", "4.5"), (3, "y"): ("4.5", "4.5"),
        (4, "p"): ("1000000", "1000000"), (4, "q"): ("2000000", "2000000")}.items()}


def test_small_shares_of_a_large_region_keep_their_digits(spark):
    rows = spark.createDataFrame([("w", "s", 1, dt.date(2026, 1, 1), "NORDA", "North", Decimal("1000000.000000"))],
                                 ROW_DDL + "amount decimal(19,6)")
    n = 100_000
    targets = spark.range(n).selectExpr("'NORDA' entity", "'North' region", "lpad(id, 9, '0') card_code", "id + 1 AS weight")
    shares = B.allocate_by_weight(rows, targets, ("amount",))
    total, last, least = shares.agg(F.sum("amount"), F.max_by("amount", "card_code"), F.min("amount")).first()
    assert total == 1_000_000
    assert least == round(Decimal(10**6) * 2 / (n * (n + 1)), 6)
    assert abs(last - Decimal(10**6) * 2 / (n + 1)) < Decimal("0.1")


def test_fact_budget_keeps_every_unit(spark, sf001):
    fact = gold.build_fact_budget(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/budget_detail.parquet")
    assert (fact.agg(F.sum("budget_amount")).first()[0]
            == raw.agg(F.sum("budget_amount")).first()[0])
    dim = gold.build_dim_customer(spark, sf001)
    assert dim.count() == dim.select("entity", "card_code").distinct().count()
