"""Jobs whose rows multiply or gather on few keys: what they shuffle and sort stays near the size of their tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import budget as B
from ledgerlake.operators import insights as I
from ledgerlake.operators import silver as S
from ledgerlake.operators import star as G
from ledgerlake.plans import lake
from ledgerlake.streaming.jobs import newest_version


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_missing_products_are_listed_without_shuffling_pairs(spark):
    customers = spark.createDataFrame([("E", f"c{i}", "Y") for i in range(6)] + [("E", "gone", "N"), ("F", "c0", "Y")], "entity string, card_code string, is_active string")
    products = spark.createDataFrame([("E", f"p{i}", True) for i in range(9)] + [("E", "x", False)], "entity string, item_code string, is_sellable boolean")
    bought = {("c0", f"p{i}") for i in range(9)} | {("c1", "p3"), ("c2", "p3"), ("c2", "p8")}
    fact = spark.createDataFrame([("E", c, i, dt.date(2025, 5, 1)) for c, i in sorted(bought)] * 2 + [("E", "c4", "p1", dt.date(2024, 5, 1))],
                                 "entity string, card_code string, item_code string, doc_date date")
    got = I.not_purchased(fact, customers, products, 2025)
    assert "Exchange" not in plan(got).partition("Generate")[0]
    every = {(f"c{c}", f"p{p}") for c in range(6) for p in range(9)}
    for found in (got, I.not_purchased(fact, customers, products, 2025, block=2)):
        assert sorted(map(tuple, found.collect())) == sorted(("E", c, p) for c, p in every - bought)


def test_lines_of_one_item_are_joined_in_several_parts(spark, sf001, monkeypatch):
    whole = lake.Lake(spark, sf001)
    monkeypatch.setattr(lake, "LINES_PER_PART", 10_000)
    parts = lake.Lake(spark, sf001)
    assert whole.fact_sales.exceptAll(parts.fact_sales).isEmpty() and parts.fact_sales.exceptAll(whole.fact_sales).isEmpty()
    lines = parts.merged_sales.filter("entity = 'NORDA'").withColumns({"item_code": F.lit("hot"), "card_code": F.lit("hot")})
    fact = G.build_fact_sales(lines, parts.customers.hint("merge"), parts.products.hint("merge"), parts.salespeople, spread=8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert len({r[0] for r in fact.select(F.spark_partition_id()).collect()}) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_allocation_gathers_no_shares(spark):
    day = dt.date(2026, 1, 1)
    rows = spark.createDataFrame([("w", "s", i, day, "E", r, Decimal(a)) for i, (r, a) in enumerate([("r", "100"), ("r", "-0.000005"), ("none", "7"), ("r", "0.01")])],
                                 "workbook_name string, sheet_name string, row_idx int, budget_month date, entity string, region string, amount decimal(19,6)")
    targets = spark.createDataFrame([("E", "r", f"c{i}", Decimal(i % 4)) for i in range(11)], "entity string, region string, card_code string, weight decimal(28,8)")
    shares = B.allocate_by_history(rows, targets)
    assert "Exchange" not in plan(shares).partition("Generate")[0]
    sums = {r["row_idx"]: r["s"] for r in shares.groupBy("row_idx").agg(F.sum("allocated_amount").alias("s")).collect()}
    assert sums == {0: 100, 1: Decimal("-0.000005"), 2: 7, 3: Decimal("0.01")}
    in_blocks = B.allocate_by_weight(rows, targets, ("amount",), block=3).select("row_idx", "card_code", "amount")
    assert sorted(map(str, in_blocks.collect())) == sorted(map(str, shares.select("row_idx", F.col("customer_code").alias("card_code"), F.col("allocated_amount").alias("amount")).collect()))


def test_line_versions_are_sorted_after_the_shuffle(spark, sf001):
    lines = lake.Lake(spark, sf001).table("sales_lines")
    for newest in (S.merge_sales_history(lines), newest_version(lines)):
        assert "Sort" in plan(newest) and "Sort" not in plan(newest).partition("Exchange")[2]
