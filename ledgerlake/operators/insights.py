"""Customer and salesperson analyses, hierarchy roll-ups and ranked lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import zero, conform, lookup, month_start, strip_ws
from .measures import safe_ratio
from .reports import attainment_pct, full_outer_zero, in_years

BY_REP_COLUMNS = (
    "salesperson string, month date, actual decimal(38,8), budget decimal(38,6), variance decimal(38,8), attainment_pct double"
)
FLOW_COLUMNS = "source string, target string, value decimal(38,8)"
HIERARCHY_COLUMNS = "level string, entity string, year int, month int, revenue_eur decimal(38,8), revenue_k decimal(38,0)"
NEW_CUSTOMER_COLUMNS = "entity string, card_code string, first_date date, revenue_eur decimal(38,8), has_budget boolean"
YEAR_REVIEW_COLUMNS = "customer_code string, year int, sales decimal(38,8), budget decimal(38,6), difference decimal(38,8)"
MONTH_COMPARISON_COLUMNS = (
    "customer_code string, month_num int, sales_2025 decimal(38,8), sales_2026 decimal(38,8), "
    "budget_2026 decimal(38,6), gap decimal(38,8)"
)
PRODUCT_MIX_COLUMNS = "card_code string, year int, sku_channel string, revenue_eur decimal(38,8), share double"
TOP_ITEMS_COLUMNS = "card_code string, year int, rank int, item_code string, revenue_eur decimal(38,8), units decimal(38,6)"
TOP_ACCOUNTS_COLUMNS = "rank int, customer_code string, customer_name string, budget_eur decimal(38,6)"
TOP_UNMAPPED_COLUMNS = "rank int, entity string, card_code string, lines bigint, revenue_eur decimal(38,8)"
UNBUDGETED_COLUMNS = (
    "card_code string, revenue_2025 decimal(38,8), revenue_2026 decimal(38,8), total decimal(38,8), "
    "is_intercompany boolean, needs_review boolean"
)
NOT_PURCHASED_COLUMNS = "entity string, card_code string, item_code string"
KEY_OVERLAP_COLUMNS = "customer_code string, month date, side string"
DATA_FRESHNESS_COLUMNS = (
    "entity string, latest_doc_date date, rows_on_day bigint, revenue_on_day decimal(38,6), days_behind int"
)
CONTROL_TOTAL_COLUMNS = (
    "entity string, year int, all_eur decimal(38,8), external_eur decimal(38,8), intercompany_eur decimal(38,8), "
    "expected decimal(38,8), delta decimal(38,8)"
)

UNASSIGNED = "Unassigned"


def _year_range(year: int):
    return F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))


def budget_vs_actual_by_rep(fact: DataFrame, budget: DataFrame, salespeople: DataFrame, years) -> DataFrame:
    """Actual by the line's salesperson and budget by its owner name, per (salesperson, month)."""
    reps = salespeople.select("entity", "slp_code", F.col("slp_name").alias("_name"))
    actual = (fact.filter(in_years(F.col("doc_date"), years))
              .join(reps, ["entity", "slp_code"], "left")
              .groupBy(F.coalesce(strip_ws("_name"), F.lit(UNASSIGNED)).alias("salesperson"), month_start("doc_date").alias("month"))
              .agg(F.sum("revenue_eur").alias("actual")))
    owner = strip_ws("sales_person")
    bud = (budget.filter(in_years(F.col("budget_month"), years))
           .groupBy(F.when(owner.isNull() | (owner == ""), F.lit(UNASSIGNED)).otherwise(owner).alias("salesperson"),
                    F.col("budget_month").alias("month"))
           .agg(F.sum(F.coalesce("amount_eur", zero("decimal(38,6)"))).alias("budget")))
    df = full_outer_zero(actual, bud, ["salesperson", "month"], {"actual": "decimal(38,8)", "budget": "decimal(38,6)"})
    df = df.withColumns({
        "variance": F.col("actual") - F.col("budget"),
        "attainment_pct": attainment_pct(F.col("actual"), F.col("budget")),
    })
    return conform(df, BY_REP_COLUMNS)


def rep_month_matrix(by_rep: DataFrame, year: int) -> DataFrame:
    """One row per salesperson: yearly totals and an actual / budget column per month (0 when absent)."""
    lo, hi = _year_range(year)
    df = by_rep.filter(F.col("month").between(lo, hi))
    aggs = [F.sum("actual").alias("actual_total"), F.sum("budget").alias("budget_total")]
    for m in range(1, 13):
        sel = F.month("month") == m
        aggs.append(F.coalesce(F.sum(F.when(sel, F.col("actual"))), zero("decimal(38,8)")).alias(f"actual_{m:02d}"))
        aggs.append(F.coalesce(F.sum(F.when(sel, F.col("budget"))), zero("decimal(38,6)")).alias(f"budget_{m:02d}"))
    cols = "salesperson string, actual_total decimal(38,8), budget_total decimal(38,6), " + ", ".join(
        f"actual_{m:02d} decimal(38,8), budget_{m:02d} decimal(38,6)" for m in range(1, 13))
    return conform(df.groupBy("salesperson").agg(*aggs), cols)


def revenue_flow_edges(fact: DataFrame, mapping: DataFrame, year: int) -> DataFrame:
    """Revenue flowing company group -> market group -> region -> channel for one year.

    Lines are first reduced to one row per hierarchy path (a partial aggregate), then each
    path emits its three edges, which are summed.
    """
    lo, hi = _year_range(year)
    m = mapping.select("card_code", "company_group", "market_group", "region", "channel")
    unknown = F.lit("Unknown")
    paths = (fact.filter(F.col("doc_date").between(lo, hi)).join(m, ["card_code"], "left")
             .groupBy(*[F.coalesce(c, unknown).alias(c) for c in ["company_group", "market_group", "region", "channel"]])
             .agg(F.sum("revenue_eur").alias("value")))
    company = F.concat(F.lit("company_group:"), "company_group")
    market = F.concat(F.lit("market_group:"), "market_group")
    region = F.concat(F.lit("region:"), "market_group", F.lit("/"), "region")
    channel = F.concat(F.lit("channel:"), "channel")
    edges = paths.select(F.explode(F.array(
        F.struct(company.alias("source"), market.alias("target")),
        F.struct(market.alias("source"), region.alias("target")),
        F.struct(region.alias("source"), channel.alias("target")),
    )).alias("e"), "value").select("e.source", "e.target", "value")
    out = edges.groupBy("source", "target").agg(F.sum("value").alias("value")).filter(F.col("value") > 0)
    return conform(out, FLOW_COLUMNS)


def hierarchy_totals(fact: DataFrame) -> DataFrame:
    """Revenue by entity, year and month with subtotals and a grand total (one ROLLUP)."""
    agg = (fact.rollup("entity", F.year("doc_date").alias("year"), F.month("doc_date").alias("month"))
           .agg(F.sum("revenue_eur").alias("revenue_eur"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year")
             .when(F.col("_gid") == 3, "entity").otherwise("total"))
    agg = agg.withColumns({"level": level, "revenue_k": F.round(F.col("revenue_eur") / F.lit(1000), 0)})
    return conform(agg, HIERARCHY_COLUMNS)


def new_customers(fact: DataFrame, budget: DataFrame, year: int) -> DataFrame:
    """Customers whose first document ever falls in `year`, with that year's revenue and budget flag."""
    lo, hi = _year_range(year)
    firsts = (fact.filter(F.col("card_code").isNotNull()).groupBy("entity", "card_code").agg(
        F.min("doc_date").alias("first_date"),
        F.sum(F.when(F.col("doc_date").between(lo, hi), F.col("revenue_eur"))).alias("revenue_eur"),
    ).filter(F.col("first_date").between(lo, hi)))
    budgeted = (budget.filter(F.col("budget_month").between(lo, hi) & F.col("code_norm").isNotNull())
                .select(F.col("code_norm").alias("card_code")).distinct().withColumn("has_budget", F.lit(True)))
    df = firsts.join(budgeted, ["card_code"], "left").withColumns({
        "has_budget": F.coalesce("has_budget", F.lit(False)),
        "revenue_eur": F.coalesce("revenue_eur", zero("decimal(38,8)")),
    })
    return conform(df, NEW_CUSTOMER_COLUMNS)


def customer_year_review(fact: DataFrame, budget: DataFrame) -> DataFrame:
    sales = (fact.filter(F.col("card_code").isNotNull())
             .groupBy(F.col("card_code").alias("customer_code"), F.year("doc_date").alias("year"))
             .agg(F.sum("revenue_eur").alias("sales")))
    bud = (budget.filter(F.col("code_norm").isNotNull())
           .groupBy(F.col("code_norm").alias("customer_code"), F.year("budget_month").alias("year"))
           .agg(F.sum(F.coalesce("amount_eur", zero("decimal(38,6)"))).alias("budget")))
    df = full_outer_zero(sales, bud, ["customer_code", "year"], {"sales": "decimal(38,8)", "budget": "decimal(38,6)"})
    return conform(df.withColumn("difference", F.col("sales") - F.col("budget")), YEAR_REVIEW_COLUMNS)


def customer_month_comparison(fact: DataFrame, budget: DataFrame, prior_year: int, year: int) -> DataFrame:
    """Per customer and month number: both years' sales side by side and the later year's budget."""
    plo, _ = _year_range(prior_year)
    _, hi = _year_range(year)
    ylo, yhi = _year_range(year)
    sales = (fact.filter(F.col("card_code").isNotNull() & F.col("doc_date").between(plo, hi))
             .groupBy(F.col("card_code").alias("customer_code"), F.month("doc_date").alias("month_num"))
             .agg(F.coalesce(F.sum(F.when(F.year("doc_date") == prior_year, F.col("revenue_eur"))), zero("decimal(38,8)")).alias("sales_2025"),
                  F.coalesce(F.sum(F.when(F.year("doc_date") == year, F.col("revenue_eur"))), zero("decimal(38,8)")).alias("sales_2026")))
    bud = (budget.filter(F.col("code_norm").isNotNull() & F.col("budget_month").between(ylo, yhi))
           .groupBy(F.col("code_norm").alias("customer_code"), F.month("budget_month").alias("month_num"))
           .agg(F.sum(F.coalesce("amount_eur", zero("decimal(38,6)"))).alias("budget_2026")))
    df = sales.join(bud, ["customer_code", "month_num"], "left").withColumn(
        "budget_2026", F.coalesce("budget_2026", zero("decimal(38,6)")))
    return conform(df.withColumn("gap", F.col("sales_2026") - F.col("budget_2026")), MONTH_COMPARISON_COLUMNS)


def product_mix(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each SKU channel's share of a customer's yearly revenue (window over the small aggregate)."""
    ch = dim_product.select("entity", "item_code", "sku_channel")
    agg = (fact.filter(F.col("card_code").isNotNull()).join(ch, ["entity", "item_code"], "left")
           .groupBy("card_code", F.year("doc_date").alias("year"), F.coalesce("sku_channel", F.lit("Other")).alias("sku_channel"))
           .agg(F.sum("revenue_eur").alias("revenue_eur")))
    total = F.sum("revenue_eur").over(Window.partitionBy("card_code", "year"))
    return conform(agg.withColumn("share", safe_ratio(F.col("revenue_eur"), total)), PRODUCT_MIX_COLUMNS)


def top_items_per_group(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top-k items per (customer, year) by revenue, ties by item code."""
    agg = (fact.filter(F.col("card_code").isNotNull() & F.col("item_code").isNotNull())
           .groupBy("card_code", F.year("doc_date").alias("year"), "item_code")
           .agg(F.sum("revenue_eur").alias("revenue_eur"), F.sum("quantity").alias("units")))
    w = Window.partitionBy("card_code", "year").orderBy(F.col("revenue_eur").desc(), F.col("item_code").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return conform(ranked, TOP_ITEMS_COLUMNS)


def _rank_top(df: DataFrame, order, k: int) -> DataFrame:
    """Global top-k: Spark plans orderBy + limit as TakeOrderedAndProject (per-partition top-k, then merge)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_accounts(budget: DataFrame, year: int, k: int = 20) -> DataFrame:
    lo, hi = _year_range(year)
    agg = (budget.filter(F.col("budget_month").between(lo, hi) & F.col("code_norm").isNotNull())
           .groupBy(F.col("code_norm").alias("customer_code"))
           .agg(F.sum(F.coalesce("amount_eur", zero("decimal(38,6)"))).alias("budget_eur"), F.min("customer_name").alias("customer_name")))
    ranked = _rank_top(agg, [F.col("budget_eur").desc(), F.col("customer_code").asc()], k)
    return conform(ranked, TOP_ACCOUNTS_COLUMNS)


def top_unmapped_keys(fact: DataFrame, k: int = 20) -> DataFrame:
    agg = (fact.filter(F.col("customer_key").isNull()).groupBy("entity", "card_code")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue_eur").alias("revenue_eur")))
    order = [F.col("revenue_eur").desc(), F.col("entity").asc(), F.col("card_code").asc_nulls_first()]
    return conform(_rank_top(agg, order, k), TOP_UNMAPPED_COLUMNS)


def unbudgeted_revenue(fact: DataFrame, budget: DataFrame, mapping_raw: DataFrame, since, plan_year: int,
                       threshold: float) -> DataFrame:
    """Customers with revenue since `since` and no budget row from the plan year on."""
    since = dt.date.fromisoformat(str(since))
    budgeted = (budget.filter((F.col("budget_month") >= F.lit(dt.date(plan_year, 1, 1))) & F.col("code_norm").isNotNull())
                .select(F.col("code_norm").alias("card_code")).distinct())
    cand = (fact.filter((F.col("doc_date") >= F.lit(since)) & F.col("card_code").isNotNull())
            .join(budgeted, ["card_code"], "left_anti")
            .groupBy("card_code").agg(
                F.coalesce(F.sum(F.when(F.year("doc_date") == plan_year - 1, F.col("revenue_eur"))), zero("decimal(38,8)")).alias("revenue_2025"),
                F.coalesce(F.sum(F.when(F.year("doc_date") == plan_year, F.col("revenue_eur"))), zero("decimal(38,8)")).alias("revenue_2026"),
                F.sum("revenue_eur").alias("total")))
    ic = (mapping_raw.groupBy(strip_ws("card_code").alias("card_code"))
          .agg(F.bool_or(F.coalesce(F.upper(strip_ws("is_intercompany")) == "Y", F.lit(False))).alias("is_intercompany")))
    df = cand.join(ic, ["card_code"], "left").withColumn("is_intercompany", F.coalesce("is_intercompany", F.lit(False)))
    df = df.withColumn("needs_review", ~F.col("is_intercompany") & (F.col("total") > F.lit(threshold)))
    return conform(df, UNBUDGETED_COLUMNS)


def not_purchased(fact: DataFrame, customers: DataFrame, dim_product: DataFrame, year: int, block: int = 500) -> DataFrame:
    """Every (active customer, sellable product of its entity) pair not bought in `year`.

    The result is by definition customers x products per entity, far more rows than the
    tables have, so pairs are never shuffled. An entity's products are dealt into blocks of
    about `block` codes; each customer meets each block once, with its own purchases in that
    block, and the codes left over become rows where they are.
    """
    lo, hi = _year_range(year)
    cust = customers.filter(F.col("is_active") == "Y").select("entity", "card_code")
    prod = dim_product.filter(F.col("is_sellable")).select("entity", "item_code")
    blocks = prod.groupBy("entity").agg(F.ceil(F.count("*") / block).alias("_blocks"))
    in_block = F.pmod(F.xxhash64("item_code"), "_blocks").alias("_b")
    items = prod.join(blocks, "entity").groupBy("entity", in_block).agg(F.collect_list("item_code").alias("_items"))
    bought = (fact.filter(F.col("doc_date").between(lo, hi) & F.col("card_code").isNotNull() & F.col("item_code").isNotNull())
              .select("entity", "card_code", "item_code").distinct()
              .join(blocks, "entity").groupBy("entity", "card_code", in_block).agg(F.collect_list("item_code").alias("_bought")))
    cust = cust.join(blocks, "entity").select("entity", "card_code", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("_b"))
    met = cust.join(bought, ["entity", "card_code", "_b"], "left").join(items, ["entity", "_b"])
    left = F.when(F.col("_bought").isNull(), F.col("_items")).otherwise(F.array_except("_items", "_bought"))
    return conform(met.select("entity", "card_code", F.explode(left).alias("item_code")), NOT_PURCHASED_COLUMNS)


def key_overlap(fact: DataFrame, budget: DataFrame, year: int) -> DataFrame:
    """Customer-month keys only in sales or only in the budget (EXCEPT DISTINCT both ways)."""
    lo, hi = _year_range(year)
    s = (fact.filter(F.col("doc_date").between(lo, hi) & F.col("card_code").isNotNull())
         .select(F.col("card_code").alias("customer_code"), month_start("doc_date").alias("month")))
    b = (budget.filter(F.col("budget_month").between(lo, hi) & F.col("code_norm").isNotNull())
         .select(F.col("code_norm").alias("customer_code"), F.col("budget_month").alias("month")))
    out = s.subtract(b).withColumn("side", F.lit("sales_only")).unionByName(
        b.subtract(s).withColumn("side", F.lit("budget_only")))
    return conform(out, KEY_OVERLAP_COLUMNS)


def data_freshness(merged: DataFrame, as_of) -> DataFrame:
    as_of = dt.date.fromisoformat(str(as_of))
    on_day = F.col("doc_date") == F.lit(as_of)
    agg = merged.groupBy("entity").agg(
        F.max("doc_date").alias("latest_doc_date"),
        F.count_if(on_day).alias("rows_on_day"),
        F.coalesce(F.sum(F.when(on_day, F.col("net_revenue"))), zero("decimal(38,6)")).alias("revenue_on_day"),
    ).withColumn("days_behind", F.datediff(F.lit(as_of), F.col("latest_doc_date")))
    return conform(agg, DATA_FRESHNESS_COLUMNS)


def control_totals(merged: DataFrame, fact: DataFrame, rate_of, expected: DataFrame | None = None) -> DataFrame:
    """Euro revenue per (entity, year) over all merged lines and over the fact (intercompany removed)."""
    _, rate = rate_of("entity")
    all_ = merged.groupBy("entity", F.year("doc_date").alias("year")).agg(
        F.sum(F.coalesce("net_revenue", F.lit(0).cast("decimal(19,6)")) * rate).alias("all_eur"))
    ext = fact.groupBy("entity", F.year("doc_date").alias("year")).agg(F.sum("revenue_eur").alias("external_eur"))
    df = all_.join(ext, ["entity", "year"], "left").withColumn("external_eur", F.coalesce("external_eur", zero("decimal(38,8)")))
    df = df.withColumn("intercompany_eur", F.col("all_eur") - F.col("external_eur"))
    if expected is not None:
        df = df.join(expected.select("entity", "year", "expected"), ["entity", "year"], "left")
    else:
        df = df.withColumn("expected", F.lit(None).cast("decimal(38,8)"))
    df = df.withColumn("delta", F.col("external_eur") - F.col("expected"))
    return conform(df, CONTROL_TOTAL_COLUMNS)


OWNER_COLUMNS = "level string, owner string, year int, month int, revenue_eur decimal(38,8), units decimal(38,6), budget_eur decimal(38,6)"


def owner_performance(fact: DataFrame, budget: DataFrame, customers: DataFrame, people: DataFrame) -> DataFrame:
    """Revenue, units and budget by the customer's owner on four levels: month, year, owner and total.

    `budget` has entity, resolved_code, budget_month and amount_eur. Both sides are summed
    per customer and month and stacked before owners are joined, so neither multiplies the
    other and one pass gives all levels.
    """
    actual = fact.groupBy("entity", "card_code", F.year("doc_date").alias("year"), F.month("doc_date").alias("month")).agg(
        F.sum("revenue_eur").alias("revenue_eur"), F.sum("quantity").alias("units"))
    planned = budget.groupBy("entity", F.col("resolved_code").alias("card_code"), F.year("budget_month").alias("year"), F.month("budget_month").alias("month")).agg(
        F.coalesce(F.sum("amount_eur"), F.lit(0)).cast("decimal(38,6)").alias("budget_eur"))
    owners = customers.join(people, ["entity", "slp_code"]).select("entity", "card_code", F.col("slp_name").alias("owner"))
    both = actual.unionByName(planned, allowMissingColumns=True).join(owners, ["entity", "card_code"], "left")
    both = both.withColumn("owner", F.coalesce("owner", F.lit("Unassigned")))
    sums = both.rollup("owner", "year", "month").agg(
        F.grouping_id().alias("_level"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("revenue_eur", "units", "budget_eur")])
    return conform(sums.withColumn("level", lookup("_level", {0: "month", 1: "year", 3: "owner", 7: "total"})), OWNER_COLUMNS)
