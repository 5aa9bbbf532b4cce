"""Star-schema builders: the sales fact and the product, customer-key and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.columns import conform, lookup, strip_dot_zero, strip_ws, surrogate_key
from .classify import classify_product_lines, classify_skus

FACT_SALES_COLUMNS = (
    "entity string, doc_type string, doc_entry bigint, line_num int, doc_num bigint, doc_date date, "
    "date_key int, card_code string, item_code string, slp_code int, quantity decimal(19,6), "
    "net_revenue decimal(19,6), currency string, revenue_eur decimal(38,8), customer_key bigint, "
    "product_key bigint, salesperson_key bigint, is_bonus_credit boolean"
)
DIM_PRODUCT_COLUMNS = (
    "entity string, item_code string, product_key bigint, description string, name_en string, "
    "is_active string, product_line_clean string, product_category string, sku_type string, "
    "sku_channel string, is_sellable boolean"
)
DIM_DATE_COLUMNS = (
    "date_key int, date date, year int, quarter string, month_num int, month_name string, "
    "week_num int, day_of_week string"
)
SURROGATE_KEY_COLUMNS = "entity string, card_code string, customer_key bigint, customer_key_31 bigint"


def actual_rate(entity_col: str = "entity", rates: dict = P.ACTUAL_RATES):
    """(currency, euro rate) columns for an entity from the actuals rate profile; unknown -> rate 1."""
    currency = lookup(entity_col, {k: v[0] for k, v in rates.items()})
    rate = lookup(entity_col, {k: v[1] for k, v in rates.items()}, default="1.00").cast("decimal(3,2)")
    return currency, rate


def date_key(c) -> F.Column:
    return F.date_format(c, "yyyyMMdd").cast("int")


def build_fact_sales(merged: DataFrame, customers: DataFrame, products: DataFrame,
                     salespeople: DataFrame, ic_pattern: str = "intercompany",
                     rates: dict = P.ACTUAL_RATES, spread: int = 1) -> DataFrame:
    """Current sales lines with normalised codes, euro revenue and dimension keys.

    Lines sold to accounts whose cleaned name contains `ic_pattern` are removed.
    Each dimension is joined once on its natural key (a left join, so unmatched lines
    stay with a null key); the customer join also carries the intercompany flag, so no
    separate anti join is needed. Catalyst broadcasts a dimension only when its
    statistics are below the broadcast threshold, otherwise it sort-merges. One distributor
    account or one item can hold a large share of the lines, so the lines of each code are
    dealt over `spread` parts, and customers and products are repeated for each part.
    """
    lines = merged.withColumns({
        "card_code": strip_ws("card_code"),
        "item_code": strip_dot_zero(strip_ws("item_code")),
        "slp_code": F.coalesce(F.col("slp_code"), F.lit(-1)),
        "quantity": F.coalesce(F.col("quantity"), F.lit(0).cast("decimal(19,6)")),
        "net_revenue": F.coalesce(F.col("net_revenue"), F.lit(0).cast("decimal(19,6)")),
    })
    cust = customers.select(
        "entity", "card_code",
        F.lower(F.col("card_name")).contains(ic_pattern.lower()).alias("_ic"),
        F.lit(True).alias("_cust"),
    )
    prod = products.select("entity", "item_code", F.lit(True).alias("_prod"))
    reps = salespeople.select("entity", "slp_code", F.lit(True).alias("_rep"))
    part = []
    if spread > 1:
        part, every = ["_part"], F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
        lines = lines.withColumn("_part", F.pmod(F.xxhash64("doc_entry", "line_num"), F.lit(spread)).cast("int"))
        cust, prod = cust.withColumn("_part", every), prod.withColumn("_part", every)
    df = (
        lines.join(cust, ["entity", "card_code", *part], "left")
        .filter(~F.coalesce(F.col("_ic"), F.lit(False)))
        .join(prod, ["entity", "item_code", *part], "left")
        .join(reps, ["entity", "slp_code"], "left")
    )
    currency, rate = actual_rate("entity", rates)
    df = df.withColumns({
        "date_key": date_key("doc_date"),
        "currency": currency,
        "revenue_eur": F.col("net_revenue") * rate,
        "customer_key": F.when(F.col("_cust"), surrogate_key("entity", "card_code")),
        "product_key": F.when(F.col("_prod"), surrogate_key("entity", "item_code")),
        "salesperson_key": F.when(F.col("_rep"), surrogate_key("entity", "slp_code")),
        "is_bonus_credit": F.coalesce(F.col("item_code").startswith(P.BONUS_CREDIT_PREFIX), F.lit(False)),
    })
    return conform(df, FACT_SALES_COLUMNS)


def intercompany_excluded(merged: DataFrame, customers: DataFrame, ic_pattern: str = "intercompany") -> DataFrame:
    """Lines that the sales fact drops because their account is intercompany (for the load report)."""
    ic = customers.filter(F.lower("card_name").contains(ic_pattern.lower())).select("entity", "card_code")
    return merged.withColumn("card_code", strip_ws("card_code")).join(ic, ["entity", "card_code"], "left_semi")


def build_dim_product(products: DataFrame) -> DataFrame:
    """One keyed, classified row per (entity, item code) of the clean product master."""
    df = classify_skus(classify_product_lines(products))
    df = df.withColumn("product_key", surrogate_key("entity", "item_code"))
    return conform(df, DIM_PRODUCT_COLUMNS)


def add_surrogate_keys(customers_raw: DataFrame) -> DataFrame:
    """Distinct (entity, trimmed code) pairs with their 60-bit and 31-bit MD5 keys."""
    df = (
        customers_raw.select("entity", strip_ws("card_code").alias("card_code"))
        .filter(F.col("card_code") != "")
        .distinct()
    )
    df = df.withColumns({
        "customer_key": surrogate_key("entity", "card_code"),
        "customer_key_31": surrogate_key("entity", "card_code", bits=31),
    })
    return conform(df, SURROGATE_KEY_COLUMNS)


def build_dim_date(dates: DataFrame, date_col: str = "d", default_range=("2024-01-01", "2028-12-31")) -> DataFrame:
    """Daily calendar from a year before the earliest date to a year after the latest.

    The bounds are one global aggregate; the calendar is generated from that single row
    with `sequence`, so its size depends on the date span, not on the fact size.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    bounds = bounds.select(
        F.coalesce(F.add_months("lo", -12), F.lit(default_range[0]).cast("date")).alias("lo"),
        F.coalesce(F.add_months("hi", 12), F.lit(default_range[1]).cast("date")).alias("hi"),
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    df = days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        F.month("date").alias("month_num"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").alias("week_num"),
        F.date_format("date", "EEEE").alias("day_of_week"),
    )
    return conform(df, DIM_DATE_COLUMNS)
