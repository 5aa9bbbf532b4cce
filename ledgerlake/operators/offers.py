"""Promotion analyses: offer lines, usage summaries, window performance and basket uptake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.columns import blank_to_null, conform, contains_any, month_start, strip_ws

OFFER_LINE_COLUMNS = (
    "entity string, doc_type string, doc_entry bigint, line_num int, order_id string, month date, doc_date date, "
    "card_code string, item_code string, quantity decimal(19,6), revenue_eur decimal(38,8)"
)
USAGE_MONTHLY_COLUMNS = "month date, entity string, lines bigint, quantity decimal(38,6), revenue_eur decimal(38,8), codes bigint"
USAGE_BY_CODE_COLUMNS = (
    "item_code string, lines bigint, quantity decimal(38,6), revenue_eur decimal(38,8), first_date date, last_date date"
)
USAGE_BY_CUSTOMER_COLUMNS = (
    "month date, market_group string, region string, channel string, card_code string, lines bigint, "
    "quantity decimal(38,6), revenue_eur decimal(38,8), codes bigint"
)
WINDOW_PERFORMANCE_COLUMNS = (
    "offer_code string, valid_from date, valid_to date, window_days int, orders bigint, customers bigint, "
    "lines bigint, quantity decimal(38,6), revenue_eur decimal(38,8), delta_orders bigint, "
    "attainment_orders_pct double, delta_customers bigint, attainment_customers_pct double, "
    "delta_revenue double, attainment_revenue_pct double"
)
UPTAKE_COLUMNS = "offer_code string, valid_from date, valid_to date, qualifying_orders bigint, with_offer bigint, uptake double"


def flag_offer_lines(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact lines that are offers: an 'A' + digits code, an offer word in the product text, or an internal SKU."""
    prod = dim_product.select("entity", "item_code", F.col("description").alias("_desc"), F.col("sku_type").alias("_sku"))
    df = fact.join(prod, ["entity", "item_code"], "left")
    is_offer = (
        F.coalesce(F.upper(strip_ws("item_code")).rlike("^A[0-9]+$"), F.lit(False))
        | F.coalesce(contains_any(F.lower("_desc"), P.OFFER_WORDS), F.lit(False))
        | F.coalesce(F.col("_sku") == "internal", F.lit(False))
    )
    df = df.filter(is_offer).withColumns({
        "order_id": F.concat_ws("-", "entity", F.col("doc_entry").cast("string")),
        "month": month_start("doc_date"),
    })
    return conform(df, OFFER_LINE_COLUMNS)


def _usage(df: DataFrame, by: list) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue_eur").alias("revenue_eur"),
        F.count_distinct("item_code").alias("codes"),
    )


def offer_usage_monthly(lines: DataFrame) -> DataFrame:
    return conform(_usage(lines, ["month", "entity"]), USAGE_MONTHLY_COLUMNS)


def offer_usage_by_code(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue_eur").alias("revenue_eur"),
        F.min("doc_date").alias("first_date"),
        F.max("doc_date").alias("last_date"),
    )
    return conform(agg, USAGE_BY_CODE_COLUMNS)


def offer_usage_by_customer(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    m = mapping.select("card_code", "market_group", "region", "channel")
    df = lines.join(m, ["card_code"], "left")
    return conform(_usage(df, ["month", "market_group", "region", "channel", "card_code"]), USAGE_BY_CUSTOMER_COLUMNS)


def valid_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar rows with a code and both dates, the code trimmed, each row given an id."""
    cal = calendar.withColumn("offer_code", blank_to_null("offer_code")).filter(
        F.col("offer_code").isNotNull() & F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull()
    )
    return cal.withColumn("_offer_id", F.monotonically_increasing_id())


def _pct(actual, expected):
    return F.when(expected.isNotNull() & (expected != 0), actual.cast("double") / expected.cast("double") * 100.0)


def offer_window_performance(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales of each offer item inside its validity window against the calendar targets.

    The join has an equality key (item code = offer code) plus the window as a range
    condition, so Spark plans an equi-join and filters within matching keys.
    """
    cal = valid_calendar(calendar)
    lines = fact.select("entity", "doc_entry", "card_code", "item_code", "doc_date", "quantity", "revenue_eur")
    cond = (
        (lines["item_code"] == cal["offer_code"])
        & lines["doc_date"].between(cal["valid_from"], cal["valid_to"])
    )
    j = cal.join(lines, cond, "left")
    agg = j.groupBy("_offer_id", "offer_code", "valid_from", "valid_to", "expected_orders", "expected_customers",
                    "expected_revenue_eur").agg(
        F.count_distinct(F.col("entity"), F.col("doc_entry")).alias("orders"),
        F.count_distinct("card_code").alias("customers"),
        F.count(F.col("doc_date")).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast("decimal(38,6)")).alias("quantity"),
        F.coalesce(F.sum("revenue_eur"), F.lit(0).cast("decimal(38,8)")).alias("revenue_eur"),
    )
    agg = agg.withColumns({
        "window_days": F.datediff("valid_to", "valid_from") + 1,
        "delta_orders": F.col("orders") - F.col("expected_orders"),
        "attainment_orders_pct": _pct(F.col("orders"), F.col("expected_orders")),
        "delta_customers": F.col("customers") - F.col("expected_customers"),
        "attainment_customers_pct": _pct(F.col("customers"), F.col("expected_customers")),
        "delta_revenue": F.col("revenue_eur").cast("double") - F.col("expected_revenue_eur"),
        "attainment_revenue_pct": _pct(F.col("revenue_eur"), F.col("expected_revenue_eur")),
    })
    return conform(agg, WINDOW_PERFORMANCE_COLUMNS)


def qualifying_codes(c) -> F.Column:
    """Split a free-form code list on white space, ';' and ','; empty tokens dropped; null -> []."""
    parts = F.split(F.coalesce(c, F.lit("")), r"[\s;,]+")
    return F.filter(parts, lambda x: x != "")


def offer_basket_uptake(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of qualifying orders in each offer window that also hold the offer item.

    Windows have no equality key with the lines, so each window is expanded to the
    months it touches and lines are equi-joined on their month, then range-filtered:
    the work grows with lines x overlapping windows, never with lines x all windows.
    Each (window, order) is reduced to two flags before counting.
    """
    cal = valid_calendar(calendar).withColumn("_codes", qualifying_codes(F.col("qualifying_item_codes")))
    cal_months = cal.select(
        "_offer_id", "offer_code", "valid_from", "valid_to", "_codes",
        F.explode(F.sequence(month_start("valid_from"), month_start("valid_to"), F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    )
    lines = fact.select("entity", "doc_entry", "item_code", "doc_date", month_start("doc_date").alias("_month"))
    j = cal_months.join(lines, ["_month"]).filter(F.col("doc_date").between(F.col("valid_from"), F.col("valid_to")))
    orders = j.groupBy("_offer_id", "entity", "doc_entry").agg(
        F.bool_or((F.size("_codes") == 0) | F.coalesce(F.array_contains("_codes", F.col("item_code")), F.lit(False))).alias("_qual"),
        F.bool_or(F.coalesce(F.col("item_code") == F.col("offer_code"), F.lit(False))).alias("_offer"),
    )
    per_offer = orders.groupBy("_offer_id").agg(
        F.count_if("_qual").alias("qualifying_orders"),
        F.count_if(F.col("_qual") & F.col("_offer")).alias("with_offer"),
    )
    df = cal.join(per_offer, ["_offer_id"], "left").withColumns({
        "qualifying_orders": F.coalesce("qualifying_orders", F.lit(0)),
        "with_offer": F.coalesce("with_offer", F.lit(0)),
    })
    df = df.withColumn("uptake", F.when(F.col("qualifying_orders") > 0,
                                        F.col("with_offer") / F.col("qualifying_orders")).otherwise(F.lit(0.0)))
    return conform(df, UPTAKE_COLUMNS)
