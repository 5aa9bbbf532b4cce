"""Promotion jobs: offer lines, usage summaries, window performance and basket uptake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import offers as O
from . import sqlparts as Q
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "flag_offer_lines",
    "offer_window_performance",
    "offer_usage_monthly",
    "offer_usage_by_code",
    "offer_usage_by_customer",
    "offer_basket_uptake",
)



def flag_offer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines that are promotional offers, with their month and order id."""
    lake = Lake(spark, data_dir)
    return O.flag_offer_lines(lake.fact_sales, lake.dim_product)


OFFER_LINES_CTE = f"""
offer_lines AS (
  SELECT f.entity, f.doc_type, f.doc_entry, f.line_num,
         f.entity || '-' || CAST(f.doc_entry AS VARCHAR) AS order_id,
         date_trunc('month', f.doc_date)::DATE AS month, f.doc_date, f.card_code, f.item_code,
         f.quantity, f.revenue_eur
  FROM fact_sales f LEFT JOIN dim_product d ON d.entity = f.entity AND d.item_code = f.item_code
  WHERE coalesce(regexp_full_match(upper({Q.strip('f.item_code')}), 'A[0-9]+'), false)
     OR coalesce(contains(lower(d.description), 'offer') OR contains(lower(d.description), 'promo')
                 OR contains(lower(d.description), 'bundle'), false)
     OR coalesce(d.sku_type = 'internal', false)
)"""

FLAG_OFFER_LINES_SQL = Q.with_star("," + OFFER_LINES_CTE + " SELECT * FROM offer_lines")


def offer_usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer lines, quantity, revenue and distinct offer codes per month and entity."""
    return O.offer_usage_monthly(flag_offer_lines(spark, data_dir))


OFFER_USAGE_MONTHLY_SQL = Q.with_star("," + OFFER_LINES_CTE + """
SELECT month, entity, count(*) AS lines, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity,
       CAST(sum(revenue_eur) AS DECIMAL(38,8)) AS revenue_eur, count(DISTINCT item_code) AS codes
FROM offer_lines GROUP BY month, entity""")


def offer_usage_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, quantity, revenue and first and last date per offer item."""
    return O.offer_usage_by_code(flag_offer_lines(spark, data_dir))


OFFER_USAGE_BY_CODE_SQL = Q.with_star("," + OFFER_LINES_CTE + """
SELECT item_code, count(*) AS lines, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity,
       CAST(sum(revenue_eur) AS DECIMAL(38,8)) AS revenue_eur, min(doc_date) AS first_date, max(doc_date) AS last_date
FROM offer_lines GROUP BY item_code""")


def offer_usage_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer usage per month, market group, region, channel and customer."""
    lake = Lake(spark, data_dir)
    return O.offer_usage_by_customer(O.flag_offer_lines(lake.fact_sales, lake.dim_product), lake.mapping)


OFFER_USAGE_BY_CUSTOMER_SQL = Q.with_star("," + OFFER_LINES_CTE + """
SELECT o.month, m.market_group, m.region, m.channel, o.card_code, count(*) AS lines,
       CAST(sum(o.quantity) AS DECIMAL(38,6)) AS quantity, CAST(sum(o.revenue_eur) AS DECIMAL(38,8)) AS revenue_eur,
       count(DISTINCT o.item_code) AS codes
FROM offer_lines o LEFT JOIN dedupe_customer_mapping m ON m.card_code = o.card_code
GROUP BY o.month, m.market_group, m.region, m.channel, o.card_code""")


def offer_window_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer calendar row: sales of the offer item inside its window against its targets."""
    lake = Lake(spark, data_dir)
    return O.offer_window_performance(lake.fact_sales, lake.table("offer_calendar"))


CALENDAR_CTE = f"""
cal AS (
  SELECT *, nullif({Q.strip('offer_code')}, '') AS oc, row_number() OVER () AS rid,
         list_filter(regexp_split_to_array(coalesce(qualifying_item_codes, ''), '[\\s;,]+'), lambda x: x <> '') AS codes
  FROM offer_calendar
  WHERE nullif({Q.strip('offer_code')}, '') IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL
)"""

OFFER_WINDOW_PERFORMANCE_SQL = Q.with_star("," + CALENDAR_CTE + """
, a AS (
  SELECT c.rid, c.oc, c.valid_from, c.valid_to, c.expected_orders AS eo, c.expected_customers AS ec,
         c.expected_revenue_eur AS er,
         count(DISTINCT f.entity || '-' || CAST(f.doc_entry AS VARCHAR)) AS orders,
         count(DISTINCT f.card_code) AS customers, count(f.doc_date) AS lines,
         coalesce(sum(f.quantity), 0) AS quantity, coalesce(sum(f.revenue_eur), 0) AS revenue_eur
  FROM cal c LEFT JOIN fact_sales f ON f.item_code = c.oc AND f.doc_date BETWEEN c.valid_from AND c.valid_to
  GROUP BY ALL
)
SELECT oc AS offer_code, valid_from, valid_to, CAST(datediff('day', valid_from, valid_to) + 1 AS INTEGER) AS window_days,
       orders, customers, lines, CAST(quantity AS DECIMAL(38,6)) AS quantity, CAST(revenue_eur AS DECIMAL(38,8)) AS revenue_eur,
       orders - eo AS delta_orders,
       CASE WHEN eo IS NOT NULL AND eo <> 0 THEN CAST(orders AS DOUBLE) / CAST(eo AS DOUBLE) * 100.0 END AS attainment_orders_pct,
       customers - ec AS delta_customers,
       CASE WHEN ec IS NOT NULL AND ec <> 0 THEN CAST(customers AS DOUBLE) / CAST(ec AS DOUBLE) * 100.0 END AS attainment_customers_pct,
       CAST(revenue_eur AS DOUBLE) - er AS delta_revenue,
       CASE WHEN er IS NOT NULL AND er <> 0 THEN CAST(revenue_eur AS DOUBLE) / er * 100.0 END AS attainment_revenue_pct
FROM a""")


def offer_basket_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer window, the share of qualifying orders that also contain the offer item."""
    lake = Lake(spark, data_dir)
    return O.offer_basket_uptake(lake.fact_sales, lake.table("offer_calendar"))


OFFER_BASKET_UPTAKE_SQL = Q.with_star("," + CALENDAR_CTE + """
, o AS (
  SELECT c.rid, f.entity, f.doc_entry,
         bool_or(len(c.codes) = 0 OR coalesce(list_contains(c.codes, f.item_code), false)) AS q,
         bool_or(coalesce(f.item_code = c.oc, false)) AS w
  FROM cal c JOIN fact_sales f ON f.doc_date BETWEEN c.valid_from AND c.valid_to
  GROUP BY ALL
)
, p AS (SELECT rid, count(*) FILTER (WHERE q) AS qo, count(*) FILTER (WHERE q AND w) AS wo FROM o GROUP BY rid)
SELECT c.oc AS offer_code, c.valid_from, c.valid_to, coalesce(p.qo, 0) AS qualifying_orders, coalesce(p.wo, 0) AS with_offer,
       CASE WHEN coalesce(p.qo, 0) > 0 THEN CAST(p.wo AS DOUBLE) / CAST(p.qo AS DOUBLE) ELSE 0.0 END AS uptake
FROM cal c LEFT JOIN p ON p.rid = c.rid""")
