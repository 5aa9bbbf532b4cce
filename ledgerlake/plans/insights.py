"""Analysis jobs: by salesperson, hierarchy, customers, ranked lists and control figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import profile as P
from ..operators import insights as I
from ..operators import star as G
from . import sqlparts as Q
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "budget_vs_actual_by_rep",
    "rep_month_matrix",
    "revenue_flow_edges",
    "hierarchy_totals",
    "new_customers",
    "customer_year_review",
    "customer_month_comparison",
    "product_mix",
    "top_items_per_group",
    "top_accounts",
    "top_unmapped_keys",
    "unbudgeted_revenue",
    "not_purchased",
    "key_overlap",
    "data_freshness",
    "control_totals",
)



def budget_vs_actual_by_rep(spark: SparkSession, data_dir: str, years=P.REPORT_YEARS) -> DataFrame:
    """Actual and budget per salesperson and month."""
    lake = Lake(spark, data_dir)
    return I.budget_vs_actual_by_rep(lake.fact_sales, lake.budget, lake.salespeople, years)


BY_REP_CTE = f"""
rep_a AS (
  SELECT coalesce({Q.strip('s.slp_name')}, 'Unassigned') AS sp, date_trunc('month', f.doc_date)::DATE AS month,
         sum(f.revenue_eur) AS actual
  FROM fact_sales f LEFT JOIN clean_salespeople s ON s.entity = f.entity AND s.slp_code = f.slp_code
  WHERE year(f.doc_date) IN (2025, 2026) GROUP BY ALL
), rep_b AS (
  SELECT CASE WHEN {Q.strip('sales_person')} IS NULL OR {Q.strip('sales_person')} = '' THEN 'Unassigned'
              ELSE {Q.strip('sales_person')} END AS sp,
         budget_month AS month, sum(coalesce(amount_eur, 0)) AS budget
  FROM budget WHERE year(budget_month) IN (2025, 2026) GROUP BY ALL
), by_rep AS (
  SELECT coalesce(a.sp, b.sp) AS salesperson, coalesce(a.month, b.month) AS month,
         CAST(coalesce(a.actual, 0) AS DECIMAL(38,8)) AS actual, CAST(coalesce(b.budget, 0) AS DECIMAL(38,6)) AS budget
  FROM rep_a a FULL OUTER JOIN rep_b b ON a.sp = b.sp AND a.month = b.month
)"""

BUDGET_VS_ACTUAL_BY_REP_SQL = Q.with_star("," + BY_REP_CTE + """
SELECT salesperson, month, actual, budget, CAST(actual - budget AS DECIMAL(38,8)) AS variance,
       CASE WHEN budget <> 0 THEN round_even(CAST(actual AS DOUBLE) / CAST(budget AS DOUBLE) * 100, 1) END AS attainment_pct
FROM by_rep""")


def rep_month_matrix(spark: SparkSession, data_dir: str, year: int = P.PLAN_YEAR) -> DataFrame:
    """One row per salesperson with yearly totals and an actual and budget column per month."""
    return I.rep_month_matrix(budget_vs_actual_by_rep(spark, data_dir), year)


_MONTH_COLS = ", ".join(
    f"CAST(coalesce(sum(CASE WHEN month(month) = {m} THEN actual END), 0) AS DECIMAL(38,8)) AS actual_{m:02d}, "
    f"CAST(coalesce(sum(CASE WHEN month(month) = {m} THEN budget END), 0) AS DECIMAL(38,6)) AS budget_{m:02d}"
    for m in range(1, 13))

REP_MONTH_MATRIX_SQL = Q.with_star("," + BY_REP_CTE + f"""
SELECT salesperson, CAST(sum(actual) AS DECIMAL(38,8)) AS actual_total, CAST(sum(budget) AS DECIMAL(38,6)) AS budget_total,
       {_MONTH_COLS}
FROM by_rep WHERE year(month) = 2026 GROUP BY salesperson""")


def revenue_flow_edges(spark: SparkSession, data_dir: str, year: int = P.BASIS_YEAR) -> DataFrame:
    """Weighted revenue edges between adjacent levels of the reporting hierarchy for a year."""
    lake = Lake(spark, data_dir)
    return I.revenue_flow_edges(lake.fact_sales, lake.mapping, year)


REVENUE_FLOW_EDGES_SQL = Q.with_star("""
, p AS (
  SELECT coalesce(m.company_group, 'Unknown') AS cg, coalesce(m.market_group, 'Unknown') AS mg,
         coalesce(m.region, 'Unknown') AS rg, coalesce(m.channel, 'Unknown') AS ch, sum(f.revenue_eur) AS v
  FROM fact_sales f LEFT JOIN dedupe_customer_mapping m ON m.card_code = f.card_code
  WHERE f.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL
), e AS (
  SELECT 'company_group:' || cg AS s, 'market_group:' || mg AS t, v FROM p
  UNION ALL SELECT 'market_group:' || mg, 'region:' || mg || '/' || rg, v FROM p
  UNION ALL SELECT 'region:' || mg || '/' || rg, 'channel:' || ch, v FROM p
)
SELECT s AS source, t AS target, CAST(sum(v) AS DECIMAL(38,8)) AS value FROM e GROUP BY s, t HAVING sum(v) > 0""")


def hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euro revenue by entity, year and month with subtotals and a grand total."""
    return I.hierarchy_totals(Lake(spark, data_dir).fact_sales)


HIERARCHY_TOTALS_SQL = Q.with_star("""
SELECT CASE grouping(entity, y, m) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'entity' ELSE 'total' END AS level,
       entity, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(sum(revenue_eur) AS DECIMAL(38,8)) AS revenue_eur,
       CAST(round(CAST(sum(revenue_eur) AS DOUBLE) / 1000.0, 0) AS DECIMAL(38,0)) AS revenue_k
FROM (SELECT entity, year(doc_date) AS y, month(doc_date) AS m, revenue_eur FROM fact_sales) t
GROUP BY ROLLUP (entity, y, m)""")


def new_customers(spark: SparkSession, data_dir: str, year: int = P.PLAN_YEAR) -> DataFrame:
    """Customers whose first document ever falls in `year`, and whether they have a budget."""
    lake = Lake(spark, data_dir)
    return I.new_customers(lake.fact_sales, lake.budget, year)


NEW_CUSTOMERS_SQL = Q.with_star("""
, fc AS (SELECT entity, card_code, min(doc_date) AS first_date,
                sum(CASE WHEN doc_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' THEN revenue_eur END) AS r
         FROM fact_sales WHERE card_code IS NOT NULL GROUP BY ALL)
, bc AS (SELECT DISTINCT code_norm FROM budget
         WHERE code_norm IS NOT NULL AND budget_month BETWEEN DATE '2026-01-01' AND DATE '2026-12-31')
SELECT entity, card_code, first_date, CAST(coalesce(r, 0) AS DECIMAL(38,8)) AS revenue_eur,
       bc.code_norm IS NOT NULL AS has_budget
FROM fc LEFT JOIN bc ON bc.code_norm = fc.card_code
WHERE first_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'""")


def customer_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, budget and their difference per customer code and year."""
    lake = Lake(spark, data_dir)
    return I.customer_year_review(lake.fact_sales, lake.budget)


CUSTOMER_YEAR_REVIEW_SQL = Q.with_star("""
, s AS (SELECT card_code AS c, year(doc_date) AS y, sum(revenue_eur) AS v FROM fact_sales WHERE card_code IS NOT NULL GROUP BY ALL)
, b AS (SELECT code_norm AS c, year(budget_month) AS y, sum(coalesce(amount_eur, 0)) AS v FROM budget
        WHERE code_norm IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.c, b.c) AS customer_code, CAST(coalesce(s.y, b.y) AS INTEGER) AS year,
       CAST(coalesce(s.v, 0) AS DECIMAL(38,8)) AS sales, CAST(coalesce(b.v, 0) AS DECIMAL(38,6)) AS budget,
       CAST(coalesce(s.v, 0) - coalesce(b.v, 0) AS DECIMAL(38,8)) AS difference
FROM s FULL OUTER JOIN b ON s.c = b.c AND s.y = b.y""")


def customer_month_comparison(spark: SparkSession, data_dir: str, prior_year: int = P.BASIS_YEAR,
                              year: int = P.PLAN_YEAR) -> DataFrame:
    """Per customer and month number: two years of sales side by side with the later year's budget."""
    lake = Lake(spark, data_dir)
    return I.customer_month_comparison(lake.fact_sales, lake.budget, prior_year, year)


CUSTOMER_MONTH_COMPARISON_SQL = Q.with_star("""
, s AS (SELECT card_code AS c, month(doc_date) AS m,
               coalesce(sum(CASE WHEN year(doc_date) = 2025 THEN revenue_eur END), 0) AS s25,
               coalesce(sum(CASE WHEN year(doc_date) = 2026 THEN revenue_eur END), 0) AS s26
        FROM fact_sales WHERE card_code IS NOT NULL AND year(doc_date) IN (2025, 2026) GROUP BY ALL)
, b AS (SELECT code_norm AS c, month(budget_month) AS m, sum(coalesce(amount_eur, 0)) AS b FROM budget
        WHERE code_norm IS NOT NULL AND year(budget_month) = 2026 GROUP BY ALL)
SELECT s.c AS customer_code, CAST(s.m AS INTEGER) AS month_num, CAST(s25 AS DECIMAL(38,8)) AS sales_2025,
       CAST(s26 AS DECIMAL(38,8)) AS sales_2026, CAST(coalesce(b.b, 0) AS DECIMAL(38,6)) AS budget_2026,
       CAST(s26 - coalesce(b.b, 0) AS DECIMAL(38,8)) AS gap
FROM s LEFT JOIN b ON b.c = s.c AND b.m = s.m""")


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU channel's share of a customer's yearly revenue."""
    lake = Lake(spark, data_dir)
    return I.product_mix(lake.fact_sales, lake.dim_product)


PRODUCT_MIX_SQL = Q.with_star("""
, a AS (SELECT f.card_code, year(f.doc_date) AS y, coalesce(d.sku_channel, 'Other') AS ch, sum(f.revenue_eur) AS r
        FROM fact_sales f LEFT JOIN dim_product d ON d.entity = f.entity AND d.item_code = f.item_code
        WHERE f.card_code IS NOT NULL GROUP BY ALL)
SELECT card_code, CAST(y AS INTEGER) AS year, ch AS sku_channel, CAST(r AS DECIMAL(38,8)) AS revenue_eur,
       CASE WHEN sum(r) OVER (PARTITION BY card_code, y) <> 0
            THEN CAST(r AS DOUBLE) / CAST(sum(r) OVER (PARTITION BY card_code, y) AS DOUBLE) END AS share
FROM a""")


def top_items_per_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top ten items per customer and year by revenue."""
    return I.top_items_per_group(Lake(spark, data_dir).fact_sales, k)


TOP_ITEMS_PER_GROUP_SQL = Q.with_star("""
, a AS (SELECT card_code, year(doc_date) AS y, item_code, sum(revenue_eur) AS r, sum(quantity) AS u
        FROM fact_sales WHERE card_code IS NOT NULL AND item_code IS NOT NULL GROUP BY ALL)
, r AS (SELECT *, row_number() OVER (PARTITION BY card_code, y ORDER BY r DESC, item_code ASC) AS rk FROM a)
SELECT card_code, CAST(y AS INTEGER) AS year, CAST(rk AS INTEGER) AS rank, item_code,
       CAST(r AS DECIMAL(38,8)) AS revenue_eur, CAST(u AS DECIMAL(38,6)) AS units
FROM r WHERE rk <= 10""")


def top_accounts(spark: SparkSession, data_dir: str, year: int = P.PLAN_YEAR, k: int = 20) -> DataFrame:
    """The largest budget accounts of the plan year."""
    return I.top_accounts(Lake(spark, data_dir).budget, year, k)


TOP_ACCOUNTS_SQL = Q.with_star("""
, a AS (SELECT code_norm AS c, sum(coalesce(amount_eur, 0)) AS b, min(customer_name) AS n FROM budget
        WHERE code_norm IS NOT NULL AND year(budget_month) = 2026 GROUP BY code_norm)
, r AS (SELECT *, row_number() OVER (ORDER BY b DESC, c ASC) AS rk FROM a)
SELECT CAST(rk AS INTEGER) AS rank, c AS customer_code, n AS customer_name, CAST(b AS DECIMAL(38,6)) AS budget_eur
FROM r WHERE rk <= 20""")


def top_unmapped_keys(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Customer codes of the sales fact without a customer dimension row, ranked by revenue."""
    return I.top_unmapped_keys(Lake(spark, data_dir).fact_sales, k)


TOP_UNMAPPED_KEYS_SQL = Q.with_star("""
, a AS (SELECT entity, card_code, count(*) AS lines, sum(revenue_eur) AS r FROM fact_sales
        WHERE customer_key IS NULL GROUP BY entity, card_code)
, r AS (SELECT *, row_number() OVER (ORDER BY r DESC, entity ASC, card_code ASC NULLS FIRST) AS rk FROM a)
SELECT CAST(rk AS INTEGER) AS rank, entity, card_code, lines, CAST(r AS DECIMAL(38,8)) AS revenue_eur
FROM r WHERE rk <= 20""")


def unbudgeted_revenue(spark: SparkSession, data_dir: str, since: str = "2025-01-01", plan_year: int = P.PLAN_YEAR,
                       threshold: float = 10000.0) -> DataFrame:
    """Customers with recent revenue but no budget row from the plan year on, with a review flag."""
    lake = Lake(spark, data_dir)
    return I.unbudgeted_revenue(lake.fact_sales, lake.budget, lake.table("customer_mapping"), since, plan_year, threshold)


UNBUDGETED_REVENUE_SQL = Q.with_star(f"""
, bc AS (SELECT DISTINCT code_norm FROM budget WHERE code_norm IS NOT NULL AND budget_month >= DATE '2026-01-01')
, c AS (SELECT card_code,
               coalesce(sum(CASE WHEN year(doc_date) = 2025 THEN revenue_eur END), 0) AS r25,
               coalesce(sum(CASE WHEN year(doc_date) = 2026 THEN revenue_eur END), 0) AS r26,
               sum(revenue_eur) AS t
        FROM fact_sales WHERE doc_date >= DATE '2025-01-01' AND card_code IS NOT NULL
          AND card_code NOT IN (SELECT code_norm FROM bc) GROUP BY card_code)
, ic AS (SELECT {Q.strip('card_code')} AS card_code,
                bool_or(coalesce(upper({Q.strip('is_intercompany')}) = 'Y', false)) AS ic
         FROM customer_mapping GROUP BY 1)
SELECT c.card_code, CAST(r25 AS DECIMAL(38,8)) AS revenue_2025, CAST(r26 AS DECIMAL(38,8)) AS revenue_2026,
       CAST(t AS DECIMAL(38,8)) AS total, coalesce(ic.ic, false) AS is_intercompany,
       NOT coalesce(ic.ic, false) AND t > 10000 AS needs_review
FROM c LEFT JOIN ic ON ic.card_code = c.card_code""")


def not_purchased(spark: SparkSession, data_dir: str, year: int = P.BASIS_YEAR) -> DataFrame:
    """For every active customer, the sellable products of its entity it did not buy in a year."""
    lake = Lake(spark, data_dir)
    return I.not_purchased(lake.fact_sales, lake.customers, lake.dim_product, year)


NOT_PURCHASED_SQL = Q.with_star("""
SELECT c.entity, c.card_code, p.item_code
FROM clean_customer_master c JOIN dim_product p ON p.entity = c.entity
WHERE c.is_active = 'Y' AND p.is_sellable
  AND NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.entity = c.entity AND f.card_code = c.card_code
                  AND f.item_code = p.item_code AND f.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')""")


def key_overlap(spark: SparkSession, data_dir: str, year: int = P.PLAN_YEAR) -> DataFrame:
    """Customer-month keys found only in sales or only in the budget."""
    lake = Lake(spark, data_dir)
    return I.key_overlap(lake.fact_sales, lake.budget, year)


KEY_OVERLAP_SQL = Q.with_star("""
, s AS (SELECT DISTINCT card_code AS c, date_trunc('month', doc_date)::DATE AS m FROM fact_sales
        WHERE card_code IS NOT NULL AND year(doc_date) = 2026)
, b AS (SELECT DISTINCT code_norm AS c, budget_month AS m FROM budget WHERE code_norm IS NOT NULL AND year(budget_month) = 2026)
SELECT c AS customer_code, m AS month, 'sales_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM b) x
UNION ALL
SELECT c, m, 'budget_only' FROM (SELECT * FROM b EXCEPT SELECT * FROM s) y""")


def data_freshness(spark: SparkSession, data_dir: str, as_of: str = P.AS_OF) -> DataFrame:
    """Latest document date per entity, and rows and revenue on a given day."""
    return I.data_freshness(Lake(spark, data_dir).merged_sales, as_of)


DATA_FRESHNESS_SQL = Q.with_ctes([Q.MERGE_SALES_HISTORY_CTE], """
SELECT entity, max(doc_date) AS latest_doc_date, count(*) FILTER (WHERE doc_date = DATE '2026-03-20') AS rows_on_day,
       CAST(coalesce(sum(CASE WHEN doc_date = DATE '2026-03-20' THEN net_revenue END), 0) AS DECIMAL(38,6)) AS revenue_on_day,
       CAST(datediff('day', max(doc_date), DATE '2026-03-20') AS INTEGER) AS days_behind
FROM merge_sales_history GROUP BY entity""")


def control_totals(spark: SparkSession, data_dir: str, expected: DataFrame | None = None) -> DataFrame:
    """Euro revenue per entity and year, with and without intercompany accounts."""
    lake = Lake(spark, data_dir)
    return I.control_totals(lake.merged_sales, lake.fact_sales, G.actual_rate, expected)


_RATE_M = Q.case_map("entity", {"NORDA": "1.00", "HELVA": "1.08", "BRITA": "1.20", "AMERA": "0.96"},
                     default="1.00", quote_values=False)

CONTROL_TOTALS_SQL = Q.with_star(f"""
, a AS (SELECT entity, year(doc_date) AS y, sum(coalesce(net_revenue, 0) * {_RATE_M}) AS a FROM merge_sales_history GROUP BY ALL)
, e AS (SELECT entity, year(doc_date) AS y, sum(revenue_eur) AS e FROM fact_sales GROUP BY ALL)
SELECT a.entity, CAST(a.y AS INTEGER) AS year, CAST(a.a AS DECIMAL(38,8)) AS all_eur,
       CAST(coalesce(e.e, 0) AS DECIMAL(38,8)) AS external_eur,
       CAST(a.a - coalesce(e.e, 0) AS DECIMAL(38,8)) AS intercompany_eur,
       CAST(NULL AS DECIMAL(38,8)) AS expected, CAST(NULL AS DECIMAL(38,8)) AS delta
FROM a LEFT JOIN e ON e.entity = a.entity AND e.y = a.y""")
