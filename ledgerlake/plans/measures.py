"""Measure jobs: base measures, budget and prior-year comparisons, shares and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import profile as P
from ..operators import measures as M
from . import sqlparts as Q
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "base_measures",
    "versus_budget",
    "versus_prior_year",
    "share_of_total",
    "year_to_date",
    "cumulative_budget",
    "prorated_budget_ytd",
    "latest_month_performance",
)



def base_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, native revenue, units and budget at entity-month grain."""
    lake = Lake(spark, data_dir)
    return M.base_measures(lake.fact_sales, lake.budget)


BASE_MEASURES_CTE = """
sales_em AS (
  SELECT entity, date_trunc('month', doc_date)::DATE AS month, sum(revenue_eur) AS r, sum(net_revenue) AS n, sum(quantity) AS u
  FROM fact_sales GROUP BY ALL
), budget_em AS (
  SELECT entity, budget_month AS month, sum(amount_eur) AS b FROM budget GROUP BY ALL
), base_measures AS (
  SELECT coalesce(s.entity, b.entity) AS entity, coalesce(s.month, b.month) AS month,
         CAST(s.r AS DECIMAL(38,8)) AS revenue_eur, CAST(s.n AS DECIMAL(38,6)) AS net_revenue_native,
         CAST(s.u AS DECIMAL(38,6)) AS units, CAST(b.b AS DECIMAL(38,6)) AS budget_eur
  FROM sales_em s FULL OUTER JOIN budget_em b
    ON s.entity IS NOT DISTINCT FROM b.entity AND s.month IS NOT DISTINCT FROM b.month
)"""

BASE_MEASURES_SQL = Q.with_star("," + BASE_MEASURES_CTE + " SELECT * FROM base_measures")


def versus_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue minus budget, the relative gap and the year-to-date gap per entity and month."""
    return M.versus_budget(base_measures(spark, data_dir))


VERSUS_BUDGET_SQL = Q.with_star("," + BASE_MEASURES_CTE + """
, vb AS (SELECT entity, month, coalesce(revenue_eur, 0) AS r, coalesce(budget_eur, 0) AS b FROM base_measures)
SELECT entity, month, CAST(r AS DECIMAL(38,8)) AS revenue_eur, CAST(b AS DECIMAL(38,6)) AS budget_eur,
       CAST(r - b AS DECIMAL(38,8)) AS diff,
       CASE WHEN b <> 0 THEN CAST(r - b AS DOUBLE) / CAST(b AS DOUBLE) END AS diff_ratio,
       CAST(sum(r - b) OVER (PARTITION BY entity, year(month) ORDER BY month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,8)) AS ytd_gap
FROM vb""")


def versus_prior_year(spark: SparkSession, data_dir: str, start: str = "2025-01-01", end: str = "2026-12-31") -> DataFrame:
    """Revenue against the same month a year earlier, per entity."""
    return M.versus_prior_year(Lake(spark, data_dir).fact_sales, start, end)


VERSUS_PRIOR_YEAR_SQL = Q.with_star("""
, m AS (SELECT entity, date_trunc('month', doc_date)::DATE AS month, sum(revenue_eur) AS r FROM fact_sales GROUP BY ALL)
SELECT c.entity, c.month, CAST(c.r AS DECIMAL(38,8)) AS revenue_eur,
       CAST(coalesce(p.r, 0) AS DECIMAL(38,8)) AS prior_eur,
       CAST(c.r - coalesce(p.r, 0) AS DECIMAL(38,8)) AS diff,
       CASE WHEN coalesce(p.r, 0) <> 0 THEN CAST(c.r - p.r AS DOUBLE) / CAST(p.r AS DOUBLE) END AS ratio
FROM m c LEFT JOIN m p ON p.entity = c.entity AND p.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
WHERE c.month BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'""")


def share_of_total(spark: SparkSession, data_dir: str, channel: str = "Retail") -> DataFrame:
    """Revenue of one SKU channel divided by revenue of all products, per entity and year."""
    lake = Lake(spark, data_dir)
    return M.share_of_total(lake.fact_sales, lake.dim_product, channel)


SHARE_OF_TOTAL_SQL = Q.with_star("""
, j AS (SELECT f.entity, year(f.doc_date) AS y, f.revenue_eur, coalesce(d.sku_channel, 'Other') AS ch
        FROM fact_sales f LEFT JOIN dim_product d ON d.entity = f.entity AND d.item_code = f.item_code)
SELECT entity, CAST(y AS INTEGER) AS year,
       CAST(sum(CASE WHEN ch = 'Retail' THEN revenue_eur END) AS DECIMAL(38,8)) AS revenue_eur,
       CAST(sum(revenue_eur) AS DECIMAL(38,8)) AS all_products_eur,
       CASE WHEN sum(revenue_eur) <> 0 THEN CAST(sum(CASE WHEN ch = 'Retail' THEN revenue_eur END) AS DOUBLE)
                                             / CAST(sum(revenue_eur) AS DOUBLE) END AS share
FROM j GROUP BY entity, y HAVING count(CASE WHEN ch = 'Retail' THEN 1 END) > 0""")


def year_to_date(spark: SparkSession, data_dir: str, start: str = "2025-01-01", end: str = "2026-12-31") -> DataFrame:
    """Running revenue per entity restarting each calendar year, on a complete month calendar."""
    return M.year_to_date(Lake(spark, data_dir).fact_sales, start, end)


YEAR_TO_DATE_SQL = Q.with_star("""
, ents AS (SELECT DISTINCT entity FROM fact_sales)
, months AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
, m AS (SELECT entity, date_trunc('month', doc_date)::DATE AS month, sum(revenue_eur) AS r FROM fact_sales GROUP BY ALL)
, sp AS (SELECT e.entity, mo.month, coalesce(m.r, 0) AS r FROM ents e CROSS JOIN months mo
         LEFT JOIN m ON m.entity = e.entity AND m.month = mo.month)
SELECT entity, month, CAST(r AS DECIMAL(38,8)) AS revenue_eur,
       CAST(sum(r) OVER (PARTITION BY entity, year(month) ORDER BY month) AS DECIMAL(38,8)) AS ytd_eur
FROM sp""")


def cumulative_budget(spark: SparkSession, data_dir: str, start: str = "2025-07-01", end: str = "2026-06-30") -> DataFrame:
    """Running budget per entity across a date range with no yearly restart."""
    return M.cumulative_budget(Lake(spark, data_dir).budget, start, end)


CUMULATIVE_BUDGET_SQL = Q.with_star("""
, ents AS (SELECT DISTINCT entity FROM budget)
, months AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month)
, m AS (SELECT entity, budget_month AS month, sum(coalesce(amount_eur, 0)) AS b FROM budget GROUP BY ALL)
, sp AS (SELECT e.entity, mo.month, coalesce(m.b, 0) AS b FROM ents e CROSS JOIN months mo
         LEFT JOIN m ON m.entity = e.entity AND m.month = mo.month)
SELECT entity, month, CAST(b AS DECIMAL(38,6)) AS budget_eur,
       CAST(sum(b) OVER (PARTITION BY entity ORDER BY month) AS DECIMAL(38,6)) AS cumulative_eur
FROM sp""")


def prorated_budget_ytd(spark: SparkSession, data_dir: str, as_of: str = P.AS_OF) -> DataFrame:
    """Year-to-date budget prorated by day within the current month, and actual against it."""
    lake = Lake(spark, data_dir)
    return M.prorated_budget_ytd(lake.fact_sales, lake.budget, as_of)


PRORATED_BUDGET_YTD_SQL = Q.with_star("""
, b AS (SELECT entity,
               coalesce(CAST(sum(CASE WHEN budget_month < DATE '2026-03-01' THEN amount_eur END) AS DOUBLE), 0.0)
               + coalesce(CAST(sum(CASE WHEN budget_month = DATE '2026-03-01' THEN amount_eur END) AS DOUBLE), 0.0) * 20.0 / 31.0 AS p
        FROM budget WHERE budget_month BETWEEN DATE '2026-01-01' AND DATE '2026-03-01' GROUP BY entity)
, a AS (SELECT entity, sum(revenue_eur) AS a FROM fact_sales
        WHERE doc_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-20' GROUP BY entity)
SELECT coalesce(b.entity, a.entity) AS entity, coalesce(b.p, 0.0) AS prorated_budget,
       CAST(coalesce(a.a, 0) AS DECIMAL(38,8)) AS actual_ytd,
       CASE WHEN coalesce(b.p, 0.0) <> 0 THEN (CAST(coalesce(a.a, 0) AS DOUBLE) - b.p) / b.p END AS gap_ratio
FROM b FULL OUTER JOIN a ON a.entity = b.entity""")


def latest_month_performance(spark: SparkSession, data_dir: str, year: int = P.PLAN_YEAR) -> DataFrame:
    """The latest date with revenue per entity, then that whole month's actual, budget and variance ratio."""
    lake = Lake(spark, data_dir)
    return M.latest_month_performance(lake.fact_sales, lake.budget, year)


LATEST_MONTH_PERFORMANCE_SQL = Q.with_star("""
, l AS (SELECT entity, max(doc_date) AS latest_date FROM fact_sales
        WHERE doc_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' AND revenue_eur <> 0 GROUP BY entity)
, ma AS (SELECT entity, date_trunc('month', doc_date)::DATE AS month, sum(revenue_eur) AS a FROM fact_sales GROUP BY ALL)
, mb AS (SELECT entity, budget_month AS month, sum(coalesce(amount_eur, 0)) AS b FROM budget GROUP BY ALL)
SELECT l.entity, l.latest_date, date_trunc('month', l.latest_date)::DATE AS month,
       CAST(coalesce(ma.a, 0) AS DECIMAL(38,8)) AS actual_eur, CAST(coalesce(mb.b, 0) AS DECIMAL(38,6)) AS budget_eur,
       CASE WHEN coalesce(mb.b, 0) <> 0 THEN CAST(coalesce(ma.a, 0) - mb.b AS DOUBLE) / CAST(mb.b AS DOUBLE) END AS variance_ratio
FROM l LEFT JOIN ma ON ma.entity = l.entity AND ma.month = date_trunc('month', l.latest_date)::DATE
       LEFT JOIN mb ON mb.entity = l.entity AND mb.month = date_trunc('month', l.latest_date)::DATE""")
