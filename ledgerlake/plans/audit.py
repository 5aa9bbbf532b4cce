"""Audit jobs over the budget detail and the customer mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.columns import blank_to_null
from ..operators import audit as A
from . import sqlparts as Q
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "budget_validation_summary",
    "budget_market_month_qa",
    "customer_crosswalk",
    "fill_mapping_gaps",
    "suggest_name_aliases",
)

_DETAIL_COLUMNS = ["workbook_name", "workbook_type", "sheet_name", "row_idx", "customer_code", "customer_name",
                   "budget_month", "budget_amount", "currency_code", "market_group", "region", "sub_region", "channel",
                   "company_group", "sales_person", "budget_version"]


def budget_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook family: row counts, missing key fields, duplicates and month coverage."""
    lake = Lake(spark, data_dir)
    cols = lake.table("budget_detail").columns
    return A.budget_validation_summary(lake.budget, cols)


BUDGET_VALIDATION_SUMMARY_SQL = Q.with_star(f"""
SELECT workbook_type, count(*) AS rows, count(*) FILTER (WHERE code_norm IS NULL) AS null_code,
       count(*) FILTER (WHERE budget_amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE coalesce({Q.strip('region')}, '') = '') AS blank_region,
       count(*) - count(DISTINCT ({", ".join(_DETAIL_COLUMNS)})) AS duplicate_rows,
       count(*) FILTER (WHERE code_norm IS NOT NULL)
         - count(DISTINCT CASE WHEN code_norm IS NOT NULL THEN (code_norm, budget_month) END) AS duplicate_keys,
       min(budget_month) AS first_month, max(budget_month) AS last_month, count(DISTINCT budget_month) AS months
FROM budget GROUP BY workbook_type""")


def budget_market_month_qa(spark: SparkSession, data_dir: str, year: int = P.PLAN_YEAR) -> DataFrame:
    """Per market and month of the plan year: rows, customers, zero rows and native total."""
    return A.budget_market_month_qa(Lake(spark, data_dir).budget, year)


BUDGET_MARKET_MONTH_QA_SQL = Q.with_star("""
SELECT market_group, budget_month, count(*) AS rows, count(DISTINCT code_norm) AS customers,
       count(*) FILTER (WHERE coalesce(budget_amount = 0, true)) AS zero_or_null,
       CAST(coalesce(sum(budget_amount), 0) AS DECIMAL(38,6)) AS native_total
FROM budget WHERE year(budget_month) = 2026 GROUP BY market_group, budget_month""")


def customer_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of each customer key in sales, the customer master and the budget."""
    lake = Lake(spark, data_dir)
    return A.customer_crosswalk(lake.fact_sales, lake.customers, lake.budget)


CUSTOMER_CROSSWALK_SQL = Q.with_star("""
, u AS (SELECT entity, card_code AS code, 1 AS src FROM fact_sales WHERE card_code IS NOT NULL
        UNION ALL SELECT entity, card_code, 2 FROM clean_customer_master
        UNION ALL SELECT entity, code_norm, 4 FROM budget WHERE code_norm IS NOT NULL)
, g AS (SELECT entity, code, bool_or(src = 1) AS s, bool_or(src = 2) AS m, bool_or(src = 4) AS b FROM u GROUP BY ALL)
SELECT entity, code, s AS in_sales, m AS in_master, b AS in_budget,
       concat_ws('+', CASE WHEN s THEN 'sales' END, CASE WHEN m THEN 'master' END, CASE WHEN b THEN 'budget' END) AS status
FROM g""")


def fill_mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping rows without a code filled by a unique exact customer name, with method and status."""
    lake = Lake(spark, data_dir)
    return A.fill_mapping_gaps(lake.table("customer_mapping"), lake.customers)


FILL_MAPPING_GAPS_SQL = Q.with_star(f"""
, n AS (SELECT {Q.strip('card_name')} AS nm, min(card_code) AS code FROM clean_customer_master
        GROUP BY 1 HAVING count(DISTINCT card_code) = 1)
SELECT file_row, customer_name, n.code AS filled_code, CASE WHEN n.code IS NOT NULL THEN 'unique_name' END AS method,
       CASE WHEN n.code IS NOT NULL THEN 'filled' ELSE 'unresolved' END AS status
FROM customer_mapping m LEFT JOIN n ON n.nm = {Q.strip('m.customer_name')}
WHERE {Q.blank_null('m.card_code')} IS NULL""")


def suggest_name_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest salesperson of the same entity for each budget owner name, with a score and status."""
    lake = Lake(spark, data_dir)
    names = (lake.budget.select("entity", blank_to_null("sales_person").alias("name"))
             .filter(F.col("name").isNotNull()).distinct())
    return A.suggest_name_aliases(names, lake.salespeople)


SUGGEST_NAME_ALIASES_SQL = Q.with_star(f"""
, nm AS (SELECT DISTINCT entity, {Q.strip('sales_person')} AS name FROM budget WHERE coalesce({Q.strip('sales_person')}, '') <> '')
, j AS (SELECT nm.entity, nm.name, s.slp_code, s.slp_name AS cand, levenshtein(lower(nm.name), lower(s.slp_name)) AS d
        FROM nm LEFT JOIN clean_salespeople s ON s.entity = nm.entity)
, sc AS (SELECT *, 1 - d / greatest(length(lower(name)), length(lower(cand))) AS score,
                row_number() OVER (PARTITION BY entity, name ORDER BY d ASC NULLS LAST, slp_code ASC NULLS LAST) AS rn
         FROM j)
SELECT entity, name, CASE WHEN d IS NOT NULL AND score >= 0.6 THEN slp_code END AS slp_code,
       CASE WHEN d IS NOT NULL AND score >= 0.6 THEN cand END AS candidate, score,
       CASE WHEN d = 0 THEN 'exact_match' WHEN score >= 0.6 THEN 'needs_review' ELSE 'no_candidate' END AS status
FROM sc WHERE rn = 1""")
