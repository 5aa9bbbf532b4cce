"""Budget planning jobs: report roll-up, phasing, allocation, customer resolution and stubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.columns import strip_ws
from ..operators import budget as B
from . import sqlparts as Q
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "budget_report_rollup",
    "phase_annual_budget",
    "allocate_by_history",
    "resolve_customer",
    "map_unambiguous_names",
    "link_salesperson_by_name",
    "insert_missing_stubs",
)


def budget_report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget detail at report grain in thousands, new business split from existing, with sources."""
    return B.budget_report_rollup(Lake(spark, data_dir).table("budget_detail"))


ROLLUP_CTE = f"""
rollup AS (
  SELECT workbook_type, budget_month, market_group, region, currency_code, company_group,
         CAST(sum(budget_amount) AS DECIMAL(38,6)) AS budget_amount_raw,
         CAST(floor(sum(budget_amount) * 0.001 + 0.5) AS DECIMAL(38,0)) AS report_k,
         CAST(floor(coalesce(sum(CASE WHEN NOT is_new THEN budget_amount END), 0) * 0.001 + 0.5) AS DECIMAL(38,0)) AS existing_k,
         CAST(floor(coalesce(sum(CASE WHEN is_new THEN budget_amount END), 0) * 0.001 + 0.5) AS DECIMAL(38,0)) AS new_k,
         array_to_string(list_sort(list_distinct(list(workbook_name))), '; ') AS sources
  FROM (SELECT *, coalesce(starts_with({Q.strip('customer_code')}, 'NKD26'), false) AS is_new FROM budget_detail
        WHERE budget_amount IS NOT NULL AND {Q.strip('region')} <> '') t
  GROUP BY workbook_type, budget_month, market_group, region, currency_code, company_group
)"""

BUDGET_REPORT_ROLLUP_SQL = Q.with_ctes([ROLLUP_CTE], "SELECT * FROM rollup")


def phase_annual_budget(spark: SparkSession, data_dir: str, year: int = P.PLAN_YEAR) -> DataFrame:
    """Phase each account's annual budget of the plan year into months with fixed ratios.

    The annual figure per account is the sum of its plan-year budget detail rows; it
    stands in for the annual column of account sheets.
    """
    b = Lake(spark, data_dir).budget
    annual = (b.filter(F.col("code_norm").isNotNull() & (F.year("budget_month") == year))
              .groupBy(F.col("code_norm").alias("customer_code")).agg(F.sum("budget_amount").alias("annual")))
    return B.phase_annual_budget(annual, year)


_RATIOS = ", ".join(f"({m}, {'NULL' if r is None else r})" for m, r in enumerate(P.PHASING_RATIOS, start=1))

PHASE_ANNUAL_BUDGET_SQL = Q.with_star(f"""
, a AS (SELECT code_norm AS c, sum(budget_amount) AS annual FROM budget
        WHERE code_norm IS NOT NULL AND year(budget_month) = 2026 GROUP BY 1)
, r AS (SELECT * FROM (VALUES {_RATIOS}) v(m, ratio))
SELECT c AS customer_code, make_date(2026, m, 1) AS budget_month,
       CAST(annual * CAST(ratio AS DECIMAL(3,2)) AS DECIMAL(38,8)) AS monthly_amount
FROM a CROSS JOIN r
WHERE annual IS NOT NULL AND annual <> 0 AND NOT starts_with(lower(c), 'total') AND ratio IS NOT NULL AND ratio <> 0""")


def allocate_by_history(spark: SparkSession, data_dir: str, basis_year: int = P.BASIS_YEAR) -> DataFrame:
    """Spread regional budget rows over the region's customers in proportion to basis-year revenue."""
    lake = Lake(spark, data_dir)
    regional = (lake.budget.filter(F.col("code_norm").isNull() & F.col("budget_amount").isNotNull())
                .withColumns({"region": strip_ws("region"), "amount": F.col("budget_amount")}))
    revenue = (lake.fact_sales.filter(F.year("doc_date") == basis_year)
               .groupBy("entity", "card_code").agg(F.sum("revenue_eur").alias("_rev")))
    targets = (lake.customers.select("entity", "card_code")
               .join(lake.mapping.select("card_code", "region"), ["card_code"])
               .filter(F.col("region").isNotNull())
               .join(revenue, ["entity", "card_code"], "left")
               .withColumn("weight", F.greatest(F.coalesce("_rev", F.lit(0).cast("decimal(38,8)")),
                                                F.lit(0).cast("decimal(38,8)"))))
    return B.allocate_by_history(regional, targets)


ALLOCATE_BY_HISTORY_SQL = Q.with_star(f"""
, reg AS (SELECT row_number() OVER () AS rid, workbook_name, sheet_name, row_idx, budget_month, entity,
                 {Q.strip('region')} AS region, budget_amount AS amount
          FROM budget WHERE code_norm IS NULL AND budget_amount IS NOT NULL)
, rev AS (SELECT entity, card_code, sum(revenue_eur) AS r FROM fact_sales WHERE year(doc_date) = 2025 GROUP BY ALL)
, tg AS (SELECT c.entity, m.region, c.card_code, greatest(coalesce(rev.r, 0), 0) AS w
         FROM clean_customer_master c JOIN dedupe_customer_mapping m ON m.card_code = c.card_code
         LEFT JOIN rev ON rev.entity = c.entity AND rev.card_code = c.card_code WHERE m.region IS NOT NULL)
, tt AS (SELECT entity, region, sum(w) AS tw, count(*) AS n FROM tg GROUP BY ALL)
, sh AS (SELECT reg.*, tg.card_code,
                CAST(round(CASE WHEN tt.tw > 0 THEN CAST(reg.amount AS DOUBLE) * CAST(tg.w AS DOUBLE) / CAST(tt.tw AS DOUBLE)
                                ELSE CAST(reg.amount AS DOUBLE) / tt.n END, 6) AS DECIMAL(38,6)) AS s
         FROM reg LEFT JOIN tg ON tg.entity = reg.entity AND tg.region = reg.region
                  LEFT JOIN tt ON tt.entity = reg.entity AND tt.region = reg.region)
, rk AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY s DESC, card_code) AS rn,
                sum(s) OVER (PARTITION BY rid) AS ss FROM sh)
SELECT workbook_name, sheet_name, row_idx, budget_month, entity, region, card_code AS customer_code,
       CAST(CASE WHEN card_code IS NULL THEN amount WHEN rn = 1 THEN s + amount - ss ELSE s END AS DECIMAL(38,6)) AS allocated_amount
FROM rk""")


def resolve_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget rows resolved to customer codes, weak placeholders replaced, names as fallback."""
    lake = Lake(spark, data_dir)
    return B.resolve_customer(lake.budget, lake.customers)


RESOLVE_CUSTOMER_SQL = Q.with_star(f"""
, b AS (SELECT *, lower({Q.strip('customer_name')}) AS nm, coalesce(starts_with(code_norm, 'NKD'), false) AS weak FROM budget)
, p AS (SELECT entity, nm,
               CASE WHEN count(DISTINCT CASE WHEN NOT weak THEN code_norm END) = 1 THEN min(CASE WHEN NOT weak THEN code_norm END)
                    WHEN count(DISTINCT code_norm) = 1 THEN min(code_norm) END AS pref
        FROM b GROUP BY ALL)
, r AS (SELECT b.*, CASE WHEN (weak OR code_norm IS NULL) AND p.pref IS NOT NULL THEN p.pref ELSE code_norm END AS res
        FROM b LEFT JOIN p ON p.entity = b.entity AND p.nm = b.nm)
, nmc AS (SELECT entity, lower({Q.strip('card_name')}) AS nm, min(card_code) AS code FROM clean_customer_master
          GROUP BY ALL HAVING count(*) = 1)
SELECT workbook_name, sheet_name, row_idx, budget_month, r.entity, customer_code,
       CASE WHEN c.card_code IS NOT NULL THEN res WHEN nmc.code IS NOT NULL THEN nmc.code ELSE res END AS resolved_code,
       CASE WHEN c.card_code IS NOT NULL THEN 'code' WHEN nmc.code IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by
FROM r LEFT JOIN clean_customer_master c ON c.entity = r.entity AND c.card_code = r.res
       LEFT JOIN nmc ON nmc.entity = r.entity AND nmc.nm = r.nm""")


def map_unambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional budget labels replaced by the customer name where the region holds one customer."""
    lake = Lake(spark, data_dir)
    return B.map_unambiguous_names(lake.budget, lake.mapping)


MAP_UNAMBIGUOUS_NAMES_SQL = Q.with_star(f"""
, s AS (SELECT market_group AS mg, region AS rg, min(card_code) AS code, arg_min(customer_name, card_code) AS nm
        FROM dedupe_customer_mapping GROUP BY ALL HAVING count(DISTINCT card_code) = 1)
SELECT workbook_name, sheet_name, row_idx, budget_month, region,
       CASE WHEN code_norm IS NULL AND s.code IS NOT NULL THEN s.nm ELSE customer_name END AS customer_name,
       CASE WHEN code_norm IS NULL THEN s.code ELSE code_norm END AS mapped_code
FROM budget b LEFT JOIN s ON s.mg = {Q.strip('b.market_group')} AND s.rg = {Q.strip('b.region')}""")


def link_salesperson_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """A salesperson code for each budget row from the owner's display name."""
    lake = Lake(spark, data_dir)
    return B.link_salesperson_by_name(lake.budget, lake.salespeople)


LINK_SALESPERSON_BY_NAME_SQL = Q.with_star(f"""
, l AS (SELECT entity, slp_name, min(slp_code) AS code FROM clean_salespeople GROUP BY ALL)
SELECT workbook_name, sheet_name, row_idx, budget_month, b.entity, b.sales_person, l.code AS slp_code
FROM budget b LEFT JOIN l ON l.entity = b.entity AND l.slp_name = {Q.blank_null('b.sales_person')}""")


def insert_missing_stubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers plus tagged placeholder members for budget accounts missing from them."""
    lake = Lake(spark, data_dir)
    dim = lake.customers.select("entity", "card_code", "card_name", F.lit(False).alias("is_stub"))
    return B.insert_missing_stubs(dim, lake.budget)


INSERT_MISSING_STUBS_SQL = Q.with_star(f"""
, m AS (SELECT entity, card_code, card_name, false AS is_stub FROM clean_customer_master)
, s AS (SELECT entity, code_norm AS card_code, min({Q.strip('customer_name')}) AS card_name, true AS is_stub FROM budget
        WHERE code_norm IS NOT NULL AND NOT starts_with(code_norm, 'NKD') GROUP BY ALL)
SELECT * FROM m
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.entity = s.entity AND m.card_code = s.card_code)""")


def budget_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook, account and month: the budget in each version against the version before it."""
    return B.budget_version_diff(Lake(spark, data_dir).budget)


BUDGET_VERSION_DIFF_SQL = Q.with_star(f"""
, base AS (
  SELECT regexp_replace(workbook_name, '\\s+v\\d+\\b[^ (]*', '') AS workbook_stem, workbook_type,
         TRY_CAST(NULLIF(regexp_extract(workbook_name, '\\bv(\\d+)\\b', 1), '') AS INTEGER) AS n,
         budget_version, coalesce(code_norm, lower({Q.strip('customer_name')})) AS account, budget_month, budget_amount
  FROM budget)
, b AS (SELECT *, concat_ws(' v', budget_version, CAST(n AS VARCHAR)) AS version FROM base)
, t AS (SELECT workbook_stem, workbook_type, version, account, budget_month, CAST(sum(budget_amount) AS DECIMAL(38,6)) AS amount
        FROM b GROUP BY ALL)
, v AS (SELECT DISTINCT workbook_stem, workbook_type, version, budget_version, n FROM b)
, p AS (SELECT * FROM (SELECT workbook_stem, workbook_type, version,
                              lag(version) OVER (PARTITION BY workbook_stem, workbook_type ORDER BY budget_version, n NULLS FIRST, version)
                              AS previous_version FROM v) x WHERE previous_version IS NOT NULL)
, cur AS (SELECT t.*, p.previous_version FROM t JOIN p USING (workbook_stem, workbook_type, version))
, old AS (SELECT p.workbook_stem, p.workbook_type, p.version, p.previous_version, t.account, t.budget_month, t.amount AS previous_amount
          FROM t JOIN p ON p.workbook_stem = t.workbook_stem AND p.workbook_type = t.workbook_type
                  AND p.previous_version = t.version)
SELECT coalesce(cur.workbook_stem, old.workbook_stem) AS workbook_stem,
       coalesce(cur.workbook_type, old.workbook_type) AS workbook_type, coalesce(cur.version, old.version) AS version,
       coalesce(cur.previous_version, old.previous_version) AS previous_version,
       coalesce(cur.account, old.account) AS account, coalesce(cur.budget_month, old.budget_month) AS budget_month,
       previous_amount, amount, coalesce(amount, 0) - coalesce(previous_amount, 0) AS change,
       CASE WHEN previous_amount IS NULL AND amount IS NOT NULL THEN 'added'
            WHEN amount IS NULL AND previous_amount IS NOT NULL THEN 'removed'
            WHEN coalesce(amount, 0) = coalesce(previous_amount, 0) THEN 'unchanged' ELSE 'changed' END AS status
FROM cur FULL JOIN old ON cur.workbook_stem IS NOT DISTINCT FROM old.workbook_stem
     AND cur.workbook_type = old.workbook_type AND cur.version = old.version
     AND cur.previous_version = old.previous_version AND cur.account IS NOT DISTINCT FROM old.account
     AND cur.budget_month IS NOT DISTINCT FROM old.budget_month""")
