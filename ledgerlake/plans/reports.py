"""Report jobs on the star schema: budget against actual, by month and by salesperson."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import profile as P
from ..operators import reports as R
from . import sqlparts as Q
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "budget_vs_actual_monthly",
)



def budget_vs_actual_monthly(spark: SparkSession, data_dir: str, years=P.REPORT_YEARS) -> DataFrame:
    """Flagship: each month's euro net revenue against the euro budget, with variance,
    attainment and a traffic-light band."""
    lake = Lake(spark, data_dir)
    return R.budget_vs_actual_monthly(lake.fact_sales, lake.budget, years)


_BAND = """CASE WHEN attainment_pct >= 100 THEN 'green' WHEN attainment_pct >= 80 THEN 'orange'
            WHEN attainment_pct IS NOT NULL THEN 'red' END"""

BUDGET_VS_ACTUAL_MONTHLY_SQL = Q.with_star(f"""
, actual AS (
  SELECT date_trunc('month', doc_date)::DATE AS month, sum(revenue_eur) AS actual
  FROM fact_sales WHERE year(doc_date) IN (2025, 2026) GROUP BY 1
), bud AS (
  SELECT budget_month AS month, sum(coalesce(amount_eur, 0)) AS budget
  FROM budget WHERE year(budget_month) IN (2025, 2026) GROUP BY 1
), joined AS (
  SELECT coalesce(a.month, b.month) AS month,
         CAST(coalesce(a.actual, 0) AS DECIMAL(38,8)) AS actual,
         CAST(coalesce(b.budget, 0) AS DECIMAL(38,6)) AS budget
  FROM actual a FULL OUTER JOIN bud b ON a.month = b.month
), pct AS (
  SELECT *, CASE WHEN budget <> 0 THEN round_even(CAST(actual AS DOUBLE) / CAST(budget AS DOUBLE) * 100, 1) END AS attainment_pct
  FROM joined
)
SELECT month, actual, budget, CAST(actual - budget AS DECIMAL(38,8)) AS variance, attainment_pct,
       {_BAND} AS band
FROM pct""")
