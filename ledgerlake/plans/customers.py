"""Customer jobs: buying rhythm, segments, missing products, versions, owners, identities, and prices and restatements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import budget as B
from ..operators import buying, history, identities, insights
from ..session import cut_lineage, fresh_dir
from ..sources.sinks import ZSTD
from . import planning
from . import sqlparts as Q
from .lake import Lake

#: The last day that the jobs look at, and the year whose purchases show what customers lack.
AS_OF, PURCHASE_YEAR = dt.date(2026, 3, 20), 2025


def churn_early_warning(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers whose time since the last purchase is long for their own rhythm, with the revenue at stake."""
    return buying.churn_early_warning(Lake(spark, data_dir).fact_sales, as_of)


CHURN_EARLY_WARNING_SQL = Q.with_star("""
, p AS (SELECT * FROM fact_sales WHERE doc_type = 'Invoice' AND card_code IS NOT NULL AND revenue_eur > 0 AND doc_date <= DATE '2026-03-20')
, c AS (SELECT entity, card_code, count(DISTINCT doc_date) AS purchase_days, min(doc_date) AS first_date, max(doc_date) AS last_date,
               CAST(coalesce(sum(revenue_eur) FILTER (doc_date > DATE '2026-03-20' - 365), 0) AS DECIMAL(38,8)) AS revenue_365d
        FROM p GROUP BY ALL HAVING count(DISTINCT doc_date) >= 3)
SELECT entity, card_code, purchase_days, first_date, last_date, (last_date - first_date) / (purchase_days - 1) AS usual_gap,
       CAST(DATE '2026-03-20' - last_date AS INTEGER) AS days_since,
       (DATE '2026-03-20' - last_date) / ((last_date - first_date) / (purchase_days - 1)) AS overdue,
       (DATE '2026-03-20' - last_date) * (purchase_days - 1) > 2 * (last_date - first_date) AS at_risk, revenue_365d
FROM c""")


def customer_segments(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Active customers in five segments of similar buying behaviour, from most to least revenue."""
    return buying.customer_segments(cut_lineage(buying.buying_measures(Lake(spark, data_dir).fact_sales, as_of)))


def propensity_gaps(spark: SparkSession, data_dir: str, year: int = PURCHASE_YEAR) -> DataFrame:
    """For every buying customer the ten products it lacks that promise most revenue, judged by its peers."""
    lake = Lake(spark, data_dir)
    return buying.propensity_gaps(lake.fact_sales, lake.customers, lake.dim_product, year)


PROPENSITY_GAPS_SQL = Q.with_star(f"""
, p AS (SELECT f.entity, f.card_code, f.item_code, f.revenue_eur, coalesce({Q.strip('c.group_name')}, '') AS grp
        FROM fact_sales f JOIN clean_customer_master c ON c.entity = f.entity AND c.card_code = f.card_code
        WHERE f.doc_type = 'Invoice' AND f.revenue_eur > 0 AND year(f.doc_date) = 2025)
, b AS (SELECT DISTINCT entity, card_code, grp FROM p)
, i AS (SELECT p.entity, p.grp, p.card_code, p.item_code, sum(p.revenue_eur) AS r
        FROM p JOIN dim_product d ON d.entity = p.entity AND d.item_code = p.item_code AND d.is_sellable GROUP BY ALL)
, n AS (SELECT b.entity, b.card_code, i.item_code, count(*) AS buyers, sum(i.r) AS total,
               (SELECT count(*) - 1 FROM b o WHERE o.entity = b.entity AND o.grp = b.grp) AS peers
        FROM b JOIN i ON i.entity = b.entity AND i.grp = b.grp AND i.card_code <> b.card_code GROUP BY b.entity, b.grp, b.card_code, i.item_code)
, g AS (SELECT n.*, row_number() OVER (PARTITION BY n.entity, n.card_code ORDER BY total DESC, n.item_code) AS rn
        FROM n ANTI JOIN i ON i.entity = n.entity AND i.card_code = n.card_code AND i.item_code = n.item_code)
SELECT entity, card_code, CAST(rn AS INTEGER) AS rank, item_code, buyers / peers AS peer_share, CAST(total AS DOUBLE) / peers AS expected_eur
FROM g WHERE rn <= 10""")


def pricing_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines sold far off the item's usual price in their entity and year, with the revenue effect."""
    return buying.pricing_exceptions(Lake(spark, data_dir).fact_sales)


PRICING_EXCEPTIONS_SQL = Q.with_star("""
, l AS (SELECT *, CAST(revenue_eur AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_price FROM fact_sales
        WHERE doc_type = 'Invoice' AND item_code IS NOT NULL AND quantity > 0 AND revenue_eur > 0)
, m AS (SELECT *, median(unit_price) OVER (PARTITION BY entity, item_code, year(doc_date)) AS usual_price FROM l)
SELECT entity, doc_type, doc_entry, line_num, doc_date, card_code, item_code, unit_price, usual_price,
       unit_price / usual_price - 1 AS deviation, CAST(revenue_eur AS DOUBLE) - usual_price * CAST(quantity AS DOUBLE) AS impact_eur
FROM m WHERE abs(unit_price / usual_price - 1) > 0.35""")


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of each customer's attributes over the dated master copies, as periods of validity."""
    return history.customer_versions(Lake(spark, data_dir).table("customer_master"))


CUSTOMER_VERSIONS_SQL = f"""
WITH counted AS (
  SELECT entity, card_code, snapshot_date,
         {{'card_name': coalesce({Q.blank_null('card_name')}, card_code), 'group_name': group_name,
          'bill_to_country': upper({Q.blank_null('bill_to_country')}), 'territory_id': territory_id, 'slp_code': slp_code,
          'is_active': {Q.flag('is_active')}}} AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY entity, card_code, snapshot_date ORDER BY update_date DESC NULLS LAST, file_row DESC NULLS LAST) AS rn
        FROM (SELECT * REPLACE ({Q.strip('card_code')} AS card_code) FROM customer_master) t
        WHERE upper({Q.strip('card_type')}) = 'C' AND card_code <> '') r WHERE rn = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS begins FROM counted
  WINDOW w AS (PARTITION BY entity, card_code ORDER BY snapshot_date)
)
SELECT entity, card_code, CAST(row_number() OVER w AS INTEGER) AS version, v.card_name AS card_name, v.group_name AS group_name,
       v.bill_to_country AS bill_to_country, v.territory_id AS territory_id, v.slp_code AS slp_code, v.is_active AS is_active,
       snapshot_date AS valid_from, CAST(lead(snapshot_date) OVER w - 1 AS DATE) AS valid_to, lead(snapshot_date) OVER w IS NULL AS is_current
FROM marked WHERE begins WINDOW w AS (PARTITION BY entity, card_code ORDER BY snapshot_date)"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's revenue has moved since its lines were first reported."""
    return history.revenue_restatements(Lake(spark, data_dir).table("sales_lines"))


REVENUE_RESTATEMENTS_SQL = f"""
WITH v AS (
  SELECT *, date_trunc('month', doc_date)::DATE AS month,
         coalesce(net_revenue, 0) * {Q.case_map('entity', {'NORDA': '1.00', 'HELVA': '1.08', 'BRITA': '1.20', 'AMERA': '0.96'}, default='1.00', quote_values=False)} AS eur,
         row_number() OVER (k ORDER BY snapshot_date, feed = 'daily', source_file, file_row) AS up,
         row_number() OVER (k ORDER BY snapshot_date DESC, feed = 'daily' DESC, source_file DESC, file_row DESC) AS down
  FROM sales_lines WINDOW k AS (PARTITION BY entity, doc_type, doc_entry, line_num)
), f AS (SELECT * FROM v WHERE up = 1), l AS (SELECT * FROM v WHERE down = 1)
, c AS (SELECT l.*, l.eur <> f.eur OR l.month <> f.month AS changed
        FROM l JOIN f ON l.entity = f.entity AND l.doc_type = f.doc_type AND l.doc_entry = f.doc_entry AND l.line_num = f.line_num)
, both_sides AS (SELECT entity, month, eur AS reported, 0 AS current, 0 AS n, 0 AS ch FROM f
                 UNION ALL SELECT entity, month, 0, eur, 1, changed::INTEGER FROM c)
SELECT entity, month, CAST(sum(reported) AS DECIMAL(38,8)) AS reported_eur, CAST(sum(current) AS DECIMAL(38,8)) AS current_eur,
       CAST(sum(current) - sum(reported) AS DECIMAL(38,8)) AS restated_eur, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(ch) AS BIGINT) AS changed_lines
FROM both_sides GROUP BY entity, month"""


def owner_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and budget by the customer's owner, per month, year, owner and in total."""
    lake = Lake(spark, data_dir)
    return insights.owner_performance(lake.fact_sales, B.resolve_customer(lake.budget, lake.customers, keep_columns=True), lake.customers, lake.salespeople)


_RESOLVED, _, _CODES = planning.RESOLVE_CUSTOMER_SQL.rpartition("\nSELECT workbook_name")
OWNER_PERFORMANCE_SQL = f"""{_RESOLVED}
, resolved AS (SELECT amount_eur, workbook_name{_CODES})
, o AS (SELECT c.entity, c.card_code, s.slp_name AS owner FROM clean_customer_master c JOIN clean_salespeople s ON s.entity = c.entity AND s.slp_code = c.slp_code)
, a AS (SELECT coalesce(o.owner, 'Unassigned') AS owner, doc_date AS d, revenue_eur AS r, quantity AS u, 0 AS b
        FROM fact_sales f LEFT JOIN o ON o.entity = f.entity AND o.card_code = f.card_code
        UNION ALL SELECT coalesce(o.owner, 'Unassigned'), budget_month, 0, 0, coalesce(amount_eur, 0)
        FROM resolved f LEFT JOIN o ON o.entity = f.entity AND o.card_code = f.resolved_code)
, levels AS (SELECT 'month' AS level, owner, year(d) AS year, month(d) AS month, r, u, b FROM a UNION ALL SELECT 'year', owner, year(d), NULL, r, u, b FROM a
             UNION ALL SELECT 'owner', owner, NULL, NULL, r, u, b FROM a UNION ALL SELECT 'total', NULL, NULL, NULL, r, u, b FROM a)
SELECT level, owner, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(sum(r) AS DECIMAL(38,8)) AS revenue_eur,
       CAST(sum(u) AS DECIMAL(38,6)) AS units, CAST(sum(b) AS DECIMAL(38,6)) AS budget_eur
FROM levels GROUP BY ALL"""


def link_customer_identities(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accounts that are probably one business across codes and entities, with a golden id for each group.

    The matched pairs, with similarity and shared words, are written to `matches` below
    `root` (a fresh folder below the session's checkpoint folder by default) for review.
    """
    customers, path = Lake(spark, data_dir).customers, f"{root or fresh_dir(spark, 'identities')}/matches"
    identities.matched_accounts(customers).write.mode("overwrite").option("compression", ZSTD).parquet(path)
    return identities.link_customer_identities(customers, spark.read.parquet(path))


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per real business across its codes and entities: accounts, owner, revenue, budget and last purchase."""
    lake = Lake(spark, data_dir)
    owners = lake.customers.join(lake.salespeople, ["entity", "slp_code"]).select("entity", "card_code", F.col("slp_name").alias("owner"))
    return identities.account_overview(
        link_customer_identities(spark, data_dir), lake.fact_sales, B.resolve_customer(lake.budget, lake.customers, keep_columns=True), owners)
