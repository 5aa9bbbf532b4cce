"""Data-quality jobs: key coverage, orphan keys, table profile, enrichment coverage, recoverable revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as V
from . import sqlparts as Q
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "key_coverage",
    "orphan_keys",
    "profile_table",
    "enrichment_coverage",
    "recoverable_revenue",
)



def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign key of the sales fact: null rows, fill rate and revenue left unlinked."""
    return V.key_coverage(Lake(spark, data_dir).fact_sales)


KEY_COVERAGE_SQL = Q.with_star(" " + " UNION ALL ".join(
    f"""SELECT '{k}' AS key_name, count(*) AS rows, count(*) FILTER (WHERE {k} IS NULL) AS null_rows,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(*) FILTER (WHERE {k} IS NULL) AS DOUBLE) / count(*) END AS fill_rate,
       CAST(coalesce(sum(CASE WHEN {k} IS NULL THEN revenue_eur END), 0) AS DECIMAL(38,8)) AS unlinked_revenue_eur
FROM fact_sales""" for k in ["customer_key", "product_key", "salesperson_key"]))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys in the facts missing from their dimension, counted apart from nulls."""
    lake = Lake(spark, data_dir)
    return V.orphan_keys(lake.merged_sales, lake.customers, lake.products, lake.budget)


def _orphan_sql(name: str, source: str, code: str, cond: str) -> str:
    return f"""SELECT '{name}' AS check_name, count(*) AS rows,
       count(*) FILTER (WHERE code IS NULL) AS null_rows,
       count(*) FILTER (WHERE code IS NOT NULL AND NOT found) AS orphan_rows,
       count(DISTINCT CASE WHEN code IS NOT NULL AND NOT found THEN code END) AS orphan_keys
FROM (SELECT s.code, EXISTS (SELECT 1 FROM {cond}) AS found
      FROM (SELECT *, nullif({code}, '') AS code FROM {source}) s) t"""


ORPHAN_KEYS_SQL = Q.with_star(" " + " UNION ALL ".join([
    _orphan_sql("sales_customer", "merge_sales_history", Q.strip("card_code"),
                "clean_customer_master d WHERE d.entity = s.entity AND d.card_code = s.code"),
    _orphan_sql("sales_product", "merge_sales_history", f"regexp_replace({Q.strip('item_code')}, '\\.0$', '')",
                "clean_product_master d WHERE d.entity = s.entity AND d.item_code = s.code"),
    _orphan_sql("budget_customer", "budget", "code_norm",
                "clean_customer_master d WHERE d.card_code = s.code"),
]))


_SALES_LINE_COLUMNS = ["entity", "doc_entry", "doc_num", "doc_date", "doc_type", "line_num", "card_code", "item_code",
                       "description", "quantity", "net_revenue", "slp_code", "update_date", "feed", "snapshot_date",
                       "source_file", "file_row"]


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, nulls per column and the document date range of the raw sales table."""
    return V.profile_table(Lake(spark, data_dir).table("sales_lines"))


PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
       min(doc_date) AS min_doc_date, max(doc_date) AS max_doc_date FROM sales_lines""" for c in _SALES_LINE_COLUMNS)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts and shares of derived product attributes."""
    return V.enrichment_coverage(Lake(spark, data_dir).dim_product)


ENRICHMENT_COVERAGE_SQL = Q.with_star("""
, l AS (SELECT 'product_category' AS attribute, product_category AS value FROM dim_product
        UNION ALL SELECT 'sku_type', sku_type FROM dim_product
        UNION ALL SELECT 'sku_channel', sku_channel FROM dim_product
        UNION ALL SELECT 'is_sellable', CASE WHEN is_sellable THEN 'true' WHEN NOT is_sellable THEN 'false' END FROM dim_product)
, c AS (SELECT attribute, value, count(*) AS members FROM l GROUP BY ALL)
SELECT attribute, value, members, CAST(members AS DOUBLE) / sum(members) OVER (PARTITION BY attribute) AS share FROM c""")


def recoverable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed product revenue split into what an entity-free code would match and the rest."""
    lake = Lake(spark, data_dir)
    return V.recoverable_revenue(lake.fact_sales, lake.products)


RECOVERABLE_REVENUE_SQL = Q.with_star(f"""
, codes AS (SELECT DISTINCT upper(item_code) AS c FROM clean_product_master)
SELECT CASE WHEN codes.c IS NOT NULL THEN 'recoverable' ELSE 'unmatched' END AS category, count(*) AS lines,
       CAST(sum(revenue_eur) AS DECIMAL(38,8)) AS revenue_eur
FROM fact_sales f LEFT JOIN codes ON codes.c = upper({Q.strip('f.item_code')})
WHERE f.product_key IS NULL GROUP BY 1""")
