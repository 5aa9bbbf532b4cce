"""Silver layer: typed, normalised, deduplicated dimensions and the merged sales history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import blank_to_null, conform, norm_flag, strip_ws

CLEAN_CUSTOMER_COLUMNS = (
    "entity string, card_code string, card_name string, group_name string, bill_to_country string, "
    "territory_id int, slp_code int, create_date date, update_date date, is_active string, snapshot_date date"
)
CLEAN_PRODUCT_COLUMNS = (
    "entity string, item_code string, description string, item_group string, product_line string, "
    "is_active string, webshop_active string, ws_active_flag string, is_provisional string, status string, "
    "weight_su_kg double, content_ml double, name_en string, create_date date"
)
CLEAN_SALESPEOPLE_COLUMNS = (
    "entity string, slp_code int, slp_name string, is_active string, commission double, is_locked string"
)
MAPPING_COLUMNS = (
    "card_code string, customer_name string, market_group string, region string, channel string, company_group string"
)
SALES_LINE_KEY = ["entity", "doc_type", "doc_entry", "line_num"]
MERGED_SALES_COLUMNS = (
    "entity string, doc_type string, doc_entry bigint, line_num int, doc_num bigint, doc_date date, "
    "card_code string, item_code string, quantity decimal(19,6), net_revenue decimal(19,6), slp_code int, "
    "update_date date, feed string, snapshot_date date"
)


def keep_latest(df: DataFrame, keys: list[str | Column], order_by: list[Column]) -> DataFrame:
    """One row per key: the first row under `order_by` (which must be a total order for determinism).

    Rows are shuffled on the key before they are sorted. A sort where they are read would
    hold a whole input split, which compressed files make many times larger in memory.
    """
    df = df.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def clean_customer_master(raw: DataFrame, per_snapshot: bool = False) -> DataFrame:
    """Current customers: type 'C' with a code, one row per (entity, code), latest update first.

    With `per_snapshot`, each snapshot is cleaned on its own (the dated copies of the layer).
    """
    df = raw.withColumn("card_code", strip_ws("card_code")).filter(
        (F.upper(strip_ws("card_type")) == "C") & (F.col("card_code") != "")
    )
    df = keep_latest(
        df,
        ["entity", "card_code"] + (["snapshot_date"] if per_snapshot else []),
        [F.col("update_date").desc_nulls_last(), F.col("snapshot_date").desc_nulls_last(), F.col("file_row").desc_nulls_last()],
    )
    df = df.withColumns({
        "card_name": F.coalesce(blank_to_null("card_name"), F.col("card_code")),
        "bill_to_country": F.upper(blank_to_null("bill_to_country")),
        "is_active": norm_flag("is_active"),
    })
    return conform(df, CLEAN_CUSTOMER_COLUMNS)


def clean_product_master(raw: DataFrame, per_snapshot: bool = False) -> DataFrame:
    """Current products: one row per (entity, item code), newest snapshot then last file row.

    With `per_snapshot`, each snapshot is cleaned on its own and keeps its snapshot_date.
    """
    df = raw.withColumn("item_code", strip_ws("item_code")).filter(F.col("item_code") != "")
    df = keep_latest(
        df,
        ["entity", "item_code"] + (["snapshot_date"] if per_snapshot else []),
        [F.col("snapshot_date").desc_nulls_last(), F.col("file_row").desc_nulls_last()],
    )
    df = df.withColumns({
        "description": F.coalesce(blank_to_null("description"), F.col("item_code")),
        "product_line": blank_to_null("product_line"),
        "is_active": norm_flag("is_active"),
        "webshop_active": F.coalesce(norm_flag("webshop_active"), F.lit("N")),
        "ws_active_flag": F.coalesce(norm_flag("ws_active_flag"), F.lit("N")),
        "is_provisional": F.coalesce(norm_flag("is_provisional"), F.lit("N")),
    })
    return conform(df, CLEAN_PRODUCT_COLUMNS + (", snapshot_date date" if per_snapshot else ""))


def clean_salespeople(raw: DataFrame) -> DataFrame:
    """Stacked salesperson extract of all entities, one row per (entity, code)."""
    df = raw.withColumn("slp_name", strip_ws("slp_name")).filter(
        F.col("slp_code").isNotNull() & (F.col("slp_name") != "")
    )
    df = keep_latest(df, ["entity", "slp_code"], [F.col("slp_name").desc()])
    df = df.withColumns({
        "is_active": F.upper(blank_to_null("active")),
        "is_locked": F.upper(blank_to_null("locked")),
    })
    return conform(df, CLEAN_SALESPEOPLE_COLUMNS)


def dedupe_customer_mapping(mapping: DataFrame) -> DataFrame:
    """One mapping row per customer code, preferring non-intercompany rows, then the first in the sheet."""
    df = mapping.withColumn("card_code", blank_to_null("card_code")).filter(F.col("card_code").isNotNull())
    is_ic = F.coalesce(F.upper(strip_ws("is_intercompany")) == "Y", F.lit(False))
    df = keep_latest(df, ["card_code"], [is_ic.asc(), F.col("file_row").asc_nulls_last()])
    df = df.withColumns({c: blank_to_null(c) for c in ["region", "market_group", "channel", "company_group"]})
    return conform(df, MAPPING_COLUMNS)


def merge_sales_history(sales_lines: DataFrame) -> DataFrame:
    """All full-history snapshots plus the newest daily increment, one current row per line.

    A daily row beats a full row, then the newer snapshot, then the later file and row.
    The newest daily date is a scalar subquery, so the candidate filter runs without
    collecting anything to the driver.
    """
    latest_daily = (
        sales_lines.filter(F.col("feed") == "daily").agg(F.max("snapshot_date")).scalar()
    )
    cand = sales_lines.filter(
        (F.col("feed") == "full") | ((F.col("feed") == "daily") & (F.col("snapshot_date") == latest_daily))
    )
    for k in SALES_LINE_KEY:
        cand = cand.filter(F.col(k).isNotNull())
    merged = keep_latest(
        cand,
        SALES_LINE_KEY,
        [
            F.when(F.col("feed") == "daily", 0).otherwise(1),
            F.col("snapshot_date").desc_nulls_last(),
            F.col("source_file").desc_nulls_last(),
            F.col("file_row").desc_nulls_last(),
        ],
    )
    return conform(merged, MERGED_SALES_COLUMNS)
