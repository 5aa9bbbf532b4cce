"""Rule-based classification of products (lines, categories, channels, SKU types)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.columns import blank_to_null, conform, contains_any, lookup, strip_ws


def clean_product_line(product_line: str | Column) -> Column:
    """Blank -> 'Other'; a case-insensitive rename; else each word capitalised."""
    line = blank_to_null(product_line)
    renamed = lookup(F.lower(line), P.PRODUCT_LINE_RENAMES, default=F.initcap(line))
    return F.when(line.isNull(), F.lit("Other")).otherwise(renamed)


def product_category(product_line: str | Column, line_clean: Column) -> Column:
    """Exact lookup of the clean line, then promotional, packaging and accessory words, else 'other'."""
    up = F.upper(line_clean)
    by_words = (
        F.when(contains_any(up, ["PROMO"]), F.lit("promotional"))
        .when(contains_any(up, ["PACKAG", "DISPLAY"]), F.lit("packaging"))
        .when(contains_any(up, ["ACCESSOR", "DEVICE"]), F.lit("accessories"))
        .otherwise(F.lit("other"))
    )
    return F.when(blank_to_null(product_line).isNull(), F.lit("other")).otherwise(
        lookup(line_clean, P.PRODUCT_LINE_CATEGORY, default=by_words)
    )


def classify_product_lines(products: DataFrame) -> DataFrame:
    """Clean line, category and SKU sales channel for each current product."""
    line = clean_product_line("product_line")
    df = products.withColumn("product_line_clean", line)
    df = df.withColumns({
        "product_category": product_category("product_line", F.col("product_line_clean")),
        "sku_channel": lookup("product_line_clean", P.PRODUCT_LINE_CHANNEL, default="Other"),
    })
    return df


def sku_type(item_code: str | Column, product_line: str | Column, description: str | Column,
             is_provisional: str | Column) -> Column:
    """First-match SKU type: internal, service, packaging, promotional, accessories, provisional, product."""
    code = F.upper(strip_ws(item_code))
    pl = F.upper(F.coalesce(F.col(product_line) if isinstance(product_line, str) else product_line, F.lit("")))
    d = F.lower(F.col(description) if isinstance(description, str) else description)
    prov = F.col(is_provisional) if isinstance(is_provisional, str) else is_provisional
    return (
        F.when(code.startswith("A"), F.lit("internal"))
        .when(code.rlike("^[0-9]{1,3}$"), F.lit("service"))
        .when(F.coalesce(contains_any(d, P.SERVICE_WORDS), F.lit(False)), F.lit("service"))
        .when(contains_any(pl, P.PACKAGING_WORDS), F.lit("packaging"))
        .when(contains_any(pl, P.PROMO_WORDS), F.lit("promotional"))
        .when(contains_any(pl, P.ACCESSORY_WORDS), F.lit("accessories"))
        .when(prov == "Y", F.lit("provisional"))
        .otherwise(F.lit("product"))
    )


def classify_skus(products: DataFrame) -> DataFrame:
    """SKU type, sellable flag and two-character code prefix for each current product."""
    df = products.withColumn(
        "sku_type", sku_type("item_code", "product_line", "description", "is_provisional")
    )
    return df.withColumns({
        "is_sellable": F.coalesce(
            (F.col("is_active") == "Y") & ~F.col("sku_type").isin("internal", "packaging", "service"), F.lit(False)
        ),
        "code_prefix": F.substring(F.upper(strip_ws("item_code")), 1, 2),
    })


PRODUCT_LINE_COLUMNS = "entity string, item_code string, product_line_clean string, product_category string, sku_channel string"
SKU_COLUMNS = "entity string, item_code string, sku_type string, is_sellable boolean, code_prefix string"


def product_lines_report(products: DataFrame) -> DataFrame:
    return conform(classify_product_lines(products), PRODUCT_LINE_COLUMNS)


def skus_report(products: DataFrame) -> DataFrame:
    return conform(classify_skus(products), SKU_COLUMNS)
