"""Data-quality audits: key coverage, orphans, profiles, enrichment coverage, recoverable revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import zero, conform, strip_dot_zero, strip_ws

KEY_COVERAGE_COLUMNS = "key_name string, rows bigint, null_rows bigint, fill_rate double, unlinked_revenue_eur decimal(38,8)"
ORPHAN_COLUMNS = "check_name string, rows bigint, null_rows bigint, orphan_rows bigint, orphan_keys bigint"
PROFILE_COLUMNS = "column_name string, rows bigint, nulls bigint, min_doc_date date, max_doc_date date"
ENRICHMENT_COLUMNS = "attribute string, value string, members bigint, share double"
RECOVERABLE_COLUMNS = "category string, lines bigint, revenue_eur decimal(38,8)"


def key_coverage(fact: DataFrame, keys=("customer_key", "product_key", "salesperson_key"),
                 amount: str = "revenue_eur") -> DataFrame:
    """Per foreign key: rows, null rows, fill rate and revenue left unlinked, from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k in keys:
        aggs += [F.count_if(F.col(k).isNull()).alias(f"{k}__null"),
                 F.coalesce(F.sum(F.when(F.col(k).isNull(), F.col(amount))), zero("decimal(38,8)")).alias(f"{k}__rev")]
    one = fact.agg(*aggs)
    stacked = one.select("rows", F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_name"), F.col(f"{k}__null").alias("null_rows"),
                 F.col(f"{k}__rev").cast("decimal(38,8)").alias("unlinked_revenue_eur")) for k in keys
    ])).alias("s")).select("s.key_name", "rows", "s.null_rows", "s.unlinked_revenue_eur")
    stacked = stacked.withColumn("fill_rate", F.when(F.col("rows") > 0, (F.col("rows") - F.col("null_rows")) / F.col("rows")))
    return conform(stacked, KEY_COVERAGE_COLUMNS)


def _orphan_check(name: str, facts: DataFrame, code, dim_keys: DataFrame, join_cols: list[str]) -> DataFrame:
    """rows / null rows / orphan rows / distinct orphan codes for one fact-to-dimension link."""
    df = facts.withColumn("_code", code)
    df = df.withColumn("_code", F.when(strip_ws("_code") == "", F.lit(None).cast("string")).otherwise(F.col("_code")))
    dims = dim_keys.select(*[F.col(c).alias(f"_d_{c}") for c in join_cols]).distinct().withColumn("_found", F.lit(True))
    cond = None
    for c in join_cols:
        left = F.col("_code") if c == join_cols[-1] else F.col(c)
        e = left == F.col(f"_d_{c}")
        cond = e if cond is None else cond & e
    j = df.join(dims, cond, "left")
    orphan = F.col("_code").isNotNull() & F.col("_found").isNull()
    return j.agg(
        F.lit(name).alias("check_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_code").isNull()).alias("null_rows"),
        F.count_if(orphan).alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col("_code"))).alias("orphan_keys"),
    )


def orphan_keys(merged: DataFrame, customers: DataFrame, products: DataFrame, budget: DataFrame) -> DataFrame:
    """Natural keys of the facts missing from their dimension, counted apart from null keys."""
    sales_c = _orphan_check("sales_customer", merged.select("entity", "card_code"), strip_ws("card_code"),
                            customers, ["entity", "card_code"])
    sales_p = _orphan_check("sales_product", merged.select("entity", "item_code"), strip_dot_zero(strip_ws("item_code")),
                            products, ["entity", "item_code"])
    bud_c = _orphan_check("budget_customer", budget.select("code_norm"), F.col("code_norm"), customers, ["card_code"])
    return conform(sales_c.unionByName(sales_p).unionByName(bud_c), ORPHAN_COLUMNS)


def profile_table(df: DataFrame, date_col: str = "doc_date") -> DataFrame:
    """Row count, nulls per column and the date range, from one aggregate pass stacked into rows."""
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"), F.min(date_col).alias("min_doc_date"), F.max(date_col).alias("max_doc_date"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = one.select(
        F.col("_rows").alias("rows"), "min_doc_date", "max_doc_date",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                            for i, c in enumerate(cols)])).alias("s"),
    ).select("s.column_name", "rows", "s.nulls", "min_doc_date", "max_doc_date")
    return conform(stacked, PROFILE_COLUMNS)


def enrichment_coverage(dim: DataFrame, attributes=("product_category", "sku_type", "sku_channel", "is_sellable")) -> DataFrame:
    """Value counts and shares of derived attributes (booleans as 'true' / 'false')."""
    long = dim.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.lower(F.col(a).cast("string")).alias("value") if a == "is_sellable"
                 else F.col(a).cast("string").alias("value")) for a in attributes
    ])).alias("s")).select("s.attribute", "s.value")
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("members"))
    counts = counts.withColumn("share", F.col("members") / F.sum("members").over(Window.partitionBy("attribute")))
    return conform(counts, ENRICHMENT_COLUMNS)


def recoverable_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Unkeyed product revenue that an entity-free, case-insensitive code would match, and the rest."""
    codes = products.select(F.upper("item_code").alias("_code")).distinct().withColumn("_hit", F.lit(True))
    lines = fact.filter(F.col("product_key").isNull()).withColumn("_code", F.upper(strip_ws("item_code")))
    j = lines.join(codes, ["_code"], "left")
    cat = F.when(F.col("_hit"), F.lit("recoverable")).otherwise(F.lit("unmatched"))
    agg = j.groupBy(cat.alias("category")).agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue_eur").alias("revenue_eur"))
    return conform(agg, RECOVERABLE_COLUMNS)
