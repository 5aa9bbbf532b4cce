"""Budget and mapping audits: validation summaries, crosswalks, gap filling and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import blank_to_null, conform, strip_ws

VALIDATION_COLUMNS = (
    "workbook_type string, rows bigint, null_code bigint, null_amount bigint, blank_region bigint, "
    "duplicate_rows bigint, duplicate_keys bigint, first_month date, last_month date, months bigint"
)
MARKET_MONTH_COLUMNS = (
    "market_group string, budget_month date, rows bigint, customers bigint, zero_or_null bigint, native_total decimal(38,6)"
)
CROSSWALK_COLUMNS = "entity string, code string, in_sales boolean, in_master boolean, in_budget boolean, status string"
GAP_FILL_COLUMNS = "file_row int, customer_name string, filled_code string, method string, status string"
ALIAS_COLUMNS = "entity string, name string, slp_code int, candidate string, score double, status string"


def budget_validation_summary(budget: DataFrame, detail_columns: list[str]) -> DataFrame:
    """Per workbook family: counts, missing keys, duplicate rows and keys, and month coverage.

    Distinct counts use a struct of the columns, so rows with null fields still count.
    """
    has_code = F.col("code_norm").isNotNull()
    agg = budget.groupBy("workbook_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_code).alias("null_code"),
        F.count_if(F.col("budget_amount").isNull()).alias("null_amount"),
        F.count_if(F.coalesce(strip_ws("region"), F.lit("")) == "").alias("blank_region"),
        F.count_distinct(F.struct(*[F.col(c) for c in detail_columns])).alias("_distinct_rows"),
        F.count_if(has_code).alias("_coded"),
        F.count_distinct(F.when(has_code, F.struct("code_norm", "budget_month"))).alias("_distinct_keys"),
        F.min("budget_month").alias("first_month"),
        F.max("budget_month").alias("last_month"),
        F.count_distinct("budget_month").alias("months"),
    )
    agg = agg.withColumns({
        "duplicate_rows": F.col("rows") - F.col("_distinct_rows"),
        "duplicate_keys": F.col("_coded") - F.col("_distinct_keys"),
    })
    return conform(agg, VALIDATION_COLUMNS)


def budget_market_month_qa(budget: DataFrame, year: int) -> DataFrame:
    lo, hi = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    agg = budget.filter(F.col("budget_month").between(lo, hi)).groupBy("market_group", "budget_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("code_norm").alias("customers"),
        F.count_if(F.coalesce(F.col("budget_amount") == 0, F.lit(True))).alias("zero_or_null"),
        F.coalesce(F.sum("budget_amount"), F.lit(0).cast("decimal(38,6)")).alias("native_total"),
    )
    return conform(agg, MARKET_MONTH_COLUMNS)


def customer_crosswalk(fact: DataFrame, customers: DataFrame, budget: DataFrame) -> DataFrame:
    """Presence of each (entity, code) in sales, the master and the budget, from one tagged union."""
    s = fact.filter(F.col("card_code").isNotNull()).select("entity", F.col("card_code").alias("code"),
                                                            F.lit(1).alias("_src"))
    m = customers.select("entity", F.col("card_code").alias("code"), F.lit(2).alias("_src"))
    b = budget.filter(F.col("code_norm").isNotNull()).select("entity", F.col("code_norm").alias("code"),
                                                             F.lit(4).alias("_src"))
    agg = s.unionByName(m).unionByName(b).groupBy("entity", "code").agg(
        F.bool_or(F.col("_src") == 1).alias("in_sales"),
        F.bool_or(F.col("_src") == 2).alias("in_master"),
        F.bool_or(F.col("_src") == 4).alias("in_budget"),
    )
    status = F.concat_ws("+", F.when(F.col("in_sales"), F.lit("sales")), F.when(F.col("in_master"), F.lit("master")),
                         F.when(F.col("in_budget"), F.lit("budget")))
    return conform(agg.withColumn("status", status), CROSSWALK_COLUMNS)


def fill_mapping_gaps(mapping_raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Fill a missing mapping code by a unique exact customer name (over all entities)."""
    gaps = mapping_raw.filter(blank_to_null("card_code").isNull()).withColumn("_name", strip_ws("customer_name"))
    names = (customers.groupBy(strip_ws("card_name").alias("_name"))
             .agg(F.count_distinct("card_code").alias("_n"), F.min("card_code").alias("_code"))
             .filter(F.col("_n") == 1).drop("_n"))
    df = gaps.join(names, ["_name"], "left").withColumns({
        "filled_code": F.col("_code"),
        "method": F.when(F.col("_code").isNotNull(), F.lit("unique_name")),
        "status": F.when(F.col("_code").isNotNull(), F.lit("filled")).otherwise(F.lit("unresolved")),
    })
    return conform(df, GAP_FILL_COLUMNS)


def suggest_name_aliases(names: DataFrame, salespeople: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Closest salesperson of the same entity for each budget owner name, by edit distance.

    Candidates are blocked by entity (the salesperson extract is a small, fixed table);
    the best one has the least distance, ties the lowest code.
    """
    reps = salespeople.select("entity", "slp_code", F.col("slp_name").alias("_cand"))
    j = names.join(reps, ["entity"], "left")
    a, b = F.lower("name"), F.lower("_cand")
    j = j.withColumn("_dist", F.levenshtein(a, b))
    j = j.withColumn("_score", 1 - F.col("_dist") / F.greatest(F.length(a), F.length(b)))
    w = Window.partitionBy("entity", "name").orderBy(F.col("_dist").asc_nulls_last(), F.col("slp_code").asc_nulls_last())
    best = j.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    status = (F.when(F.col("_dist") == 0, "exact_match").when(F.col("_score") >= threshold, "needs_review")
              .otherwise("no_candidate"))
    keep = F.col("_dist").isNotNull() & (F.col("_score") >= threshold)
    best = best.withColumns({
        "status": status,
        "slp_code": F.when(keep, F.col("slp_code")),
        "candidate": F.when(keep, F.col("_cand")),
        "score": F.col("_score"),
    })
    return conform(best, ALIAS_COLUMNS)
