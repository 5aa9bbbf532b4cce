"""Budget detail operators: key normalisation, entity derivation, currency conversion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.columns import blank_to_null, conform, lookup, strip_ws

NORMALIZED_KEY_COLUMNS = (
    "workbook_name string, sheet_name string, row_idx int, budget_month date, customer_code string, code_norm string"
)
BUDGET_ENTITY_COLUMNS = (
    "workbook_name string, sheet_name string, row_idx int, budget_month date, market_group string, "
    "currency_code string, market string, entity string"
)
BUDGET_EUR_COLUMNS = (
    "workbook_name string, sheet_name string, row_idx int, customer_code string, budget_month date, "
    "currency string, budget_amount decimal(19,6), divisor decimal(6,4), amount_eur decimal(38,6)"
)


def code_norm(c: str | Column) -> Column:
    """Budget customer code made joinable: stripped, one leading '-' and a trailing '.0' removed.

    Empty results and the sentinel texts 'nan' / 'none' (any case) become null.
    """
    s = F.regexp_replace(F.regexp_replace(strip_ws(c), r"^-", ""), r"\.0$", "")
    return F.when((s == "") | F.lower(s).isin("nan", "none"), F.lit(None).cast("string")).otherwise(s)


def normalize_keys(budget: DataFrame) -> DataFrame:
    return budget.withColumn("code_norm", code_norm("customer_code"))


def budget_entity(market_group: str | Column, workbook_type: str | Column, currency_code: str | Column,
                  market_entity: dict = P.MARKET_ENTITY, currency_entity: dict = P.CURRENCY_ENTITY,
                  default_entity: str = P.DEFAULT_ENTITY) -> tuple[Column, Column]:
    """(market, entity): blank export markets become 'Export'; the currency overrides the market."""
    wt = F.col(workbook_type) if isinstance(workbook_type, str) else workbook_type
    mg = blank_to_null(market_group)
    market = F.when(mg.isNull() & (wt == "export"), F.lit("Export")).otherwise(mg)
    by_market = lookup(market, market_entity, default=default_entity)
    cur = F.upper(strip_ws(currency_code))
    entity = lookup(cur, currency_entity, default=by_market)
    return market, entity


def derive_budget_entity(budget: DataFrame) -> DataFrame:
    market, entity = budget_entity("market_group", "workbook_type", "currency_code")
    return budget.withColumns({"market": market, "entity": entity})


def convert_budget_currency(budget: DataFrame, divisors: dict = P.BUDGET_DIVISORS) -> DataFrame:
    """amount_eur = native budget / divisor of its currency, rounded half up to 6 decimals.

    An unknown or null currency, or a null amount, gives a null divisor / amount.
    """
    cur = F.upper(strip_ws("currency_code"))
    divisor = lookup(cur, divisors).cast("decimal(6,4)")
    df = budget.withColumns({"currency": cur, "divisor": divisor})
    df = df.withColumn("amount_eur", F.round(F.col("budget_amount") / F.col("divisor"), 6))
    return df


def budget_eur_report(budget: DataFrame) -> DataFrame:
    return conform(convert_budget_currency(budget), BUDGET_EUR_COLUMNS)


# ---------------------------------------------------------------- report roll-up and phasing

ROLLUP_COLUMNS = (
    "workbook_type string, budget_month date, market_group string, region string, currency_code string, "
    "company_group string, budget_amount_raw decimal(38,6), report_k decimal(38,0), existing_k decimal(38,0), "
    "new_k decimal(38,0), sources string"
)
PHASED_COLUMNS = "customer_code string, budget_month date, monthly_amount decimal(38,8)"
ALLOCATED_COLUMNS = (
    "workbook_name string, sheet_name string, row_idx int, budget_month date, entity string, region string, "
    "customer_code string, allocated_amount decimal(38,6)"
)
RESOLVED_COLUMNS = (
    "workbook_name string, sheet_name string, row_idx int, budget_month date, entity string, customer_code string, "
    "resolved_code string, matched_by string"
)
MAPPED_NAME_COLUMNS = (
    "workbook_name string, sheet_name string, row_idx int, budget_month date, region string, customer_name string, "
    "mapped_code string"
)
LINKED_REP_COLUMNS = (
    "workbook_name string, sheet_name string, row_idx int, budget_month date, entity string, sales_person string, slp_code int"
)
STUB_COLUMNS = "entity string, card_code string, card_name string, is_stub boolean"


def thousands_half_up(c: Column) -> Column:
    """floor(x / 1000 + 0.5): thousands rounded half up, applied after summing."""
    return F.floor(c * F.lit("0.001").cast("decimal(4,3)") + F.lit("0.5").cast("decimal(2,1)"))


def budget_report_rollup(budget: DataFrame, new_prefix: str = f"{P.PLACEHOLDER_PREFIX}{P.PLAN_YEAR % 100}") -> DataFrame:
    """Budget detail rolled up to report grain in thousands, new business split from existing."""
    keys = ["workbook_type", "budget_month", "market_group", "region", "currency_code", "company_group"]
    df = budget.filter(F.col("budget_amount").isNotNull() & (strip_ws("region") != ""))
    is_new = F.coalesce(strip_ws("customer_code").startswith(new_prefix), F.lit(False))
    zero = F.lit(0).cast("decimal(19,6)")
    agg = df.groupBy(*keys).agg(
        F.sum("budget_amount").alias("budget_amount_raw"),
        F.coalesce(F.sum(F.when(~is_new, F.col("budget_amount"))), zero).alias("_existing"),
        F.coalesce(F.sum(F.when(is_new, F.col("budget_amount"))), zero).alias("_new"),
        F.array_join(F.array_sort(F.collect_set("workbook_name")), "; ").alias("sources"),
    )
    agg = agg.withColumns({
        "report_k": thousands_half_up(F.col("budget_amount_raw")),
        "existing_k": thousands_half_up(F.col("_existing")),
        "new_k": thousands_half_up(F.col("_new")),
    })
    return conform(agg, ROLLUP_COLUMNS)


def phase_annual_budget(annual: DataFrame, year: int, ratios=P.PHASING_RATIOS) -> DataFrame:
    """Monthly amount = annual x that month's ratio; zero or missing ratios and annuals are skipped.

    `annual` has customer_code and annual. Ratios are a fixed twelve-element literal
    exploded per account, so the work is linear in the number of accounts.
    """
    months = F.array(*[
        F.struct(F.lit(f"{year}-{m:02d}-01").cast("date").alias("budget_month"),
                 (F.lit(None) if r is None else F.lit(str(r))).cast("decimal(3,2)").alias("ratio"))
        for m, r in enumerate(ratios, start=1)
    ])
    df = annual.filter(
        F.col("annual").isNotNull() & (F.col("annual") != 0)
        & ~F.coalesce(F.lower("customer_code").startswith("total"), F.lit(False))
    )
    df = df.select("customer_code", "annual", F.explode(months).alias("m")).select("customer_code", "annual", "m.*")
    df = df.filter(F.col("ratio").isNotNull() & (F.col("ratio") != 0))
    df = df.withColumn("monthly_amount", F.col("annual").cast("decimal(29,6)") * F.col("ratio"))
    return conform(df, PHASED_COLUMNS)


#: What identifies a budget row.
ROW_KEY = ["workbook_name", "sheet_name", "row_idx", "budget_month"]


def allocate_by_weight(rows: DataFrame, targets: DataFrame, amounts: tuple[str, ...], block: int = 500) -> DataFrame:
    """Spread each row's amounts over the customers of its (entity, region) by weight.

    `rows` are keyed by ROW_KEY. `targets` has entity, region, card_code and a
    non-negative weight. A share is amount x weight / total weight (equal shares when the
    total is 0), rounded half up to 6 decimals; the rounding remainder goes to the largest
    share of the first amount (ties: lowest code), so each row's shares add up exactly. A
    row without targets is kept whole with a null card_code.

    The amount is multiplied by the weight before it is divided, so small shares of large
    regions keep their digits. Weights count to 6 decimals and stay below 1e13.

    Rows x customers is far more than either table, so shares are never shuffled or sorted:
    a region's customers are dealt into blocks of about `block`, each row meets each block
    once, and only a block's sum and largest share are gathered to find a row's remainder.
    """
    keys = ["entity", "region"]
    w = targets.select(*keys, "card_code", F.col("weight").cast("decimal(19,6)").alias("_weight"))
    totals = w.groupBy(*keys).agg(F.sum("_weight").cast("decimal(28,6)").alias("_total"), F.count(F.lit(1)).alias("_n"))
    totals = totals.withColumn("_blocks", F.ceil(F.col("_n") / block))
    blocks = w.join(totals.select(*keys, "_blocks"), keys).groupBy(*keys, F.pmod(F.xxhash64("card_code"), "_blocks").alias("_block")).agg(
        F.collect_list(F.struct("card_code", "_weight")).alias("_targets"))
    whole = {a: F.col(a).cast("decimal(19,6)") for a in amounts}
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def share(a: str, weight: Column) -> Column:
        return F.round(F.when(F.col("_total") > 0, whole[a] * weight / F.col("_total"))
                       .otherwise(whole[a] / F.col("_n").cast("decimal(10,0)")), 6).cast("decimal(38,6)")

    def added(a: str) -> Callable[[Column, Column], Column]:
        return lambda total, t: (total + share(a, t["_weight"])).cast("decimal(38,6)")

    def met(df: DataFrame) -> DataFrame:
        every = F.explode_outer(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))
        # Few rows become very many shares, so they are dealt over all tasks, however small they are now.
        return df.withColumn("_block", every).repartition(tasks, *keys, "_block").join(blocks, [*keys, "_block"], "left")

    sized = rows.join(totals, keys, "left")
    none = F.lit(0).cast("decimal(38,6)")
    largest = F.array_min(F.transform("_targets", lambda t: F.struct((-share(amounts[0], t["_weight"])).alias("s"), t["card_code"].alias("c"))))
    sums = [F.aggregate("_targets", none, added(a)).alias(f"_s_{a}") for a in amounts]
    rest = met(sized.filter(F.col("_n").isNotNull())).select(*ROW_KEY, *amounts, largest.alias("_largest"), *sums).groupBy(*ROW_KEY).agg(
        F.min("_largest")["c"].alias("_taker"), *[(F.first(whole[a]) - F.sum(f"_s_{a}")).alias(f"_r_{a}") for a in amounts])
    parts = met(sized.join(rest, ROW_KEY, "left")).withColumn("_target", F.explode_outer("_targets")).withColumns({
        "card_code": F.col("_target.card_code"), "_weight": F.col("_target._weight")})
    remainder = {a: F.when(F.col("card_code") == F.col("_taker"), F.col(f"_r_{a}")) for a in amounts}
    parts = parts.withColumns({
        a: F.when(F.col("card_code").isNull(), whole[a]).otherwise(share(a, F.col("_weight")) + F.coalesce(remainder[a], F.lit(0)))
        .cast("decimal(38,6)") for a in amounts})
    return parts.drop("_weight", "_total", "_n", "_blocks", "_block", "_targets", "_target", "_taker", *[f"_r_{a}" for a in amounts])


def allocate_by_history(regional: DataFrame, targets: DataFrame) -> DataFrame:
    """Regional budget rows, with an `amount` each, spread over their region's customers by past revenue."""
    spread = allocate_by_weight(regional, targets, ("amount",))
    return conform(spread.withColumns({"customer_code": F.col("card_code"), "allocated_amount": F.col("amount")}), ALLOCATED_COLUMNS)


def resolve_customer(budget: DataFrame, customers: DataFrame, weak_prefix: str = P.PLACEHOLDER_PREFIX,
                     keep_columns: bool = False) -> DataFrame:
    """Resolve budget rows to customer codes: replace weak placeholder codes, then fall back to names.

    With `keep_columns`, all budget columns are kept next to resolved_code and matched_by.
    """
    df = budget.withColumn("_name", F.lower(strip_ws("customer_name")))
    weak = F.coalesce(F.col("code_norm").startswith(weak_prefix), F.lit(False))
    strong = F.when(~weak, F.col("code_norm"))
    pref = df.groupBy("entity", "_name").agg(
        F.count_distinct(strong).alias("_n_strong"), F.min(strong).alias("_strong"),
        F.count_distinct("code_norm").alias("_n_all"), F.min("code_norm").alias("_any"),
    ).select("entity", "_name", F.when(F.col("_n_strong") == 1, F.col("_strong"))
             .when(F.col("_n_all") == 1, F.col("_any")).alias("_preferred"))
    df = df.join(pref, ["entity", "_name"], "left")
    df = df.withColumn("_resolved", F.when((weak | F.col("code_norm").isNull()) & F.col("_preferred").isNotNull(),
                                           F.col("_preferred")).otherwise(F.col("code_norm")))
    known = customers.select("entity", F.col("card_code").alias("_resolved"), F.lit(True).alias("_by_code"))
    by_name = (customers.groupBy("entity", F.lower(strip_ws("card_name")).alias("_name"))
               .agg(F.count(F.lit(1)).alias("_cnt"), F.min("card_code").alias("_name_code"))
               .filter(F.col("_cnt") == 1).drop("_cnt"))
    df = df.join(known, ["entity", "_resolved"], "left").join(by_name, ["entity", "_name"], "left")
    df = df.withColumns({
        "matched_by": F.when(F.col("_by_code"), F.lit("code")).when(F.col("_name_code").isNotNull(), F.lit("name"))
        .otherwise(F.lit("none")),
        "resolved_code": F.when(F.col("_by_code"), F.col("_resolved"))
        .when(F.col("_name_code").isNotNull(), F.col("_name_code")).otherwise(F.col("_resolved")),
    })
    if keep_columns:
        return df.drop(*[c for c in df.columns if c.startswith("_")])
    return conform(df, RESOLVED_COLUMNS)


def map_unambiguous_names(budget: DataFrame, mapping: DataFrame, keep_columns: bool = False) -> DataFrame:
    """Give a regional row (no code) the customer name of its region when the region has one customer.

    With `keep_columns`, all budget columns are kept next to mapped_code.
    """
    single = (mapping.groupBy("market_group", "region")
              .agg(F.count_distinct("card_code").alias("_n"), F.min("card_code").alias("_code"),
                   F.min_by("customer_name", "card_code").alias("_mname"))
              .filter(F.col("_n") == 1).drop("_n"))
    single = single.select(F.col("market_group").alias("_mg"), F.col("region").alias("_rg"), "_code", "_mname")
    df = budget.withColumns({"_mg": strip_ws("market_group"), "_rg": strip_ws("region")})
    df = df.join(single, ["_mg", "_rg"], "left")
    regional = F.col("code_norm").isNull()
    df = df.withColumns({
        "customer_name": F.when(regional & F.col("_code").isNotNull(), F.col("_mname")).otherwise(F.col("customer_name")),
        "mapped_code": F.when(regional, F.col("_code")).otherwise(F.col("code_norm")),
    })
    if keep_columns:
        return df.drop("_mg", "_rg", "_code", "_mname")
    return conform(df, MAPPED_NAME_COLUMNS)


def link_salesperson_by_name(budget: DataFrame, salespeople: DataFrame, keep_columns: bool = False) -> DataFrame:
    """Salesperson code per budget row from the owner's name; repeated names take the lowest code."""
    lookup_ = salespeople.groupBy("entity", F.col("slp_name").alias("_name")).agg(F.min("slp_code").alias("slp_code"))
    df = budget.withColumn("_name", blank_to_null("sales_person")).join(lookup_, ["entity", "_name"], "left")
    if keep_columns:
        return df.drop("_name")
    return conform(df, LINKED_REP_COLUMNS)


def insert_missing_stubs(dim: DataFrame, budget: DataFrame, placeholder_prefix: str = P.PLACEHOLDER_PREFIX) -> DataFrame:
    """Members plus tagged stubs for budget accounts missing from them; idempotent.

    `dim` has entity, card_code, card_name and is_stub. Only real members (is_stub false)
    count as present, so re-running on the output rebuilds the same stubs, once each.
    """
    members = dim.filter(~F.col("is_stub")).select("entity", "card_code", "card_name", "is_stub")
    cand = budget.filter(F.col("code_norm").isNotNull() & ~F.col("code_norm").startswith(placeholder_prefix))
    stubs = (cand.groupBy("entity", F.col("code_norm").alias("card_code"))
             .agg(F.min(strip_ws("customer_name")).alias("card_name"))
             .join(members.select("entity", "card_code"), ["entity", "card_code"], "left_anti")
             .withColumn("is_stub", F.lit(True)))
    return conform(members.unionByName(stubs), STUB_COLUMNS)


VERSION_DIFF_COLUMNS = (
    "workbook_stem string, workbook_type string, version string, previous_version string, account string, budget_month date, "
    "previous_amount decimal(38,6), amount decimal(38,6), change decimal(38,6), status string"
)


def budget_version_diff(budget: DataFrame, skip_copies: bool = False) -> DataFrame:
    """Month-by-month change of each account's budget between consecutive versions of a workbook.

    A workbook stem is its name without the ' vN' suffix; each stem and workbook family
    is compared with itself. Versions are ordered by
    the tagged version date, then N. Copies ('(copy)' in the name) keep that mark in
    their stem, so they are compared with each other; `skip_copies` leaves them out. An
    account is the normalised code, else the lower-cased name. Each version is paired
    with its predecessor (a window over the few distinct versions of one stem), and the
    two versions' account-month totals meet in a full outer join on the pair.
    """
    from pyspark.sql import Window

    name = F.col("workbook_name")
    if skip_copies:
        budget = budget.filter(~name.contains("(copy)"))
    base = budget.withColumns({
        "workbook_stem": F.regexp_replace(name, r"\s+v\d+\b[^ (]*", ""),
        "_n": F.regexp_extract(name, r"\bv(\d+)\b", 1).try_cast("int"),
        "account": F.coalesce(F.col("code_norm"), F.lower(strip_ws("customer_name"))),
    }).withColumn("version", F.concat_ws(" v", F.col("budget_version"), F.col("_n").cast("string")))
    totals = base.groupBy("workbook_stem", "workbook_type", "version", "account", "budget_month").agg(
        F.sum("budget_amount").cast("decimal(38,6)").alias("amount"))
    versions = base.select("workbook_stem", "workbook_type", "version", "budget_version", "_n").distinct()
    w = Window.partitionBy("workbook_stem", "workbook_type").orderBy("budget_version", F.col("_n").asc_nulls_first(), "version")
    pairs = (versions.withColumn("previous_version", F.lag("version").over(w))
             .filter(F.col("previous_version").isNotNull()).select("workbook_stem", "workbook_type", "version", "previous_version"))
    cur = totals.join(pairs, ["workbook_stem", "workbook_type", "version"])
    old = (totals.withColumnRenamed("version", "previous_version").withColumnRenamed("amount", "previous_amount")
           .join(pairs, ["workbook_stem", "workbook_type", "previous_version"]))
    df = cur.join(old, ["workbook_stem", "workbook_type", "version", "previous_version", "account", "budget_month"], "full")
    zero = F.lit(0).cast("decimal(38,6)")
    df = df.withColumns({
        "change": F.coalesce("amount", zero) - F.coalesce("previous_amount", zero),
        "status": F.when(F.col("previous_amount").isNull() & F.col("amount").isNotNull(), F.lit("added"))
        .when(F.col("amount").isNull() & F.col("previous_amount").isNotNull(), F.lit("removed"))
        .when(F.coalesce("amount", zero) == F.coalesce("previous_amount", zero), F.lit("unchanged"))
        .otherwise(F.lit("changed")),
    })
    return conform(df, VERSION_DIFF_COLUMNS)
