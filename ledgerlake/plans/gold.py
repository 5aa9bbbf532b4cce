"""Gold build: customer and salesperson dimensions, the budget fact and the published star schema.

Each job takes (spark, data_dir) and returns a DataFrame. The hierarchy jobs show one
step of the customer dimension each, so a data team can inspect what every rule stage
did; `publish_star_schema` runs the whole build and writes all six tables together.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.columns import conform
from ..operators import customers as C
from ..operators import fact_budget as FB
from ..operators import salespeople as R
from ..session import cut_lineage, fresh_dir
from ..sources.sinks import publish_gold
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "classify_customers",
    "overlay_customer_mapping",
    "assign_company_group",
    "apply_hierarchy_rules",
    "append_budget_only_customers",
    "build_dim_customer",
    "enrich_salespeople",
    "merge_territory_sources",
    "build_dim_salesperson",
    "backfill_attributes",
    "split_channel_budget",
    "build_fact_budget",
    "publish_star_schema",
)


class Gold(Lake):
    """The lake's tables plus the gold dimensions, all lazy."""

    @cached_property
    def overrides(self) -> DataFrame:
        return C.overrides_frame(self.spark)

    @cached_property
    def hierarchy(self) -> DataFrame:
        return C.hierarchy_of(self.customers, self.mapping, self.overrides)

    @cached_property
    def territories(self) -> DataFrame:
        return R.merge_territory_sources([
            ("explicit", R.explicit_territories(self.spark)),
            ("customers", R.territories_from_customers(self.customers)),
        ])

    @cached_property
    def dim_salesperson(self) -> DataFrame:
        enriched = R.enrich_salespeople(self.salespeople)
        return R.build_dim_salesperson(enriched, self.territories, R.sub_regions_by_name(self.table("budget_detail")))

    @cached_property
    def dim_customer(self) -> DataFrame:
        reps = self.dim_salesperson.select("entity", "slp_code", "sub_region")
        return C.build_dim_customer(self.customers, self.mapping, self.overrides, self.budget, reps)

    def basis_revenue(self, year: int = P.BASIS_YEAR) -> DataFrame:
        """Euro revenue per customer in the basis year, as the sales fact counts it.

        Computed from the merged history without the fact's product and salesperson
        joins: only the intercompany exclusion and the euro rate change revenue.
        """
        from ..functions.columns import strip_ws
        from ..operators import star as G

        lines = self.merged_sales.filter(F.year("doc_date") == year).withColumn("card_code", strip_ws("card_code"))
        intercompany = self.customers.filter(F.lower("card_name").contains("intercompany")).select("entity", "card_code")
        lines = lines.join(intercompany, ["entity", "card_code"], "left_anti")
        _, rate = G.actual_rate("entity")
        revenue = F.coalesce(F.col("net_revenue"), F.lit(0).cast("decimal(19,6)")) * rate
        return lines.groupBy("entity", "card_code").agg(F.sum(revenue).alias("revenue"))

    @cached_property
    def fact_budget(self) -> DataFrame:
        """The budget fact against checkpointed dimensions, so its plan does not repeat their lineage."""
        reps = cut_lineage(self.dim_salesperson)
        customers = cut_lineage(C.build_dim_customer(self.customers, self.mapping, self.overrides, self.budget,
                                                     reps.select("entity", "slp_code", "sub_region")))
        return FB.build_fact_budget(self.budget, customers, reps, self.customers, self.salespeople, self.mapping,
                                    self.basis_revenue())


def classify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market group, region, channel and company of each current customer from the rule cascade."""
    return conform(C.classify_customers(Gold(spark, data_dir).customers), C.CLASSIFIED_COLUMNS)


def overlay_customer_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-derived attributes overlaid with mapping-sheet values and per-account overrides."""
    g = Gold(spark, data_dir)
    df = C.overlay_customer_mapping(C.classify_customers(g.customers), g.mapping, g.overrides)
    return conform(df, C.OVERLAID_COLUMNS)


def assign_company_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company group of each customer: explicit mapping, online channel, distributor region, default."""
    g = Gold(spark, data_dir)
    df = C.overlay_customer_mapping(C.classify_customers(g.customers), g.mapping, g.overrides)
    return conform(C.assign_company_group(df), C.COMPANY_GROUP_COLUMNS)


def apply_hierarchy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer hierarchy after the ordered account, pattern, channel and region corrections."""
    return conform(Gold(spark, data_dir).hierarchy, C.HIERARCHY_RULE_COLUMNS)


def append_budget_only_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer members plus those found only in the budget, with attributes from their budget rows."""
    g = Gold(spark, data_dir)
    members = conform(g.hierarchy.withColumn("member_type", F.lit("master")), C.MEMBER_COLUMNS)
    extra = conform(C.budget_only_customers(g.budget, members), C.MEMBER_COLUMNS)
    return members.unionByName(extra)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension: keyed, classified, corrected, with budget-only members and sub-regions."""
    return Gold(spark, data_dir).dim_customer


def enrich_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salesperson with market group, region and channel of their organisation and a display name."""
    return conform(R.enrich_salespeople(Lake(spark, data_dir).salespeople), R.ENRICHED_COLUMNS)


def merge_territory_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One territory per salesperson from the explicit assignments, then their customers' territories."""
    return Gold(spark, data_dir).territories


def build_dim_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salesperson dimension with territories, markets, sub-regions and display names."""
    return Gold(spark, data_dir).dim_salesperson


def backfill_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget rows with missing market, region, channel and sub-region filled from the dimensions."""
    from ..operators import budget as B

    g = Gold(spark, data_dir)
    df = B.resolve_customer(g.budget, g.customers, keep_columns=True)
    df = B.link_salesperson_by_name(df, g.salespeople, keep_columns=True)
    df = df.withColumn("customer_code", F.col("resolved_code"))
    return conform(FB.backfill_attributes(df, g.dim_customer, g.dim_salesperson), FB.BACKFILL_COLUMNS)


def split_channel_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled 'other accounts' budget labels split equally over the accounts of their region and channel."""
    g = Gold(spark, data_dir)
    accounts = g.hierarchy.select("entity", "card_code", "region", "channel")
    return FB.split_channel_budget(g.budget, accounts)


def build_fact_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget fact: resolved, linked, backfilled, allocated and keyed, in native and euro amounts."""
    return Gold(spark, data_dir).fact_budget


STAR_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_salesperson", "fact_sales", "fact_budget")


def publish_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build all six star-schema tables in order, publish them below `root` and report their row counts.

    Dimensions and the sales fact are written first and read back; the budget fact is
    built against the written tables, so the sales history is merged once. `root` defaults to a fresh folder below the session's checkpoint
    folder.
    """
    from ..operators import star as G

    g = Gold(spark, data_dir)
    root = root or fresh_dir(spark, "gold")
    dims = publish_gold(spark, {
        "dim_customer": g.dim_customer,
        "dim_product": g.dim_product,
        "dim_salesperson": g.dim_salesperson,
    }, root)
    facts = publish_gold(spark, {"fact_sales": g.fact_sales}, root)
    revenue = (facts["fact_sales"].filter(F.year("doc_date") == P.BASIS_YEAR)
               .groupBy("entity", "card_code").agg(F.sum("revenue_eur").alias("revenue")))
    facts |= publish_gold(spark, {
        "fact_budget": FB.build_fact_budget(g.budget, dims["dim_customer"], dims["dim_salesperson"],
                                            g.customers, g.salespeople, g.mapping, revenue),
    }, root)
    dates = facts["fact_sales"].select(F.col("doc_date").alias("d")).unionByName(
        facts["fact_budget"].select(F.col("budget_month").alias("d")))
    tables = {**dims, **facts, **publish_gold(spark, {"dim_date": G.build_dim_date(dates)}, root)}
    counts = None
    for name in STAR_TABLES:
        part = tables[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows",
                                                                        F.lit(f"{root}/{name}").alias("path"))
        counts = part if counts is None else counts.unionByName(part)
    return counts
