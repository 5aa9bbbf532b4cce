"""What changed between snapshots: versions of customers and restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import conform, month_start
from .silver import SALES_LINE_KEY, clean_customer_master
from .star import actual_rate

VERSION_COLUMNS = (
    "entity string, card_code string, version int, card_name string, group_name string, bill_to_country string, "
    "territory_id int, slp_code int, is_active string, valid_from date, valid_to date, is_current boolean"
)
RESTATEMENT_COLUMNS = (
    "entity string, month date, reported_eur decimal(38,8), current_eur decimal(38,8), restated_eur decimal(38,8), "
    "lines bigint, changed_lines bigint"
)
TRACKED = ["card_name", "group_name", "bill_to_country", "territory_id", "slp_code", "is_active"]


def customer_versions(raw: DataFrame) -> DataFrame:
    """Periods in which a customer's tracked attributes stayed the same over successive snapshots.

    A version runs until the day before the next one begins. Snapshots without the
    customer are passed over; going back to earlier values begins a new version.
    """
    dated = Window.partitionBy("entity", "card_code").orderBy("snapshot_date")
    rows = clean_customer_master(raw, per_snapshot=True).withColumn("_now", F.struct(*TRACKED))
    rows = rows.withColumn("_before", F.lag("_now").over(dated))
    starts = rows.filter(F.col("_before").isNull() | ~F.col("_now").eqNullSafe(F.col("_before")))
    following = F.lead("snapshot_date").over(dated)
    return conform(starts.withColumns({
        "version": F.row_number().over(dated), "valid_from": F.col("snapshot_date"),
        "valid_to": F.date_sub(following, 1), "is_current": following.isNull()}), VERSION_COLUMNS)


def revenue_restatements(sales_lines: DataFrame) -> DataFrame:
    """Revenue per entity and month as first reported and as it stands now, with the lines that changed.

    One aggregate finds the first and the last version of each line; each counts in the
    month of its own document date. Lines without a full key have no versions and are left out.
    """
    keyed = sales_lines.dropna(subset=SALES_LINE_KEY)
    amount = F.coalesce("net_revenue", F.lit(0).cast("decimal(19,6)")).alias("amount")
    version = F.struct("snapshot_date", (F.col("feed") == "daily").alias("daily"), "source_file", "file_row", month_start("doc_date").alias("month"), amount)
    lines = keyed.groupBy(*SALES_LINE_KEY).agg(F.min(version).alias("first"), F.max(version).alias("last"))
    changed = ~(F.col("first.amount").eqNullSafe(F.col("last.amount")) & F.col("first.month").eqNullSafe(F.col("last.month")))
    none = F.lit(0).cast("decimal(19,6)")
    sides = F.array(
        F.struct(F.col("first.month").alias("month"), F.col("first.amount").alias("reported"), none.alias("current"), F.lit(0).alias("line"), F.lit(0).alias("changed")),
        F.struct(F.col("last.month").alias("month"), none.alias("reported"), F.col("last.amount").alias("current"), F.lit(1).alias("line"), changed.cast("int").alias("changed")))
    months = lines.select("entity", F.inline(sides)).groupBy("entity", "month").agg(*[F.sum(c).alias(c) for c in ("reported", "current", "line", "changed")])
    _, rate = actual_rate("entity")
    return conform(months.withColumns({
        "reported_eur": F.col("reported") * rate, "current_eur": F.col("current") * rate, "lines": F.col("line"), "changed_lines": F.col("changed"),
        "restated_eur": (F.col("current") - F.col("reported")) * rate}), RESTATEMENT_COLUMNS)


