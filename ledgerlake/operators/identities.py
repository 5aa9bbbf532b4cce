"""Accounts that are probably the same business: similar names, joined through rare words, then grouped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import conform
from ..session import cut_lineage

IDENTITY_COLUMNS = "entity string, card_code string, golden_id string, members bigint"


def account() -> Column:
    return F.struct("entity", "card_code")


def words_of(name: str) -> Column:
    """The different runs of letters and digits of a lower-cased name, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(F.col(name)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))


def similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different word lists of one `place` whose shared words are at least `threshold` of all their words.

    `names` has `place` and `words`, one row for each list. Two lists that similar share a
    word among the rarest few of each (all but the last ceil(threshold * size) - 1, from
    rare to frequent), so only lists with such a word in common are compared.
    """
    each = names.select("place", "words", F.explode("words").alias("word"))
    counts = each.groupBy("place", "word").agg(F.count("*").alias("n"))
    rare = each.join(counts, ["place", "word"]).groupBy("place", "words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("by_count"))
    # The small margin keeps rounding of threshold * size from cutting off a word too many.
    kept = F.size("words") - F.ceil(F.size("words") * F.lit(threshold) - 1e-9) + 1
    keys = rare.select("place", "words", F.explode(F.slice("by_count.word", F.lit(1), kept.cast("int"))).alias("word"))
    a, b = keys.alias("a"), keys.alias("b")
    near = F.least(F.size("a.words"), F.size("b.words")) >= F.greatest(F.size("a.words"), F.size("b.words")) * F.lit(threshold) - 1e-9
    pairs = a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.word") == F.col("b.word")) & (F.col("a.words") < F.col("b.words")) & near)
    return with_similarity(pairs.select("a.place", F.col("a.words").alias("words_a"), F.col("b.words").alias("words_b")).distinct(), threshold)


def with_similarity(pairs: DataFrame, threshold: float) -> DataFrame:
    """Add `shared` words and `similarity` of `words_a` and `words_b`, and keep pairs that reach the threshold."""
    pairs = pairs.withColumn("shared", F.array_intersect("words_a", "words_b"))
    pairs = pairs.withColumn("similarity", F.size("shared") / F.size(F.array_union("words_a", "words_b")))
    return pairs.filter(F.col("similarity") >= threshold)


def matched_accounts(customers: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Pairs of accounts that match: `a`, `b` (entity and code), `shared` words and `similarity`.

    Accounts match by similar names if they share their code or their country. Accounts of
    a country with the same words are matched with the least of them only, and that one
    with the least account of each similar name, so a name that thousands of accounts bear
    doesn't bring all their pairs.
    """
    named = customers.select(account().alias("account"), "card_code", F.col("bill_to_country").alias("place"), words_of("card_name").alias("words")).filter(F.size("words") > 0)
    named = cut_lineage(named)
    placed = named.filter(F.col("place").isNotNull())
    first = placed.groupBy("place", "words").agg(F.min("account").alias("first"))
    same = placed.join(first, ["place", "words"]).filter("account != first").select(
        F.col("first").alias("a"), F.col("account").alias("b"), F.col("words").alias("shared"), F.lit(1.0).alias("similarity"))
    near = similar_names(first.select("place", "words"), threshold)
    near = near.join(first.select("place", F.col("words").alias("words_a"), F.col("first").alias("a")), ["place", "words_a"]).join(
        first.select("place", F.col("words").alias("words_b"), F.col("first").alias("b")), ["place", "words_b"])
    # A code occurs once in an entity at most, so these groups are as small as the number of entities.
    a, b = named.alias("a"), named.alias("b")
    coded = a.join(b, (F.col("a.card_code") == F.col("b.card_code")) & (F.col("a.account") < F.col("b.account")))
    coded = with_similarity(coded.select(F.col("a.account").alias("a"), F.col("b.account").alias("b"), F.col("a.words").alias("words_a"), F.col("b.words").alias("words_b")), threshold)
    columns = ["a", "b", "shared", "similarity"]
    return same.select(columns).unionByName(near.select(columns)).unionByName(coded.select(columns)).dropDuplicates(["a", "b"])


def least_members(links: DataFrame) -> DataFrame:
    """`node` and the `least` node that it reaches over the links (`a`, `b`), for each linked node but the least ones.

    Links are turned in two ways, again and again, until each node has one link, to the
    least of its group: a node's greater neighbours are linked to its least one, then its
    lesser neighbours are. The number of links never grows, and a long chain shortens
    by a constant factor in each pass.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while True:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        turned = cut_lineage(up.join(least, "a").select(F.inline(down)).filter("a != b").distinct())
        if turned.exceptAll(links).isEmpty() and links.exceptAll(turned).isEmpty():
            return turned.select(F.col("a").alias("node"), F.col("b").alias("least"))
        links = turned


def link_customer_identities(customers: DataFrame, matches: DataFrame) -> DataFrame:
    """One golden id for all accounts that matches connect, with the number of members."""
    groups = least_members(matches.select("a", "b")).select(F.col("node.entity").alias("entity"), F.col("node.card_code").alias("card_code"), "least")
    named = customers.select("entity", "card_code").join(groups, ["entity", "card_code"], "left").withColumn("least", F.coalesce("least", account()))
    sizes = named.groupBy("least").agg(F.count("*").alias("members"))
    return conform(named.join(sizes, "least").withColumn("golden_id", F.concat_ws("|", "least.entity", "least.card_code")), IDENTITY_COLUMNS)


OVERVIEW_COLUMNS = (
    "golden_id string, accounts bigint, entities bigint, owner string, revenue_2025 decimal(38,8), revenue_2026 decimal(38,8), "
    "budget_2026 decimal(38,6), last_purchase date"
)


def account_overview(groups: DataFrame, fact: DataFrame, budget: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per business: its accounts, owner, revenue of 2025 and 2026, budget of 2026 and last purchase.

    `groups` has entity, card_code and golden_id; `budget` entity, resolved_code,
    budget_month and amount_eur; `owners` entity, card_code and owner. The business's
    owner is that of its account with most revenue. Sales and budget are summed per
    account before they meet, so neither multiplies the other.
    """
    account = ["entity", "card_code"]
    year, purchase = F.year("doc_date"), (F.col("doc_type") == "Invoice") & (F.col("revenue_eur") > 0)
    sales = fact.groupBy(*account).agg(
        F.sum(F.when(year == 2025, F.col("revenue_eur"))).alias("revenue_2025"), F.sum(F.when(year == 2026, F.col("revenue_eur"))).alias("revenue_2026"),
        F.max(F.when(purchase, F.col("doc_date"))).alias("last_purchase"))
    planned = budget.filter(F.year("budget_month") == 2026).groupBy("entity", F.col("resolved_code").alias("card_code")).agg(F.sum("amount_eur").alias("budget_2026"))
    rows = groups.join(sales, account, "left").join(planned, account, "left").join(owners, account, "left")
    rows = rows.fillna({"owner": "Unassigned"}).withColumns({c: F.coalesce(c, F.lit(0)) for c in ("revenue_2025", "revenue_2026", "budget_2026")})
    return conform(rows.groupBy("golden_id").agg(
        F.count("*").alias("accounts"), F.count_distinct("entity").alias("entities"),
        F.min(F.struct(-(F.col("revenue_2025") + F.col("revenue_2026")), *account, "owner"))["owner"].alias("owner"),
        *[F.sum(c).alias(c) for c in ("revenue_2025", "revenue_2026", "budget_2026")], F.max("last_purchase").alias("last_purchase")), OVERVIEW_COLUMNS)
