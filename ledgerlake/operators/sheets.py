"""Operators over the cell table of planning workbooks.

The cell table has one row per non-empty spreadsheet cell: workbook, sheet, sheet_idx,
row_idx, col_idx, text, number, date (row_idx and col_idx are null for a sheet with no
cells). Every operator here is keyed by (workbook, sheet): per-sheet facts such as the
header row or the month columns are small aggregates that are joined back to the
cells on equality keys, so the work shuffles on the sheet key and spreads across
tasks as the number of workbooks grows. No sheet is ever gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import conform

SHEET = ["workbook", "sheet"]
ROW = ["workbook", "sheet", "row_idx"]

# Header row search: rows scanned, bonus for a customer-key heading, bonus for a year-like value.
HEADER_SCAN_ROWS = 30
HEADER_KEY_TOKENS = ("customer code", "customer no")
HEADER_KEY_BONUS = 50
HEADER_YEAR_PREFIX = "202"
HEADER_YEAR_BONUS = 3

# Month row search: anchor word, minimum date cells, earliest plausible year, months kept.
MONTH_ANCHOR = "budget"
MONTH_MIN_DATES = 3
MONTH_MIN_YEAR = 2000
MONTH_MAX_COLUMNS = 12

# Summary-sheet lines: label to line name, the label that ends the plan block, the scale.
SUMMARY_SHEET = "Summary"
SUMMARY_LINES = {
    "existing business": "existing",
    "new business": "new",
    "online": "online",
    "total net sales": "total",
}
SUMMARY_STOP_LABEL = "memo: prior year"
SUMMARY_COMPONENTS = ("existing business", "new business")
THOUSAND = 1000

DEFINITIONS_SHEET = "Definitions"


# ---------------------------------------------------------------- cell values

def is_nonempty() -> Column:
    """Non-blank trimmed text, or a number, or a date."""
    return F.coalesce(F.trim("text") != "", F.lit(False)) | F.col("number").isNotNull() | F.col("date").isNotNull()


def value_text() -> Column:
    """Trimmed lower-cased text, else the ISO form of the date."""
    return F.coalesce(F.lower(F.trim("text")), F.date_format("date", "yyyy-MM-dd"))


def number_text(c: Column) -> Column:
    """Shortest round-trip decimal of a double; integer values print without a point."""
    whole = F.when(c == F.floor(c), c.try_cast("bigint").cast("string"))
    frac = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    return F.coalesce(whole, frac, c.cast("string"))


def cell_value() -> Column:
    """A cell as text: text as is, a date in ISO form, a number as its decimal."""
    return (F.when(F.coalesce(F.trim("text") != "", F.lit(False)), F.col("text"))
            .when(F.col("date").isNotNull(), F.date_format("date", "yyyy-MM-dd"))
            .when(F.col("number").isNotNull(), number_text(F.col("number"))))


def sheet_list(cells: DataFrame) -> DataFrame:
    """Every (workbook, sheet) with its sheet_idx, empty sheets included."""
    return cells.groupBy(*SHEET).agg(F.min("sheet_idx").alias("sheet_idx"))


# ---------------------------------------------------------------- workbook catalogue

def catalog_workbooks(cells: DataFrame) -> DataFrame:
    """Per workbook: its sheets in sheet order, their count and the workbook type."""
    per_sheet = cells.groupBy(*SHEET).agg(
        F.min("sheet_idx").alias("sheet_idx"),
        F.max(F.col("row_idx").isNotNull()).alias("has_cells"),
    )
    other = ~F.col("sheet").isin(SUMMARY_SHEET, DEFINITIONS_SHEET) & F.col("has_cells")
    wb = per_sheet.groupBy("workbook").agg(
        F.array_sort(F.collect_list(F.struct("sheet_idx", "sheet"))).alias("ordered"),
        F.max(F.col("sheet") == SUMMARY_SHEET).alias("has_summary"),
        F.max(other).alias("has_other"),
    )
    sheets = F.transform("ordered", lambda s: s["sheet"])
    kind = (F.when(F.lower("workbook").contains("online"), "online")
            .when(F.col("has_summary") & F.col("has_other"), "regional_accounts")
            .otherwise("unknown"))
    return wb.select("workbook", sheets.alias("sheets"), F.size(sheets).alias("sheet_count"),
                     kind.alias("workbook_type"))


VERSION_PATTERN = r"(20\d{2})[._-](\d{2})[._-](\d{2})|(20\d{2})(\d{2})(\d{2})"


def budget_version(c: Column) -> Column:
    """The leftmost version date token of a file name as yyyy.mm.dd, null when none."""
    parts = [F.concat(F.regexp_extract(c, VERSION_PATTERN, i), F.regexp_extract(c, VERSION_PATTERN, i + 3))
             for i in (1, 2, 3)]
    return F.when(c.rlike(VERSION_PATTERN), F.concat_ws(".", *parts))


def tag_budget_version(cells: DataFrame) -> DataFrame:
    return cells.select("workbook").distinct().select("workbook", budget_version(F.col("workbook")).alias("budget_version"))


# ---------------------------------------------------------------- sheet layout

def detect_header_rows(cells: DataFrame) -> DataFrame:
    """Best-scoring row among the first rows of each sheet, least row on ties."""
    vt = value_text()
    key_hit = F.lit(False)
    for token in HEADER_KEY_TOKENS:
        key_hit = key_hit | F.coalesce(vt.contains(token), F.lit(False))
    year_hit = F.coalesce(vt.startswith(HEADER_YEAR_PREFIX), F.lit(False))
    rows = (cells.where(F.col("row_idx") < HEADER_SCAN_ROWS)
            .groupBy(*ROW)
            .agg(F.sum(is_nonempty().cast("int")).alias("cells"),
                 F.max(key_hit).alias("key_hit"), F.max(year_hit).alias("year_hit")))
    score = (F.col("cells") + F.when(F.col("key_hit"), HEADER_KEY_BONUS).otherwise(0)
             + F.when(F.col("year_hit"), HEADER_YEAR_BONUS).otherwise(0)).cast("int")
    w = Window.partitionBy(*SHEET).orderBy(F.col("score").desc(), F.col("row_idx").asc())
    return (rows.withColumn("score", score)
            .withColumn("rank", F.row_number().over(w)).where("rank = 1")
            .select(*SHEET, F.col("row_idx").alias("header_row"), "score"))


def profile_sheets(cells: DataFrame) -> DataFrame:
    headers = detect_header_rows(cells)
    filled = cells.where(is_nonempty()).join(headers, SHEET, "left")
    stats = filled.groupBy(*SHEET).agg(
        F.countDistinct("row_idx").alias("nonempty_rows"),
        F.countDistinct("col_idx").alias("nonempty_cols"),
        F.countDistinct(F.when(F.col("row_idx") > F.col("header_row"), F.col("row_idx"))).alias("data_rows"),
    )
    return (sheet_list(cells).join(headers, SHEET, "left").join(stats, SHEET, "left")
            .select(*SHEET, "header_row",
                    *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("nonempty_rows", "nonempty_cols", "data_rows")]))


def detect_month_columns(cells: DataFrame) -> DataFrame:
    """Columns of the sheet's month-date row mapped to month starts (first 12 distinct months)."""
    dates = cells.where(F.year("date") >= MONTH_MIN_YEAR)
    candidates = dates.groupBy(*ROW).count().where(F.col("count") >= MONTH_MIN_DATES).drop("count")
    anchors = (cells.where(F.lower("text").contains(MONTH_ANCHOR)).select(*ROW).distinct()
               .withColumn("row_idx", F.explode(F.sequence(F.col("row_idx"), F.col("row_idx") + 2)))
               .distinct().withColumn("anchored", F.lit(True)))
    chosen = (candidates.join(anchors, ROW, "left")
              .groupBy(*SHEET)
              .agg(F.coalesce(F.min(F.when(F.col("anchored"), F.col("row_idx"))), F.min("row_idx")).alias("date_row")))
    cols = (cells.where(F.col("date").isNotNull())
            .join(chosen, SHEET).where(F.col("row_idx") == F.col("date_row"))
            .select(*SHEET, "date_row", "col_idx", F.trunc("date", "month").alias("month")))
    first_of_month = Window.partitionBy(*SHEET, "month").orderBy("col_idx")
    in_order = Window.partitionBy(*SHEET).orderBy("col_idx")
    return (cols.withColumn("k", F.row_number().over(first_of_month)).where("k = 1")
            .withColumn("n", F.row_number().over(in_order)).where(F.col("n") <= MONTH_MAX_COLUMNS)
            .select(*SHEET, "date_row", "col_idx", "month"))


def header_cells(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Cells of each sheet's header row with their lower-cased trimmed heading text."""
    headers = detect_header_rows(cells) if headers is None else headers
    return (cells.join(headers.select(*SHEET, "header_row"), SHEET)
            .where(F.col("row_idx") == F.col("header_row"))
            .select(*SHEET, "col_idx", "text", "date", F.lower(F.trim("text")).alias("heading_lc")))


def column_headings(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Per sheet column of the header row: a normalised, unique heading.

    A heading that the sheet already has takes the least free suffix from '_2' on.
    """
    hc = header_cells(cells, headers)
    slug = F.regexp_replace(F.regexp_replace(F.lower("text"), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    base = (F.when(F.coalesce(slug, F.lit("")) != "", slug)
            .when(F.col("date").isNotNull(), F.date_format("date", "yyyy-MM-dd"))
            .otherwise(F.format_string("col_%02d", F.col("col_idx"))))
    names = hc.withColumn("base", base).groupBy(*SHEET).agg(F.array_sort(F.collect_list(F.struct("col_idx", "base"))).alias("cols"))

    def with_next(taken: Column, col: Column) -> Column:
        suffixed = F.transform(F.sequence(F.lit(2), F.size(taken) + 2), lambda k: F.concat(col["base"], F.lit("_"), k.cast("string")))
        free = F.when(~F.array_contains(taken, col["base"]), col["base"]).otherwise(F.array_except(suffixed, taken)[0])
        return F.array_append(taken, free)

    headings = F.aggregate("cols", F.array().cast("array<string>"), with_next)
    return (names.select(*SHEET, F.explode(F.arrays_zip(F.col("cols.col_idx").alias("col_idx"), headings.alias("heading"))).alias("c"))
            .select(*SHEET, "c.*"))


def sheet_records(cells: DataFrame) -> DataFrame:
    """Each row below the header as a heading → value map, empty cells left out."""
    headers = detect_header_rows(cells)
    headings = column_headings(cells, headers)
    body = (cells.join(headers.select(*SHEET, "header_row"), SHEET)
            .where(F.col("row_idx") > F.col("header_row")))
    rows = body.where(is_nonempty()).select(*ROW).distinct()
    entries = (body.where(is_nonempty()).join(headings, SHEET + ["col_idx"])
               .groupBy(*ROW)
               .agg(F.map_from_entries(F.collect_list(F.struct("heading", cell_value()))).alias("record")))
    return (rows.join(entries, ROW, "left")
            .select(*ROW, F.coalesce("record", F.create_map().cast("map<string,string>")).alias("record")))


def rows_to_json(cells: DataFrame) -> DataFrame:
    """Definition-sheet records as compact JSON objects with sorted keys."""
    recs = sheet_records(cells.where(F.col("sheet") == DEFINITIONS_SHEET))
    ordered = F.map_from_entries(F.array_sort(F.map_entries("record")))
    return recs.select(*ROW, F.to_json(ordered).alias("payload"))


def extract_lookup_tables(cells: DataFrame) -> DataFrame:
    recs = sheet_records(cells.where(F.col("sheet") == DEFINITIONS_SHEET))
    pairs = recs.select(F.try_element_at("record", F.lit("cluster")).alias("cluster"),
                        F.try_element_at("record", F.lit("definition")).alias("definition"))
    return pairs.where(F.col("cluster").isNotNull() | F.col("definition").isNotNull()).distinct()


# ---------------------------------------------------------------- account sheets

# Columns of an account sheet read by role, matched on trimmed lower-cased heading text.
ACCOUNT_COLUMNS = {
    "customer code": "code",
    "customer name": "name",
    "region": "region",
    "sales person": "sales_person",
    "active?": "active",
    "prior actual": "prior_actual",
    "annual budget": "annual_budget",
}
PLACEHOLDER_PATTERN = r"^NKD([0-9]{2})"


def account_sheet(c: Column) -> Column:
    lc = F.lower(c)
    return ~lc.contains("summary") & ~lc.contains("definition")


def role_columns(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """(workbook, sheet, col_idx, role) for the headed columns of account sheets; first column per role."""
    hc = header_cells(cells.where(account_sheet(F.col("sheet"))), headers)
    roles = F.create_map(*[x for kv in ACCOUNT_COLUMNS.items() for x in map(F.lit, kv)])
    return (hc.withColumn("role", roles[F.col("heading_lc")]).where(F.col("role").isNotNull())
            .groupBy(*SHEET, "role").agg(F.min("col_idx").alias("col_idx")))


def account_row_cells(cells: DataFrame, plan_year: int) -> DataFrame:
    """One row per data row of an account sheet, its role cells pivoted into columns.

    Columns: the row key, sheet_idx, customer_code, customer_name, kind and, per role,
    the trimmed text (`<role>_text`) and number (`<role>_num`). Only account and
    placeholder rows are kept.
    """
    headers = detect_header_rows(cells)
    roles = role_columns(cells, headers)
    present = roles.groupBy(*SHEET).agg(F.collect_set("role").alias("roles"))
    usable = present.where(F.array_contains("roles", "code") & F.array_contains("roles", "name")).select(*SHEET)
    body = (cells.join(headers.select(*SHEET, "header_row"), SHEET)
            .where(F.col("row_idx") > F.col("header_row"))
            .join(roles, SHEET + ["col_idx"]).join(usable, SHEET, "left_semi"))
    aggs = []
    for role in ACCOUNT_COLUMNS.values():
        hit = F.col("role") == role
        aggs.append(F.max(F.when(hit, F.nullif(F.trim("text"), F.lit("")))).alias(f"{role}_text"))
        aggs.append(F.max(F.when(hit, F.col("number"))).alias(f"{role}_num"))
    pivot = body.groupBy(*ROW).agg(F.min("sheet_idx").alias("sheet_idx"), *aggs)
    digits = F.when(F.col("code_text").rlike(r"^[0-9]+\z"), F.col("code_text"))
    whole = F.when(F.col("code_num") == F.floor("code_num"), F.col("code_num").try_cast("bigint").cast("string"))
    code = F.coalesce(whole, digits)
    yy = F.regexp_extract(F.coalesce("code_text", F.lit("")), PLACEHOLDER_PATTERN, 1)
    year = F.when(yy != "", F.lit(2000) + yy.cast("int"))
    kind = (F.when(code.isNotNull() & ~F.coalesce(F.lower("name_text").startswith("total"), F.lit(False)), "account")
            .when(year == plan_year - 1, "new_prior_year")
            .when(year == plan_year, "new_plan_year"))
    customer = F.when(kind == "account", code).otherwise(F.col("code_text"))
    return (pivot.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .withColumn("customer_code", customer).withColumn("customer_name", F.col("name_text")))


def select_account_rows(cells: DataFrame, plan_year: int) -> DataFrame:
    return account_row_cells(cells, plan_year).select(*ROW, "customer_code", "customer_name", "kind")


def unpivot_monthly_budget(cells: DataFrame, plan_year: int) -> DataFrame:
    """One amount per account row and month column; only numeric cells count."""
    rows = account_row_cells(cells, plan_year)
    months = detect_month_columns(cells).select(*SHEET, "col_idx", F.col("month").alias("budget_month"))
    amounts = (cells.where(F.col("number").isNotNull())
               .join(months, SHEET + ["col_idx"])
               .select(*ROW, "budget_month", F.col("number").alias("amount")))
    return (rows.join(amounts, ROW)
            .select(*ROW, "customer_code", "kind", "budget_month", "amount",
                    F.coalesce(F.col("region_text"), F.col("sheet")).alias("region"),
                    F.col("sales_person_text").alias("sales_person")))


def crossfoot_check(cells: DataFrame, plan_year: int) -> DataFrame:
    """Month sum minus stated annual budget per account row."""
    rows = account_row_cells(cells, plan_year).where(F.col("kind") == "account")
    sums = unpivot_monthly_budget(cells, plan_year).groupBy(*ROW).agg(F.sum("amount").alias("months_sum"))
    return (rows.join(sums, ROW, "left")
            .select(*ROW, F.coalesce("months_sum", F.lit(0.0)).alias("months_sum"),
                    F.col("annual_budget_num").alias("annual"))
            .withColumn("diff", F.col("months_sum") - F.col("annual")))


def budget_customer_snapshot(cells: DataFrame, plan_year: int) -> DataFrame:
    """Planning attributes per budgeted account; the last row in workbook order wins."""
    rows = account_row_cells(cells, plan_year).where(F.col("kind") == "account")
    w = Window.partitionBy("customer_code").orderBy(F.col("workbook").desc(), F.col("sheet_idx").desc(),
                                                    F.col("row_idx").desc())
    return (rows.withColumn("k", F.row_number().over(w)).where("k = 1")
            .select("customer_code", "workbook", "customer_name",
                    F.col("sales_person_text").alias("sales_person"), F.col("active_text").alias("active"),
                    F.col("prior_actual_num").alias("prior_actual"), F.col("annual_budget_num").alias("annual_budget")))


# ---------------------------------------------------------------- summary sheets

def summary_lines(cells: DataFrame) -> DataFrame:
    """Labelled rows of summary sheets above the prior-year memo: (workbook, sheet, row_idx, label).

    A label that repeats keeps its upper row only.
    """
    summary = cells.where(F.col("sheet") == SUMMARY_SHEET)
    label = F.lower(F.trim(F.regexp_replace("text", r"\s+", " ")))
    labels = summary.where(F.col("col_idx") == 1).select(*ROW, label.alias("label")).where(F.col("label").isNotNull())
    stop = (labels.where(F.col("label") == SUMMARY_STOP_LABEL).groupBy(*SHEET)
            .agg(F.min("row_idx").alias("stop_row")))
    above = (labels.join(stop, SHEET, "left")
             .where(F.col("stop_row").isNull() | (F.col("row_idx") < F.col("stop_row"))))
    return above.groupBy(*SHEET, "label").agg(F.min("row_idx").alias("row_idx")).select(*ROW, "label")


def summary_values(cells: DataFrame) -> DataFrame:
    """Numbers of summary lines in the month columns: (workbook, sheet, row_idx, label, budget_month, number)."""
    summary = cells.where(F.col("sheet") == SUMMARY_SHEET)
    months = detect_month_columns(summary).select(*SHEET, "col_idx", F.col("month").alias("budget_month"))
    nums = summary.where(F.col("number").isNotNull()).join(months, SHEET + ["col_idx"])
    return summary_lines(cells).join(nums.select(*ROW, "budget_month", "number"), ROW)


def extract_labelled_rows(cells: DataFrame) -> DataFrame:
    """Mapped summary lines per month in whole units (thousands scaled up, half away from zero)."""
    line = F.create_map(*[x for kv in SUMMARY_LINES.items() for x in map(F.lit, kv)])
    vals = summary_values(cells).withColumn("line", line[F.col("label")]).where(F.col("line").isNotNull())
    amount = F.round(F.col("number").cast("decimal(38,10)") * THOUSAND, 0).cast("decimal(38,0)")
    return vals.select("workbook", "line", "budget_month", amount.alias("amount"))


def sum_component_rows(cells: DataFrame) -> DataFrame:
    """Sum of the component lines per workbook and month, in thousands to one decimal."""
    vals = summary_values(cells).where(F.col("label").isin(*SUMMARY_COMPONENTS))
    total = F.round(F.sum(F.col("number").cast("decimal(38,10)")), 1).cast("decimal(38,1)")
    return (vals.groupBy("workbook", "budget_month").agg(total.alias("total_k"))
            .where(F.col("total_k") != 0))


# ---------------------------------------------------------------- sections and fallbacks

# Summary rows that open a section: the block title (a unit in brackets) and memo blocks.
SECTION_MARKER_PATTERN = r"^(memo\b.*|.*\(k[a-z]{3}\))$"
SECTION_COLUMNS = (
    "workbook string, sheet string, section string, row_idx int, label string, repeated boolean, "
    "budget_month date, amount decimal(38,0)"
)


def extract_section_rows(cells: DataFrame) -> DataFrame:
    """Monthly values of summary lines with the section they sit in, scaled from thousands to units.

    A section starts at a marker row (title or memo) and runs to the next marker; a
    marker row that holds numbers belongs to its own section. `repeated` marks labels
    found in more than one section of the sheet. The section of a row is the last
    marker at or above it: a running `last(..., ignorenulls)` over one sheet's rows.
    """
    summary = cells.where(F.col("sheet") == SUMMARY_SHEET)
    label = F.lower(F.trim(F.regexp_replace("text", r"\s+", " ")))
    labels = summary.where(F.col("col_idx") == 1).select(*ROW, label.alias("label")).where(F.col("label").isNotNull())
    marker = F.when(F.col("label").rlike(SECTION_MARKER_PATTERN), F.col("label"))
    w = Window.partitionBy(*SHEET).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labels = labels.withColumn("section", F.last(marker, ignorenulls=True).over(w))
    labels = labels.withColumn("section", F.coalesce("section", F.lit("(top)")))
    sections = labels.groupBy(*SHEET, "label").agg(F.count_distinct("section").alias("_n"))
    months = detect_month_columns(summary).select(*SHEET, "col_idx", F.col("month").alias("budget_month"))
    nums = summary.where(F.col("number").isNotNull()).join(months, SHEET + ["col_idx"]).select(*ROW, "budget_month", "number")
    df = labels.join(nums, ROW).join(sections, SHEET + ["label"])
    amount = F.round(F.col("number").cast("decimal(38,10)") * THOUSAND, 0).cast("decimal(38,0)")
    return df.select(*SHEET, "section", "row_idx", "label", (F.col("_n") > 1).alias("repeated"), "budget_month",
                     amount.alias("amount"))


FALLBACK_COLUMNS = "workbook string, budget_month date, amount decimal(38,6), source string"
FALLBACK_LINE = "total"


def fill_missing_from_fallback(detail: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per workbook and month: the detail total, or the fallback figure where the detail has no month.

    `detail` and `fallback` hold (workbook, budget_month, amount). Only workbooks that
    have detail rows are completed, and only in months their fallback covers.
    """
    d = detail.groupBy("workbook", "budget_month").agg(F.sum("amount").cast("decimal(38,6)").alias("_d"))
    f = fallback.groupBy("workbook", "budget_month").agg(F.sum("amount").cast("decimal(38,6)").alias("_f"))
    books = d.select("workbook").distinct()
    df = d.join(f.join(books, "workbook", "left_semi"), ["workbook", "budget_month"], "full")
    df = df.withColumns({"amount": F.coalesce("_d", "_f"),
                         "source": F.when(F.col("_d").isNotNull(), F.lit("detail")).otherwise(F.lit("fallback"))})
    return conform(df, FALLBACK_COLUMNS)


CELL_COLUMNS = (
    "workbook string, sheet string, sheet_idx int, row_idx int, col_idx int, value_type string, value string, "
    "text string, number double, date date"
)


def read_workbook_cells(cells: DataFrame) -> DataFrame:
    """One row per non-empty cell with its position, value type and value as text; empty sheets dropped."""
    kind = (F.when(F.col("date").isNotNull(), F.lit("date")).when(F.col("number").isNotNull(), F.lit("number"))
            .otherwise(F.lit("text")))
    df = cells.where(F.col("row_idx").isNotNull() & is_nonempty())
    return conform(df.withColumns({"value_type": kind, "value": cell_value()}), CELL_COLUMNS)
