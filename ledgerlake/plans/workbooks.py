"""Planning-workbook jobs over the cell table: catalogue, layout, records and budget lines.

Each job takes (spark, data_dir), reads the `sheet_cells` table and returns a
DataFrame. `<NAME>_SQL` constants state the same result in plain SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import profile as P
from ..operators import sheets as W
from . import sqlparts as Q
from .lake import Lake

# Jobs of this module that are registered as queries.
QUERIES = (
    "catalog_workbooks",
    "tag_budget_version",
    "detect_header_rows",
    "profile_sheets",
    "detect_month_columns",
    "sheet_records",
    "rows_to_json",
    "extract_lookup_tables",
    "select_account_rows",
    "unpivot_monthly_budget",
    "crossfoot_check",
    "budget_customer_snapshot",
    "extract_labelled_rows",
    "sum_component_rows",
)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).table("sheet_cells")


def catalog_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook with its sheets in order and its type (online, regional accounts, unknown)."""
    return W.catalog_workbooks(_cells(spark, data_dir))


def tag_budget_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version date each workbook carries in its file name, as yyyy.mm.dd."""
    return W.tag_budget_version(_cells(spark, data_dir))


def detect_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header row of every sheet that has cells, with its score."""
    return W.detect_header_rows(_cells(spark, data_dir))


def profile_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row, filled rows and columns and data rows of every sheet, empty ones included."""
    return W.profile_sheets(_cells(spark, data_dir))


def detect_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet's month-date row and the month start every one of its columns stands for."""
    return W.detect_month_columns(_cells(spark, data_dir))


def sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows below each header as heading → value maps, with workbook, sheet and row."""
    return W.sheet_records(_cells(spark, data_dir))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definition-sheet rows stored as compact JSON objects with sorted keys."""
    return W.rows_to_json(_cells(spark, data_dir))


def extract_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (cluster, definition) pairs of all definition sheets."""
    return W.extract_lookup_tables(_cells(spark, data_dir))


def select_account_rows(spark: SparkSession, data_dir: str, plan_year: int = P.PLAN_YEAR) -> DataFrame:
    """Customer account rows and planned new-door placeholders of the account sheets."""
    return W.select_account_rows(_cells(spark, data_dir), plan_year)


def unpivot_monthly_budget(spark: SparkSession, data_dir: str, plan_year: int = P.PLAN_YEAR) -> DataFrame:
    """One budget amount per account row and month, with region and salesperson."""
    return W.unpivot_monthly_budget(_cells(spark, data_dir), plan_year)


def crossfoot_check(spark: SparkSession, data_dir: str, plan_year: int = P.PLAN_YEAR) -> DataFrame:
    """Per account row: sum of its months against its stated annual budget."""
    return W.crossfoot_check(_cells(spark, data_dir), plan_year)


def budget_customer_snapshot(spark: SparkSession, data_dir: str, plan_year: int = P.PLAN_YEAR) -> DataFrame:
    """One row of planning attributes per budgeted account, the last workbook row winning."""
    return W.budget_customer_snapshot(_cells(spark, data_dir), plan_year)


def extract_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary-sheet lines (existing, new, online, total) per month in whole units."""
    return W.extract_labelled_rows(_cells(spark, data_dir))


def sum_component_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing plus new business per workbook and month, in thousands."""
    return W.sum_component_rows(_cells(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

CELLS_CTE = """
cells AS (
  SELECT *, (coalesce(trim(text) <> '', false) OR number IS NOT NULL OR date IS NOT NULL) AS nonempty
  FROM sheet_cells
)"""

HEADER_ROWS_CTE = """
header_scores AS (
  SELECT workbook, sheet, row_idx,
         CAST(sum(CASE WHEN nonempty THEN 1 ELSE 0 END)
              + CASE WHEN bool_or(coalesce(contains(vt, 'customer code'), false)
                                  OR coalesce(contains(vt, 'customer no'), false)) THEN 50 ELSE 0 END
              + CASE WHEN bool_or(coalesce(starts_with(vt, '202'), false)) THEN 3 ELSE 0 END AS INTEGER) AS score
  FROM (SELECT *, coalesce(lower(trim(text)), strftime(date, '%Y-%m-%d')) AS vt FROM cells WHERE row_idx < 30)
  GROUP BY workbook, sheet, row_idx
),
header_rows AS (
  SELECT workbook, sheet, row_idx AS header_row, score
  FROM header_scores
  QUALIFY row_number() OVER (PARTITION BY workbook, sheet ORDER BY score DESC, row_idx) = 1
)"""

MONTH_COLUMNS_CTE = """
month_candidates AS (
  SELECT workbook, sheet, row_idx FROM sheet_cells WHERE year(date) >= 2000
  GROUP BY workbook, sheet, row_idx HAVING count(*) >= 3
),
month_anchors AS (
  SELECT DISTINCT workbook, sheet, unnest(range(row_idx, row_idx + 3)) AS row_idx
  FROM sheet_cells WHERE contains(lower(text), 'budget')
),
month_rows AS (
  SELECT c.workbook, c.sheet,
         coalesce(min(CASE WHEN a.row_idx IS NOT NULL THEN c.row_idx END), min(c.row_idx)) AS date_row
  FROM month_candidates c
  LEFT JOIN month_anchors a ON a.workbook = c.workbook AND a.sheet = c.sheet AND a.row_idx = c.row_idx
  GROUP BY c.workbook, c.sheet
),
month_firsts AS (
  SELECT c.workbook, c.sheet, r.date_row, c.col_idx, CAST(date_trunc('month', c.date) AS DATE) AS month
  FROM sheet_cells c JOIN month_rows r ON c.workbook = r.workbook AND c.sheet = r.sheet AND c.row_idx = r.date_row
  WHERE c.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.workbook, c.sheet, month ORDER BY c.col_idx) = 1
),
month_columns AS (
  SELECT workbook, sheet, date_row, col_idx, month FROM month_firsts
  QUALIFY row_number() OVER (PARTITION BY workbook, sheet ORDER BY col_idx) <= 12
)"""

HEADINGS_CTE = """
header_cells AS (
  SELECT c.workbook, c.sheet, c.col_idx, c.text, c.date, lower(trim(c.text)) AS heading_lc
  FROM sheet_cells c JOIN header_rows h ON c.workbook = h.workbook AND c.sheet = h.sheet AND c.row_idx = h.header_row
),
heading_base AS (
  SELECT *, CASE WHEN coalesce(slug, '') <> '' THEN slug
                 WHEN date IS NOT NULL THEN strftime(date, '%Y-%m-%d')
                 ELSE printf('col_%02d', col_idx) END AS base
  FROM (SELECT *, regexp_replace(regexp_replace(lower(text), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS slug
        FROM header_cells)
),
headings AS (
  SELECT workbook, sheet, col_idx, CASE WHEN k = 1 THEN base ELSE base || '_' || k END AS heading
  FROM (SELECT *, row_number() OVER (PARTITION BY workbook, sheet, base ORDER BY col_idx) AS k FROM heading_base)
)"""

RECORDS_CTE = """
body AS (
  SELECT c.* FROM cells c JOIN header_rows h ON c.workbook = h.workbook AND c.sheet = h.sheet
  WHERE c.row_idx > h.header_row
),
record_rows AS (SELECT DISTINCT workbook, sheet, row_idx FROM body WHERE nonempty),
record_entries AS (
  SELECT b.workbook, b.sheet, b.row_idx, h.heading,
         CASE WHEN coalesce(trim(b.text) <> '', false) THEN b.text
              WHEN b.date IS NOT NULL THEN strftime(b.date, '%Y-%m-%d')
              WHEN b.number = floor(b.number) THEN CAST(CAST(b.number AS BIGINT) AS VARCHAR)
              ELSE CAST(b.number AS VARCHAR) END AS value
  FROM body b JOIN headings h ON b.workbook = h.workbook AND b.sheet = h.sheet AND b.col_idx = h.col_idx
  WHERE b.nonempty
)"""

ROLE_SELECTS = ",\n".join(
    f"    max(CASE WHEN r.role = '{role}' THEN nullif(trim(c.text), '') END) AS {role}_text,\n"
    f"    max(CASE WHEN r.role = '{role}' THEN c.number END) AS {role}_num"
    for role in W.ACCOUNT_COLUMNS.values())

ACCOUNT_ROWS_CTE = f"""
roles AS (
  SELECT workbook, sheet, role, min(col_idx) AS col_idx
  FROM (SELECT *, {Q.case_map('heading_lc', W.ACCOUNT_COLUMNS)} AS role FROM header_cells
        WHERE NOT contains(lower(sheet), 'summary') AND NOT contains(lower(sheet), 'definition'))
  WHERE role IS NOT NULL
  GROUP BY workbook, sheet, role
),
usable AS (
  SELECT workbook, sheet FROM roles GROUP BY workbook, sheet
  HAVING bool_or(role = 'code') AND bool_or(role = 'name')
),
role_cells AS (
  SELECT c.workbook, c.sheet, c.row_idx, min(c.sheet_idx) AS sheet_idx,
{ROLE_SELECTS}
  FROM sheet_cells c
  JOIN header_rows h ON c.workbook = h.workbook AND c.sheet = h.sheet
  JOIN roles r ON c.workbook = r.workbook AND c.sheet = r.sheet AND c.col_idx = r.col_idx
  JOIN usable u ON c.workbook = u.workbook AND c.sheet = u.sheet
  WHERE c.row_idx > h.header_row
  GROUP BY c.workbook, c.sheet, c.row_idx
),
account_kinds AS (
  SELECT *, CASE WHEN code IS NOT NULL AND NOT coalesce(starts_with(lower(name_text), 'total'), false) THEN 'account'
                 WHEN ph_year = {P.PLAN_YEAR - 1} THEN 'new_prior_year'
                 WHEN ph_year = {P.PLAN_YEAR} THEN 'new_plan_year' END AS kind
  FROM (SELECT *,
               coalesce(CASE WHEN code_num = floor(code_num) THEN CAST(TRY_CAST(code_num AS BIGINT) AS VARCHAR) END,
                        CASE WHEN regexp_full_match(code_text, '[0-9]+') THEN code_text END) AS code,
               2000 + TRY_CAST(regexp_extract(code_text, '^NKD([0-9]{{2}})', 1) AS INTEGER) AS ph_year
        FROM role_cells)
),
account_rows AS (
  SELECT *, CASE WHEN kind = 'account' THEN code ELSE code_text END AS customer_code, name_text AS customer_name
  FROM account_kinds WHERE kind IS NOT NULL
)"""

UNPIVOT_CTE = """
month_amounts AS (
  SELECT c.workbook, c.sheet, c.row_idx, m.month AS budget_month, c.number AS amount
  FROM sheet_cells c JOIN month_columns m ON c.workbook = m.workbook AND c.sheet = m.sheet AND c.col_idx = m.col_idx
  WHERE c.number IS NOT NULL
),
unpivoted AS (
  SELECT a.workbook, a.sheet, a.row_idx, a.customer_code, a.kind, x.budget_month, x.amount,
         coalesce(a.region_text, a.sheet) AS region, a.sales_person_text AS sales_person
  FROM account_rows a JOIN month_amounts x ON a.workbook = x.workbook AND a.sheet = x.sheet AND a.row_idx = x.row_idx
)"""

SUMMARY_CTE = """
summary_labels AS (
  SELECT workbook, sheet, row_idx, lower(trim(regexp_replace(text, '\\s+', ' ', 'g'))) AS label
  FROM sheet_cells WHERE sheet = 'Summary' AND col_idx = 1 AND text IS NOT NULL
),
summary_stop AS (
  SELECT workbook, sheet, min(row_idx) AS stop_row FROM summary_labels WHERE label = 'memo: prior year'
  GROUP BY workbook, sheet
),
summary_lines AS (
  SELECT l.workbook, l.sheet, min(l.row_idx) AS row_idx, l.label
  FROM summary_labels l LEFT JOIN summary_stop s ON l.workbook = s.workbook AND l.sheet = s.sheet
  WHERE s.stop_row IS NULL OR l.row_idx < s.stop_row
  GROUP BY l.workbook, l.sheet, l.label
),
summary_values AS (
  SELECT l.workbook, l.label, m.month AS budget_month, c.number
  FROM summary_lines l
  JOIN sheet_cells c ON c.workbook = l.workbook AND c.sheet = l.sheet AND c.row_idx = l.row_idx
  JOIN month_columns m ON m.workbook = c.workbook AND m.sheet = c.sheet AND m.col_idx = c.col_idx
  WHERE c.number IS NOT NULL
)"""

CATALOG_WORKBOOKS_SQL = """
WITH sheets AS (
  SELECT workbook, sheet, min(sheet_idx) AS sheet_idx, bool_or(row_idx IS NOT NULL) AS has_cells
  FROM sheet_cells GROUP BY workbook, sheet
)
SELECT workbook, list(sheet ORDER BY sheet_idx, sheet) AS sheets, CAST(count(*) AS INTEGER) AS sheet_count,
       CASE WHEN contains(lower(workbook), 'online') THEN 'online'
            WHEN bool_or(sheet = 'Summary') AND bool_or(sheet NOT IN ('Summary', 'Definitions') AND has_cells)
            THEN 'regional_accounts' ELSE 'unknown' END AS workbook_type
FROM sheets GROUP BY workbook
"""

_VP = W.VERSION_PATTERN
TAG_BUDGET_VERSION_SQL = f"""
SELECT workbook,
       CASE WHEN regexp_matches(workbook, '{_VP}')
            THEN concat_ws('.', {", ".join(f"regexp_extract(workbook, '{_VP}', {i}) || regexp_extract(workbook, '{_VP}', {i + 3})" for i in (1, 2, 3))})
       END AS budget_version
FROM (SELECT DISTINCT workbook FROM sheet_cells)
"""

DETECT_HEADER_ROWS_SQL = Q.with_ctes([CELLS_CTE, HEADER_ROWS_CTE], "SELECT * FROM header_rows")

PROFILE_SHEETS_SQL = Q.with_ctes([CELLS_CTE, HEADER_ROWS_CTE], """
SELECT s.workbook, s.sheet, h.header_row,
       CAST(coalesce(t.nonempty_rows, 0) AS BIGINT) AS nonempty_rows,
       CAST(coalesce(t.nonempty_cols, 0) AS BIGINT) AS nonempty_cols,
       CAST(coalesce(t.data_rows, 0) AS BIGINT) AS data_rows
FROM (SELECT DISTINCT workbook, sheet FROM sheet_cells) s
LEFT JOIN header_rows h ON s.workbook = h.workbook AND s.sheet = h.sheet
LEFT JOIN (
  SELECT c.workbook, c.sheet, count(DISTINCT c.row_idx) AS nonempty_rows, count(DISTINCT c.col_idx) AS nonempty_cols,
         count(DISTINCT CASE WHEN c.row_idx > h.header_row THEN c.row_idx END) AS data_rows
  FROM cells c LEFT JOIN header_rows h ON c.workbook = h.workbook AND c.sheet = h.sheet
  WHERE c.nonempty GROUP BY c.workbook, c.sheet
) t ON s.workbook = t.workbook AND s.sheet = t.sheet
""")

DETECT_MONTH_COLUMNS_SQL = Q.with_ctes([MONTH_COLUMNS_CTE], "SELECT * FROM month_columns")

SHEET_RECORDS_SQL = Q.with_ctes([CELLS_CTE, HEADER_ROWS_CTE, HEADINGS_CTE, RECORDS_CTE], """
SELECT r.workbook, r.sheet, r.row_idx,
       coalesce(e.record, CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) AS record
FROM record_rows r LEFT JOIN (
  SELECT workbook, sheet, row_idx, map_from_entries(list(struct_pack(k := heading, v := value))) AS record
  FROM record_entries GROUP BY workbook, sheet, row_idx
) e ON r.workbook = e.workbook AND r.sheet = e.sheet AND r.row_idx = e.row_idx
""")

ROWS_TO_JSON_SQL = Q.with_ctes([CELLS_CTE, HEADER_ROWS_CTE, HEADINGS_CTE, RECORDS_CTE], """
SELECT r.workbook, r.sheet, r.row_idx,
       '{' || coalesce(string_agg(CAST(to_json(e.heading) AS VARCHAR) || ':' || CAST(to_json(e.value) AS VARCHAR), ','
                                  ORDER BY e.heading), '') || '}' AS payload
FROM record_rows r
LEFT JOIN record_entries e ON r.workbook = e.workbook AND r.sheet = e.sheet AND r.row_idx = e.row_idx
WHERE r.sheet = 'Definitions'
GROUP BY r.workbook, r.sheet, r.row_idx
""")

EXTRACT_LOOKUP_TABLES_SQL = Q.with_ctes([CELLS_CTE, HEADER_ROWS_CTE, HEADINGS_CTE, RECORDS_CTE], """
SELECT DISTINCT cluster, definition FROM (
  SELECT max(CASE WHEN e.heading = 'cluster' THEN e.value END) AS cluster,
         max(CASE WHEN e.heading = 'definition' THEN e.value END) AS definition
  FROM record_rows r
  LEFT JOIN record_entries e ON r.workbook = e.workbook AND r.sheet = e.sheet AND r.row_idx = e.row_idx
  WHERE r.sheet = 'Definitions'
  GROUP BY r.workbook, r.sheet, r.row_idx
) WHERE cluster IS NOT NULL OR definition IS NOT NULL
""")

_ACCOUNT_CTES = [CELLS_CTE, HEADER_ROWS_CTE, HEADINGS_CTE, ACCOUNT_ROWS_CTE]

SELECT_ACCOUNT_ROWS_SQL = Q.with_ctes(_ACCOUNT_CTES, """
SELECT workbook, sheet, row_idx, customer_code, customer_name, kind FROM account_rows
""")

UNPIVOT_MONTHLY_BUDGET_SQL = Q.with_ctes(_ACCOUNT_CTES + [MONTH_COLUMNS_CTE, UNPIVOT_CTE], "SELECT * FROM unpivoted")

CROSSFOOT_CHECK_SQL = Q.with_ctes(_ACCOUNT_CTES + [MONTH_COLUMNS_CTE, UNPIVOT_CTE], """
SELECT a.workbook, a.sheet, a.row_idx, coalesce(s.months_sum, 0.0) AS months_sum, a.annual_budget_num AS annual,
       coalesce(s.months_sum, 0.0) - a.annual_budget_num AS diff
FROM account_rows a
LEFT JOIN (SELECT workbook, sheet, row_idx, sum(amount) AS months_sum FROM unpivoted GROUP BY workbook, sheet, row_idx) s
  ON a.workbook = s.workbook AND a.sheet = s.sheet AND a.row_idx = s.row_idx
WHERE a.kind = 'account'
""")

BUDGET_CUSTOMER_SNAPSHOT_SQL = Q.with_ctes(_ACCOUNT_CTES, """
SELECT customer_code, workbook, customer_name, sales_person_text AS sales_person, active_text AS active,
       prior_actual_num AS prior_actual, annual_budget_num AS annual_budget
FROM account_rows WHERE kind = 'account'
QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY workbook DESC, sheet_idx DESC, row_idx DESC) = 1
""")

EXTRACT_LABELLED_ROWS_SQL = Q.with_ctes([MONTH_COLUMNS_CTE, SUMMARY_CTE], f"""
SELECT workbook, {Q.case_map('label', W.SUMMARY_LINES)} AS line, budget_month,
       CAST(round(CAST(number AS DECIMAL(38,10)) * 1000, 0) AS DECIMAL(38,0)) AS amount
FROM summary_values
WHERE label IN ({", ".join(f"'{k}'" for k in W.SUMMARY_LINES)})
""")

SUM_COMPONENT_ROWS_SQL = Q.with_ctes([MONTH_COLUMNS_CTE, SUMMARY_CTE], """
SELECT workbook, budget_month, CAST(round(sum(CAST(number AS DECIMAL(38,10))), 1) AS DECIMAL(38,1)) AS total_k
FROM summary_values WHERE label IN ('existing business', 'new business')
GROUP BY workbook, budget_month
HAVING round(sum(CAST(number AS DECIMAL(38,10))), 1) <> 0
""")
