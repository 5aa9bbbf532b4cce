"""SQL building blocks for the reference statements that test the jobs.

Each job in `plans` may carry a `<NAME>_SQL` constant: a statement over the landed
tables (registered as views under their names) that states what the job returns in
plain SQL. These fragments are the common table expressions those statements share.
"""

from __future__ import annotations


def strip(x: str) -> str:
    """Trim white space of any kind at both ends."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def blank_null(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def flag(x: str) -> str:
    v = f"upper({blank_null(x)})"
    return f"(CASE WHEN {v} = '/' THEN 'Y' ELSE {v} END)"


def key60(x: str) -> str:
    return f"('0x' || substr(md5({x}), 18, 15))::BIGINT"


def key31(x: str) -> str:
    return f"(('0x' || substr(md5({x}), 25, 8))::BIGINT % 2147483648)"


def case_map(x: str, mapping: dict, default: str = "NULL", quote_values: bool = True) -> str:
    arms = " ".join(
        f"WHEN {x} = '{k}' THEN " + (f"'{v}'" if quote_values else str(v)) for k, v in mapping.items()
    )
    return f"(CASE {arms} ELSE {default} END)"


CLEAN_CUSTOMER_MASTER_CTE = f"""
clean_customer_master AS (
  SELECT entity, card_code,
         coalesce({blank_null('card_name')}, card_code) AS card_name,
         group_name,
         upper({blank_null('bill_to_country')}) AS bill_to_country,
         territory_id, slp_code, create_date, update_date,
         {flag('is_active')} AS is_active,
         snapshot_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, card_code
             ORDER BY update_date DESC NULLS LAST, snapshot_date DESC NULLS LAST, file_row DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE ({strip('card_code')} AS card_code) FROM customer_master) t
    WHERE upper({strip('card_type')}) = 'C' AND card_code <> ''
  ) r WHERE rn = 1
)"""

CLEAN_PRODUCT_MASTER_CTE = f"""
clean_product_master AS (
  SELECT entity, item_code,
         coalesce({blank_null('description')}, item_code) AS description,
         item_group,
         {blank_null('product_line')} AS product_line,
         {flag('is_active')} AS is_active,
         coalesce({flag('webshop_active')}, 'N') AS webshop_active,
         coalesce({flag('ws_active_flag')}, 'N') AS ws_active_flag,
         coalesce({flag('is_provisional')}, 'N') AS is_provisional,
         status, weight_su_kg, content_ml, name_en, create_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, item_code
             ORDER BY snapshot_date DESC NULLS LAST, file_row DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE ({strip('item_code')} AS item_code) FROM product_master) t
    WHERE item_code <> ''
  ) r WHERE rn = 1
)"""

CLEAN_SALESPEOPLE_CTE = f"""
clean_salespeople AS (
  SELECT entity, slp_code, slp_name,
         upper({blank_null('active')}) AS is_active,
         commission,
         upper({blank_null('locked')}) AS is_locked
  FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, slp_code ORDER BY slp_name DESC) AS rn
    FROM (SELECT * REPLACE ({strip('slp_name')} AS slp_name) FROM salespeople) t
    WHERE slp_code IS NOT NULL AND slp_name <> ''
  ) r WHERE rn = 1
)"""

DEDUPE_CUSTOMER_MAPPING_CTE = f"""
dedupe_customer_mapping AS (
  SELECT card_code, customer_name,
         {blank_null('market_group')} AS market_group,
         {blank_null('region')} AS region,
         {blank_null('channel')} AS channel,
         {blank_null('company_group')} AS company_group
  FROM (
    SELECT *, row_number() OVER (PARTITION BY card_code
             ORDER BY coalesce(upper({strip('is_intercompany')}) = 'Y', false), file_row NULLS LAST) AS rn
    FROM (SELECT * REPLACE ({blank_null('card_code')} AS card_code) FROM customer_mapping) t
    WHERE card_code IS NOT NULL
  ) r WHERE rn = 1
)"""

MERGE_SALES_HISTORY_CTE = """
merge_sales_history AS (
  SELECT entity, doc_type, doc_entry, line_num, doc_num, doc_date, card_code, item_code,
         quantity, net_revenue, slp_code, update_date, feed, snapshot_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, doc_type, doc_entry, line_num
             ORDER BY CASE WHEN feed = 'daily' THEN 0 ELSE 1 END, snapshot_date DESC NULLS LAST,
                      source_file DESC NULLS LAST, file_row DESC NULLS LAST) AS rn
    FROM sales_lines
    WHERE (feed = 'full' OR (feed = 'daily' AND snapshot_date = (SELECT max(snapshot_date) FROM sales_lines WHERE feed = 'daily')))
      AND entity IS NOT NULL AND doc_type IS NOT NULL AND doc_entry IS NOT NULL AND line_num IS NOT NULL
  ) r WHERE rn = 1
)"""

_RATE = case_map("l.entity", {"NORDA": "1.00", "HELVA": "1.08", "BRITA": "1.20", "AMERA": "0.96"},
                 default="1.00", quote_values=False)
_CURRENCY = case_map("l.entity", {"NORDA": "EUR", "HELVA": "CHF", "BRITA": "GBP", "AMERA": "USD"})

FACT_SALES_CTE = f"""
fact_sales AS (
  SELECT l.entity, l.doc_type, l.doc_entry, l.line_num, l.doc_num, l.doc_date,
         CAST(strftime(l.doc_date, '%Y%m%d') AS INTEGER) AS date_key,
         l.card_code, l.item_code, l.slp_code,
         CAST(l.quantity AS DECIMAL(19,6)) AS quantity,
         CAST(l.net_revenue AS DECIMAL(19,6)) AS net_revenue,
         {_CURRENCY} AS currency,
         CAST(l.net_revenue * {_RATE} AS DECIMAL(38,8)) AS revenue_eur,
         CASE WHEN c.card_code IS NOT NULL THEN {key60("l.entity || '|' || l.card_code")} END AS customer_key,
         CASE WHEN p.item_code IS NOT NULL THEN {key60("l.entity || '|' || l.item_code")} END AS product_key,
         CASE WHEN s.slp_code IS NOT NULL THEN {key60("l.entity || '|' || CAST(l.slp_code AS VARCHAR)")} END AS salesperson_key,
         coalesce(starts_with(l.item_code, '9999'), false) AS is_bonus_credit
  FROM (
    SELECT * REPLACE (
             {strip('card_code')} AS card_code,
             regexp_replace({strip('item_code')}, '\\.0$', '') AS item_code,
             coalesce(slp_code, -1) AS slp_code,
             coalesce(quantity, 0) AS quantity,
             coalesce(net_revenue, 0) AS net_revenue)
    FROM merge_sales_history
  ) l
  LEFT JOIN clean_customer_master c ON c.entity = l.entity AND c.card_code = l.card_code
  LEFT JOIN clean_product_master p ON p.entity = l.entity AND p.item_code = l.item_code
  LEFT JOIN clean_salespeople s ON s.entity = l.entity AND s.slp_code = l.slp_code
  WHERE NOT coalesce(contains(lower(c.card_name), 'intercompany'), false)
)"""

# Clean product line, category, channel and SKU type, as in classify_product_lines / classify_skus.
_LINE = "product_line"
_TITLE = f"array_to_string(list_transform(string_split(lower({_LINE}), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')"
_LINE_CLEAN = (
    f"(CASE WHEN {_LINE} IS NULL OR {strip(_LINE)} = '' THEN 'Other' "
    f"WHEN lower({_LINE}) = 'skin care' THEN 'Skin Care' "
    f"WHEN lower({_LINE}) = 'professional' THEN 'Professional' "
    f"WHEN lower({_LINE}) = 'x-mas sets' THEN 'Seasonal Sets' ELSE {_TITLE} END)"
)

DIM_PRODUCT_CTE = f"""
product_lines AS (
  SELECT *, {_LINE_CLEAN} AS product_line_clean FROM clean_product_master
),
dim_product AS (
  SELECT entity, item_code,
         {key60("entity || '|' || item_code")} AS product_key,
         description, name_en, is_active, product_line_clean,
         CASE WHEN product_line IS NULL OR {strip('product_line')} = '' THEN 'other'
              WHEN product_line_clean = 'Skin Care' THEN 'face'
              WHEN product_line_clean = 'Body Care' THEN 'body'
              WHEN product_line_clean = 'Sun Care' THEN 'sun'
              WHEN product_line_clean = 'Professional' THEN 'professional'
              WHEN product_line_clean = 'Men' THEN 'men'
              WHEN contains(upper(product_line_clean), 'PROMO') THEN 'promotional'
              WHEN contains(upper(product_line_clean), 'PACKAG') OR contains(upper(product_line_clean), 'DISPLAY') THEN 'packaging'
              WHEN contains(upper(product_line_clean), 'ACCESSOR') OR contains(upper(product_line_clean), 'DEVICE') THEN 'accessories'
              ELSE 'other' END AS product_category,
         sku_type,
         CASE WHEN product_line_clean = 'Professional' THEN 'Professional'
              WHEN product_line_clean IN ('Skin Care', 'Body Care', 'Sun Care', 'Men') THEN 'Retail'
              ELSE 'Other' END AS sku_channel,
         coalesce(is_active = 'Y' AND sku_type NOT IN ('internal', 'packaging', 'service'), false) AS is_sellable,
         substr(upper({strip('item_code')}), 1, 2) AS code_prefix
  FROM (
    SELECT *,
      CASE WHEN starts_with(upper({strip('item_code')}), 'A') THEN 'internal'
           WHEN regexp_full_match(upper({strip('item_code')}), '[0-9]{{1,3}}') THEN 'service'
           WHEN coalesce(contains(lower(description), 'freight') OR contains(lower(description), 'service')
                OR contains(lower(description), 'surcharge') OR contains(lower(description), 'fee'), false) THEN 'service'
           WHEN contains(upper(coalesce(product_line, '')), 'PACKAGING') OR contains(upper(coalesce(product_line, '')), 'DISPLAYS') THEN 'packaging'
           WHEN contains(upper(coalesce(product_line, '')), 'PROMO') THEN 'promotional'
           WHEN contains(upper(coalesce(product_line, '')), 'ACCESSOR') OR contains(upper(coalesce(product_line, '')), 'DEVICE') THEN 'accessories'
           WHEN is_provisional = 'Y' THEN 'provisional'
           ELSE 'product' END AS sku_type
    FROM product_lines
  ) t
)"""

_DIVISOR = case_map(f"upper({strip('currency_code')})", {"EUR": "1", "CHF": "1.05", "GBP": "1.20", "USD": "1.0757"},
                    quote_values=False)
_MARKET = f"(CASE WHEN {blank_null('market_group')} IS NULL AND workbook_type = 'export' THEN 'Export' ELSE {blank_null('market_group')} END)"
_BY_MARKET = case_map(_MARKET, {"Central Europe": "NORDA", "Export": "NORDA", "Alpine": "HELVA",
                                "British Isles": "BRITA", "North America": "AMERA"}, default="'NORDA'")
_ENTITY = case_map(f"upper({strip('currency_code')})", {"CHF": "HELVA", "GBP": "BRITA", "USD": "AMERA"},
                   default=_BY_MARKET)
_CODE = f"regexp_replace(regexp_replace({strip('customer_code')}, '^-', ''), '\\.0$', '')"

BUDGET_CTE = f"""
budget AS (
  SELECT *,
         CASE WHEN {_CODE} = '' OR lower({_CODE}) IN ('nan', 'none') THEN NULL ELSE {_CODE} END AS code_norm,
         {_MARKET} AS market,
         {_ENTITY} AS entity,
         upper({strip('currency_code')}) AS currency,
         CAST({_DIVISOR} AS DECIMAL(6,4)) AS divisor,
         CAST(round(budget_amount / {_DIVISOR}, 6) AS DECIMAL(38,6)) AS amount_eur
  FROM budget_detail
)"""

SILVER_CTES = ",".join([CLEAN_CUSTOMER_MASTER_CTE, CLEAN_PRODUCT_MASTER_CTE, CLEAN_SALESPEOPLE_CTE,
                        DEDUPE_CUSTOMER_MAPPING_CTE, MERGE_SALES_HISTORY_CTE])
STAR_CTES = ",".join([SILVER_CTES, FACT_SALES_CTE, DIM_PRODUCT_CTE, BUDGET_CTE])


def with_star(select: str) -> str:
    """A full statement: every shared table expression, then the final query."""
    return f"WITH {STAR_CTES}\n{select}"


def with_ctes(ctes: list[str], select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select
