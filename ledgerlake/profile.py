"""The demo business profile: entities, currencies, rates, rule tables and plan years.

Operators take these values as arguments; the plans pass this profile by default.
Values here are business data of the invented demo group, not engine logic.
"""

from __future__ import annotations

# Legal entity -> (reporting currency, euro per native unit used for actual sales).
ACTUAL_RATES = {
    "NORDA": ("EUR", "1.00"),
    "HELVA": ("CHF", "1.08"),
    "BRITA": ("GBP", "1.20"),
    "AMERA": ("USD", "0.96"),
}

# Budget rate profile: native units per euro; amount_eur = native / divisor.
BUDGET_DIVISORS = {"EUR": "1", "CHF": "1.05", "GBP": "1.20", "USD": "1.0757"}

# Market group -> legal entity for budget rows; unknown markets go to the default.
MARKET_ENTITY = {
    "Central Europe": "NORDA",
    "Export": "NORDA",
    "Alpine": "HELVA",
    "British Isles": "BRITA",
    "North America": "AMERA",
}
DEFAULT_ENTITY = "NORDA"
# A budget row in one of these currencies belongs to that currency's entity.
CURRENCY_ENTITY = {"CHF": "HELVA", "GBP": "BRITA", "USD": "AMERA"}

# Product line clean-up: case-insensitive renames, then title case.
PRODUCT_LINE_RENAMES = {
    "skin care": "Skin Care",
    "professional": "Professional",
    "x-mas sets": "Seasonal Sets",
}
# Clean product line -> category; lines not listed fall to the substring rules.
PRODUCT_LINE_CATEGORY = {
    "Skin Care": "face",
    "Body Care": "body",
    "Sun Care": "sun",
    "Professional": "professional",
    "Men": "men",
}
# Clean product line -> sales channel of the SKU.
PRODUCT_LINE_CHANNEL = {
    "Professional": "Professional",
    "Skin Care": "Retail",
    "Body Care": "Retail",
    "Sun Care": "Retail",
    "Men": "Retail",
}
# Description words that mark a service item, and product-line words per SKU type.
SERVICE_WORDS = ["freight", "service", "surcharge", "fee"]
PACKAGING_WORDS = ["PACKAGING", "DISPLAYS"]
PROMO_WORDS = ["PROMO"]
ACCESSORY_WORDS = ["ACCESSOR", "DEVICE"]
# Words in a product description that mark an offer line.
OFFER_WORDS = ["offer", "promo", "bundle"]

# Item codes of bonus credits start with this prefix.
BONUS_CREDIT_PREFIX = "9999"
# Budget placeholder codes (planned new doors) start with this prefix.
PLACEHOLDER_PREFIX = "NKD"

# Plan calendar of the demo profile.
PLAN_YEAR = 2026
BASIS_YEAR = 2025
REPORT_YEARS = (2025, 2026)
AS_OF = "2026-03-20"

# Customer code prefix (two digits) -> channel.
CODE_PREFIX_CHANNEL = {
    "10": "Retail",
    "20": "Wholesale",
    "30": "Distributor",
    "40": "Key Account",
    "50": "Spa",
    "60": "Online",
    "70": "Intercompany",
}

# Monthly phasing ratios January..December for annual account budgets (not rescaled).
PHASING_RATIOS = [0.06, 0.07, 0.09, 0.09, 0.10, 0.0, None, 0.08, 0.09, 0.09, 0.08, 0.08]

# ---------------------------------------------------------------- customer hierarchy

# Legal entity -> operating company of the group.
ENTITY_COMPANY = {
    "NORDA": "Norda Cosmetics",
    "HELVA": "Helva Cosmetics",
    "BRITA": "Brita Cosmetics",
    "AMERA": "Amera Cosmetics",
}
# Customer group name of the ERP -> channel, used when the code prefix names none.
GROUP_CHANNEL = {
    "Retail": "Retail",
    "Wholesale": "Wholesale",
    "Distributors": "Distributor",
    "Key Accounts": "Key Account",
    "Spa & Salon": "Spa",
    "E-Commerce": "Online",
    "Intercompany": "Intercompany",
}
DEFAULT_CHANNEL = "Other"

# Sales territory id -> (market group, region) for entities classified by territory.
TERRITORY_MARKET = {
    1: ("Central Europe", "North"),
    2: ("Central Europe", "South"),
    3: ("Central Europe", "East"),
    4: ("Central Europe", "West"),
    5: ("Export", "Benelux"),
    6: ("Export", "Nordics"),
    7: ("Export", "Middle East"),
    8: ("Export", "Asia Pacific"),
    9: ("Export", "International"),
    10: ("Export", "Rest of World"),
}
CORE_TERRITORIES = (1, 2, 3, 4)
# The catch-all international territory yields to any known billing country.
CATCH_ALL_TERRITORY = 9
# Rest-of-world territories try a distributor by country, then the country.
REST_OF_WORLD_TERRITORIES = (10,)
# This export territory yields to a core billing country.
YIELDING_EXPORT_TERRITORY = 5

# Billing country -> (market group, region).
COUNTRY_MARKET = {
    "DE": ("Central Europe", "West"),
    "AT": ("Central Europe", "South"),
    "BE": ("Export", "Benelux"),
    "NL": ("Export", "Benelux"),
    "SE": ("Export", "Nordics"),
    "DK": ("Export", "Nordics"),
    "AE": ("Export", "Middle East"),
    "SG": ("Export", "Asia Pacific"),
    "CH": ("Alpine", "Alps West"),
    "LI": ("Alpine", "Alps East"),
    "GB": ("British Isles", "England"),
    "IE": ("British Isles", "Ireland"),
    "US": ("North America", "United States"),
    "CA": ("North America", "Canada"),
}
CORE_COUNTRIES = ("DE", "AT")
# Countries served by a distributor: country -> (market group, region).
DISTRIBUTOR_COUNTRY = {"AE": ("Export", "Middle East Distribution"), "SG": ("Export", "Asia Distribution")}
EXPORT_DEFAULT = ("Export", "Rest of World")

# Entity rules that bypass the territory cascade.
# Entity classified by billing country, with a home market when the country is unknown.
COUNTRY_ENTITY_HOME = {"HELVA": ("Alpine", "Alps West")}
# Entity with a fixed market and a region by country: entity -> (market, {country: region}, other region).
FIXED_MARKET_ENTITY = {"BRITA": ("British Isles", {"GB": "England", "IE": "Ireland"}, "Scotland & Wales")}
# Entity with a fixed market and region, and channels forced by code prefix.
FIXED_REGION_ENTITY = {"AMERA": ("North America", "North America", {"30": "Distributor", "60": "Online"})}

# Per-account overrides of (market group, region), beating rules and the mapping sheet.
ACCOUNT_OVERRIDES = {"100000001": ("Export", "Rest of World")}

# Company group: online channel and distributor regions; everything else is core.
ONLINE_COMPANY_GROUP = "Group Online"
DISTRIBUTION_COMPANY_GROUP = "Group Distribution"
DEFAULT_COMPANY_GROUP = "Group Core"
DISTRIBUTOR_REGIONS = ("Middle East", "Middle East Distribution", "Asia Pacific", "Asia Distribution", "Rest of World")

# Ordered hierarchy corrections.
# Account corrections by exact code: code -> {column: value}.
ACCOUNT_CORRECTIONS = {"100000002": {"channel": "Key Account"}}
# Account corrections by code pattern and by name pattern (regular expressions).
CODE_PATTERN_CORRECTIONS = [(r"^70", {"channel": "Intercompany", "company_group": "Group Intercompany"})]
NAME_PATTERN_CORRECTIONS = [(r"(?i)intercompany", {"channel": "Intercompany", "company_group": "Group Intercompany"})]
# Channel synonyms found in mapping sheets.
CHANNEL_SYNONYMS = {
    "E-Commerce": "Online",
    "Webshop": "Online",
    "Distributors": "Distributor",
    "Key Accounts": "Key Account",
    "Spa & Salon": "Spa",
}
# Names that mark an online shop; such retail or wholesale accounts become online.
ONLINE_SHOP_PATTERN = r"(?i)\b(online|web ?shop|e-?shop)\b"
# Regions that are territories of a wider region: territory -> parent region.
TERRITORY_PARENT = {"Benelux": "Europe", "Nordics": "Europe"}
# Export region synonyms, and the channel forced on rest-of-world accounts.
EXPORT_REGION_SYNONYMS = {"International": "Rest of World", "ROW": "Rest of World"}
REST_OF_WORLD_CHANNEL = "Distributor"
# A region folded into the catch-all region.
FOLDED_REGION = ("Asia Pacific", "Other")

# Salesperson organisation by entity: (market group, region, channel) when no territory decides.
REP_ORG = {
    "NORDA": ("Central Europe", "Central Europe", "Retail"),
    "HELVA": ("Alpine", "Alps West", "Retail"),
    "BRITA": ("British Isles", "England", "Retail"),
    "AMERA": ("North America", "North America", "Retail"),
}
# Explicit salesperson territory assignments (highest-ranked source): (entity, code) -> territory id.
REP_TERRITORY = {("NORDA", 1): 1}

# Pooled channel labels of the budget: '<region> other accounts' spreads over that region's accounts.
POOLED_LABEL_PATTERN = r"(?i)^\s*(.+?)\s+other accounts\s*$"

# ---------------------------------------------------------------- budget sources and reconciliation

# Budget sources the plan expects: (kind, name). Workbook families come from the detail,
# comparison sources from the group's files.
EXPECTED_BUDGET_SOURCES = [
    ("workbook_family", "regional_accounts"),
    ("workbook_family", "key_accounts"),
    ("workbook_family", "online"),
    ("workbook_family", "export"),
    ("reference", "group_plan_regions"),
    ("reference", "group_plan_salespeople"),
    ("reference", "group_plan_channels"),
]
# Declared fixes before reconciling with the comparison budget.
# Region labels of the comparison files -> our labels (upper case).
RECON_REGION_ALIASES = {"SCOTLAND AND WALES": "SCOTLAND & WALES", "ALPS-EAST": "ALPS EAST", "ALPS-WEST": "ALPS WEST"}
# Owner used where a salesperson-family row names none.
RECON_DEFAULT_OWNER = "UNASSIGNED"
# Comparison families whose zero rows are dropped before matching.
RECON_DROP_ZERO_SOURCES = ("group_plan_salespeople",)
