"""Column roles of the prescriber-by-drug claims table.

The source serves every value as text. Counts and amounts are parsed into
declared types so the clean table has the same schema on every run.
"""

from __future__ import annotations

# The 22 source columns, in the order the source serves them.
SOURCE_COLUMNS = (
    "Prscrbr_NPI", "Prscrbr_Last_Org_Name", "Prscrbr_First_Name",
    "Prscrbr_City", "Prscrbr_State_Abrvtn", "Prscrbr_State_FIPS",
    "Prscrbr_Type", "Prscrbr_Type_Src", "Brnd_Name", "Gnrc_Name",
    "Tot_Clms", "Tot_30day_Fills", "Tot_Day_Suply", "Tot_Drug_Cst",
    "Tot_Benes", "GE65_Sprsn_Flag", "GE65_Tot_Clms", "GE65_Tot_30day_Fills",
    "GE65_Tot_Drug_Cst", "GE65_Tot_Day_Suply", "GE65_Bene_Sprsn_Flag",
    "GE65_Tot_Benes",
)

# Measures parsed into whole numbers.
COUNT_COLUMNS = (
    "Tot_Clms", "Tot_Day_Suply", "Tot_Benes",
    "GE65_Tot_Clms", "GE65_Tot_Day_Suply", "GE65_Tot_Benes",
)
# Measures parsed into amounts with two decimals.
AMOUNT_COLUMNS = (
    "Tot_30day_Fills", "Tot_Drug_Cst", "GE65_Tot_30day_Fills", "GE65_Tot_Drug_Cst",
)
# All ten measures in source order.
MEASURE_COLUMNS = tuple(c for c in SOURCE_COLUMNS if c in COUNT_COLUMNS + AMOUNT_COLUMNS)

# Name columns that are trimmed and upper-cased.
NAME_COLUMNS = ("Prscrbr_Last_Org_Name", "Prscrbr_First_Name", "Brnd_Name", "Gnrc_Name")

# Pairs of (age 65+ measure, the total it is part of).
SUBSET_PAIRS = (
    ("GE65_Tot_Clms", "Tot_Clms"),
    ("GE65_Tot_30day_Fills", "Tot_30day_Fills"),
    ("GE65_Tot_Drug_Cst", "Tot_Drug_Cst"),
    ("GE65_Tot_Day_Suply", "Tot_Day_Suply"),
    ("GE65_Tot_Benes", "Tot_Benes"),
)

COUNT_TYPE = "bigint"
AMOUNT_TYPE = "decimal(18,2)"

# A key that only some releases serve.
CREDENTIALS = "Prscrbr_Crdntls"

RELEASE = "release_id"
NPI = "Prscrbr_NPI"
STATE = "Prscrbr_State_Abrvtn"
FIPS = "Prscrbr_State_FIPS"
SPECIALTY = "Prscrbr_Type"
BRAND = "Brnd_Name"
GENERIC = "Gnrc_Name"
CLAIMS = "Tot_Clms"
COST = "Tot_Drug_Cst"
SUPPRESSED = "is_suppressed"

# Columns that describe how a row was landed rather than what the source said;
# they take no part in deduplication.
LANDING_COLUMNS = ("extract_id", "page_offset", "object_index", "landed_at")

# Marker that names the source's own suppression flag columns.
FLAG_MARKER = "Sprsn_Flag"

# Table names inside a data folder.
RAW_TABLE = "rx_prescriber_drug"
PAGES_TABLE = "rx_api_pages"
RELEASES_TABLE = "rx_releases"
CANDIDATES_TABLE = "rx_slice_candidates"
STATE_CODES_TABLE = "rx_state_codes"
