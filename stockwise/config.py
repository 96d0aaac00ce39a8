"""Site constants and default run parameters.

Values that describe the site (master org, excluded orgs, WIP accounts, cost
type of conversions, retry limits) live here so that operators take them as
keyword arguments with these defaults instead of hard-coding them.
"""

from __future__ import annotations

import datetime as dt

# Item master organisation: product form and master item checks read it.
MASTER_ORG_ID = 122

# Org codes left out of valuation reports and cost copies.
EXCLUDED_ORG_CODES = ("LEG", "ZZZ")

# Natural accounts (third account segment) that carry work in progress.
WIP_NATURAL_ACCOUNTS = ("13921", "13922", "13927")

# Cost type that converted discrete costs are loaded into.
CONVERSION_COST_TYPE_ID = 3

# Frozen (standard) discrete cost type.
FROZEN_COST_TYPE_ID = 1

# Receipt retries: default attempt limit and the counter value that is reset.
MAX_ATTEMPTS = 5
ATTEMPT_RESET_THRESHOLD = 98

# Days of movement archive to keep.
ARCHIVE_RETENTION_DAYS = 7

# Process cost classes that the process costing model understands.
KNOWN_PROCESS_CLASSES = ("RMW", "MAT_OH", "RES_COST", "RES_OH", "YIELD_RES", "FG_MTL", "PKG_MTL")

# Default run date used by the packaged jobs: the end of the June 2025 period.
DEFAULT_AS_OF = dt.date(2025, 6, 30)

# Default cut-off for the receipt attempt reset.
DEFAULT_RESET_SINCE = dt.datetime(2024, 1, 1)

# Default request-id cut-off of the interface error extract.
DEFAULT_REQUEST_CUTOFF = 0
