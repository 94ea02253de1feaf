"""Business codes shared by the reports.

These are the fixed vocabularies of the four source systems.
"""

from __future__ import annotations

import datetime as dt

# Subscription plan ids.
TRIAL = 0
BASIC_MONTHLY = 1
PRO_MONTHLY = 2
ANNUAL = 3
CHURN = 4

# Ledger transaction types, as the bank stores them.
DEPOSIT = "deposit"
PURCHASE = "purchase"
WITHDRAWAL = "withdrawal"
LEDGER_TYPES = (DEPOSIT, PURCHASE, WITHDRAWAL)
# Types that take money out of an account.
DEBIT_TYPES = (PURCHASE, WITHDRAWAL)

# End date that marks a node stay that is still open.
OPEN_END = dt.date(9999, 12, 31)

# Retail sales segment codes: the last character gives the age band, the first
# the demographic; anything else is unknown.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "Unknown"
RETAIL = "Retail"
SHOPIFY = "Shopify"

# Clickstream event types.
PAGE_VIEW = 1
CART_ADD = 2
PURCHASE_EVENT = 3
AD_IMPRESSION = 4
AD_CLICK = 5
PURCHASE_EVENT_NAME = "Purchase"
CHECKOUT_PAGE_NAME = "Checkout"
