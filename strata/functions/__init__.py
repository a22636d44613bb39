"""Column-level helpers: patterns, cleansing, audit columns."""

from strata.functions.patterns import EMAIL_PATTERN, VALID_COUNTRIES, VALID_STATUSES
from strata.functions.cleanse import (
    add_file_audit,
    add_table_audit,
    cleanse_contact,
    cleanse_sales,
    matches_whole,
    validity_flags,
)

__all__ = [
    "EMAIL_PATTERN",
    "VALID_COUNTRIES",
    "VALID_STATUSES",
    "add_file_audit",
    "add_table_audit",
    "cleanse_contact",
    "cleanse_sales",
    "matches_whole",
    "validity_flags",
]
