"""Value lists and patterns the quality rules compare against."""

# Email address shape: local part, one @, a domain with at least one dot and a
# final label of two or more letters. It contains no backslash, so the same
# text works in Python, Spark SQL and other regex dialects.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$"

# Country codes the sales flow accepts after trimming and upper-casing.
VALID_COUNTRIES = ("US", "GB", "CA", "AU", "DE", "FR", "IT", "ES")

# Account statuses the contact flow accepts; the comparison is case-sensitive.
VALID_STATUSES = ("active", "inactive", "pending")
