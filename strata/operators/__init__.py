"""Row-set operators: quality rules, deduplication, dimensions, change feeds, reports."""
