"""The two customer flows, assembled from the operators.

``contact`` streams an appended contact table through bronze, silver and a
quarantine, then refreshes dimensions and a report. ``sales`` loads sales
records in batch, enforces its rules (one of which can block publishing),
and maintains type 1 and type 2 dimensions and country totals.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str:
    """Plain SQL stating what the job ``name`` returns, for cross-checking in other engines.

    The SQL reads tables registered under their own names.
    """
    return (_HERE / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "mv_country_sales")
