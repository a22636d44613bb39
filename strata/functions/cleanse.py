"""Cleansing, validity flags and audit columns.

All helpers return Columns or DataFrames built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.patterns import EMAIL_PATTERN, VALID_COUNTRIES

CONTACT_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "status",
    "registration_date",
)


def matches_whole(c: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern``.

    Java's ``$`` also matches before a final line break, so ``a@b.com\\n``
    would pass a plain ``rlike``. The anchors are replaced by ``\\A`` and
    ``\\z`` so that a trailing line break fails. NULL input gives NULL.
    """
    core = pattern.removeprefix("^").removesuffix("$")
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(r"\A(?:" + core + r")\z")


def cleanse_contact(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim both names, upper-case and trim the email, keep the contact columns.

    ``keep`` lists extra columns to carry, such as the ingestion time and the
    append sequence that later steps order by.
    """
    return df.select(
        "customer_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        F.trim(F.upper("email")).alias("email"),
        *CONTACT_COLUMNS[4:],
        *keep,
    )


def cleanse_sales(df: DataFrame, trim_name: bool = True) -> DataFrame:
    """Trim name and email, trim and upper-case the country.

    ``trim`` strips U+0020 spaces only; tabs and line breaks stay.
    """
    cols = {
        "email": F.trim("email"),
        "country": F.upper(F.trim("country")),
    }
    if trim_name:
        cols = {"customer_name": F.trim("customer_name"), **cols}
    return df.withColumns(cols)


def validity_flags(df: DataFrame, pattern: str = EMAIL_PATTERN,
                   countries: tuple[str, ...] = VALID_COUNTRIES) -> DataFrame:
    """Add nullable ``email_valid`` and ``country_valid`` flags."""
    return df.withColumns({
        "email_valid": matches_whole("email", pattern),
        "country_valid": F.col("country").isin(*countries),
    })


def add_table_audit(df: DataFrame, source_name: str, clock: Column | None = None) -> DataFrame:
    """Add ``ingestion_timestamp`` and a constant ``source_file`` naming the source table."""
    clock = F.current_timestamp() if clock is None else clock
    return df.withColumns({
        "ingestion_timestamp": clock,
        "source_file": F.lit(source_name),
    })


def add_file_audit(df: DataFrame, file_column: Column, clock: Column | None = None,
                   today: Column | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``, ``source_file_name`` and ``load_date``.

    ``file_column`` is usually ``_metadata.file_path`` taken at the scan.
    """
    clock = F.current_timestamp() if clock is None else clock
    today = F.current_date() if today is None else today
    return df.withColumns({
        "ingestion_timestamp": clock,
        "source_file_name": file_column,
        "load_date": today,
    })
