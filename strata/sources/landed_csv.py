"""CSV files landed in a drop folder, parsed in Spark with an evolving schema.

Files arrive as rows of ``(file_path, landed_at, content)``: either read from
a folder with ``wholetext`` (see :func:`read_landed_folder`) or delivered as a
table. Headers change over time: columns are matched by name, never by
position, so a reordered header maps correctly and an added column appears
as a new nullable column (NULL for rows of older files). Column types come
from hints (everything else is a string), so values such as ZIP codes keep
their leading zeros; a type that conflicts with the stored schema fails.

Parsing is one pass over the files, whatever their headers: each text is cut
into records, where line breaks inside quotes don't count, and each record's
fields are looked up by their place in the file's own header. Files too large
for one task are cut by :mod:`strata.sources.large_csv`, which gives the same
records.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types of the numeric sales columns; every other column is read as a string.
SALES_TYPES = {"sales_amount": "DOUBLE", "quantity": "INT"}

CORRUPT = "_corrupt_record"

# RFC 4180 quoting: a quoted field may hold commas, line breaks and doubled
# quotes. One whose quote stays open reaches to the end of the file.
_PLAIN = r"(?:[^,\r\n]|\r(?!\n))*+"
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}(?:"|\z){_PLAIN}|(?!"){_PLAIN})'
_RECORD = rf"\r?\n({_FIELD}(?:,{_FIELD})*+)"

SCHEMA_COLUMNS = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("first_file", T.StringType(), False),
])


class SchemaConflict(ValueError):
    """A column arrived with a type different from the one already stored."""


def read_landed_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """One row per CSV file in ``folder``: path, modification time and whole text."""
    return (spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_modification_time").alias("landed_at"),
                    F.col("value").alias("content")))


def stream_landed_folder(spark: SparkSession, folder: str, glob: str = "*.csv",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream each CSV file that lands in ``folder`` once, as ``(file_path, landed_at, content)``.

    Each file is read whole (``wholetext``); the stream's checkpoint
    remembers which files were ingested, so a triggered run picks up only
    new files.
    """
    r = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"))


def _split(record: Column) -> Column:
    """The fields of a record as they are written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))


def _values(fields: Column) -> Column:
    """Fields without their quotes."""
    def plain(f: Column) -> Column:
        inner = F.regexp_replace(f, f'^"({_QUOTED[1:]})"?', "$1")
        return F.when(f.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(fields, plain)


def header_names(record: Column) -> Column:
    """The column names in a header record."""
    return _values(_split(record))


def records(files: DataFrame) -> DataFrame:
    """One row per non-empty record: file_path, landed_at, header (its names), line_number, line.

    CRLF and LF endings are both accepted; a missing final line break is fine.
    The first non-empty record is the header. ``line_number`` counts records
    and empty lines from there.
    """
    found = F.regexp_extract_all(F.concat(F.lit("\n"), "content"), F.lit(_RECORD), F.lit(1))
    first = F.get(F.filter("__records", lambda r: r != ""), F.lit(0))
    # All that is computed per file comes before the explode; otherwise each record would carry the whole file along.
    return (files.select("file_path", "landed_at", found.alias("__records")).withColumn("__first", first)
            .withColumns({"header": header_names(F.col("__first")), "__at": F.array_position("__records", F.col("__first")).cast("int")})
            .select("file_path", "landed_at", "header", "__at", F.posexplode_outer("__records").alias("line_number", "line"))
            .withColumn("line_number", F.col("line_number") - F.col("__at") + 1).drop("__at")
            .filter((F.col("line_number") > 0) & (F.col("line") != "")))


def header_columns(files: DataFrame) -> DataFrame:
    """One row per (file, header column): file_path, landed_at, column_name, header_position."""
    first = F.regexp_extract("content", rf"\A(?:\r?\n)*+({_FIELD}(?:,{_FIELD})*+)", 1)
    return (files.select("file_path", "landed_at", F.posexplode(header_names(first)).alias("header_position", "column_name"))
            .filter(F.col("column_name") != ""))


def evolved_schema(files: DataFrame, types: Mapping[str, str] = SALES_TYPES) -> DataFrame:
    """Columns of the evolving table, in order of first appearance.

    Files are taken in ``landed_at`` order, then by path. The first file's
    columns come first in its header order; each later new column is added
    at the end. ``first_file`` is the first file whose header has it.
    """
    cols = header_columns(files)
    first = cols.groupBy("column_name").agg(
        F.min(F.struct("landed_at", "file_path", "header_position")).alias("f"))
    data_type = F.lit("STRING")
    for name, t in types.items():
        data_type = F.when(F.col("column_name") == name, F.lit(t.upper())).otherwise(data_type)
    # One row per distinct column name, so numbering them in a single task is cheap.
    order = Window.orderBy("f.landed_at", "f.file_path", "f.header_position")
    return first.select(
        "column_name",
        data_type.alias("data_type"),
        F.row_number().over(order).cast("int").alias("position"),
        F.col("f.file_path").alias("first_file"),
    )


def merge_schema(stored: list[tuple[str, str]], incoming: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Add incoming columns not yet stored at the end; fail on a type conflict.

    Both lists hold ``(column_name, data_type)`` in table order. A column
    never disappears.
    """
    known = dict(stored)
    out = list(stored)
    for name, t in incoming:
        if name in known:
            if known[name] != t:
                raise SchemaConflict(f"column {name!r} is stored as {known[name]} but arrived as {t}")
        else:
            known[name] = t
            out.append((name, t))
    return out


def parse(files: DataFrame, columns: list[tuple[str, str]] | None = None,
          types: Mapping[str, str] = SALES_TYPES) -> DataFrame:
    """Parse every record of every file into the evolved table.

    ``columns`` is the table's ``(column_name, data_type)`` list; by default
    it is derived from the files. Records with a different number of fields
    than their header (for example a truncated last line), or with a quote that
    stays open, are kept, with their raw text in ``_corrupt_record``. Empty
    fields are NULL. Values that do not fit a typed column become NULL. Output:
    the table's columns, then file_path, landed_at, line_number and
    ``_corrupt_record``.
    """
    if columns is None:
        columns = [(r.column_name, r.data_type) for r in
                   evolved_schema(files, types).orderBy("position").collect()]
    return table_rows(split_records(records(files)), columns)


def split_records(found: DataFrame) -> DataFrame:
    """Records (see :func:`records`) with their ``fields``, and with the raw text of damaged ones in ``_corrupt_record``."""
    split = found.withColumn("__fields", _split(F.col("line")))
    whole = (F.size("__fields") == F.size("header")) & ~F.element_at("__fields", -1).rlike(rf"^{_QUOTED}\z")
    if "cut" in found.columns:
        whole = whole & ~F.col("cut")
    return split.select("file_path", "landed_at", "header", "line_number", _values(F.col("__fields")).alias("fields"),
                        F.when(~whole, F.col("line")).alias(CORRUPT))


def table_rows(split: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """The fields of :func:`split_records` under the table's ``columns``, looked up in each record's own header."""
    def value(name: str, data_type: str) -> Column:
        place = F.array_position("header", name).cast("int") - 1  # -1, which gives NULL, if the file has no such column
        text = F.nullif(F.get("fields", place), F.lit(""))
        return (text if data_type == "STRING" else text.try_cast(data_type)).alias(name)

    return split.select(*[value(n, t) for n, t in columns], "file_path", "landed_at", "line_number", CORRUPT)
