"""Table scans, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_table(spark: SparkSession, path: str, file_column: str | None = None) -> DataFrame:
    """Read a whole Parquet table.

    With ``file_column`` set, the scanned file's path is added under that
    name, taken from the scan's ``_metadata`` so it survives projections.
    """
    df = spark.read.parquet(path)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_path"))
    return df


def stream_table(spark: SparkSession, folder: str, schema, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that appear in ``folder``.

    Each file is read once; the stream's checkpoint remembers which files
    were processed. ``glob`` restricts the stream to matching file names. A
    plain name picks one table out of a folder that holds several, be it a
    single file or a folder of files.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob and "*" not in glob:
        # Braces make the name a pattern: Spark streams a plain path only if it is a folder.
        return r.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{{{glob}}}")
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.parquet(folder)


def split_table_path(path: str) -> tuple[str, str]:
    """``/a/b/t.parquet`` -> (``/a/b``, ``t.parquet``): folder and name for streaming."""
    path = path.rstrip("/")
    folder, _, name = path.rpartition("/")
    return folder or "/", name
