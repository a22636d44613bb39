"""Intermediate tables of one job run, kept in the shared folder.

Writing an intermediate result and reading it back cuts the lineage: what was
written survives lost executors and is computed only once.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from strata.session import run_folder


class Scratch:
    """A new folder for one run; only what this object wrote is ever removed.

    Tables that are no longer needed can be dropped early. The rest goes when
    the Python process ends, because results returned to a caller may still
    read from it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        atexit.register(self._remove, self.folder)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the stored rows."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table written by :meth:`save`; nothing may read it afterwards."""
        self._remove(f"{self.folder}/{name}")

    def _remove(self, path: str) -> None:
        try:
            context = self.spark.sparkContext
            target = context._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
        except Exception:  # the session has ended: the folder stays for the cluster's own clean-up
            pass
