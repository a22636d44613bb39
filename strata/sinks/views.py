"""Stored views: the result of a SQL query kept as a table and refreshed on demand."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession


def view_query(spark: SparkSession, sql: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Resolve ``sql`` with each input registered under its name.

    The names are registered as temporary views only while the SQL is
    analysed, so they never shadow catalog tables afterwards.
    """
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql)
    finally:
        for name in inputs:
            spark.catalog.dropTempView(name)


def refresh_view(store, name: str, sql: str, inputs: Mapping[str, DataFrame], publish: bool = True) -> int:
    """Recompute the stored view ``name`` from its SQL and write it as a new version.

    Readers keep the previous version until the new one is published.
    Returns the new version number.
    """
    df = view_query(store.spark, sql, inputs)
    version = store.stage(name, df)
    if publish:
        store.publish(name, version)
    return version
