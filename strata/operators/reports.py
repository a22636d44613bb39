"""Summary tables: sales by country, customers by state, layer counts."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Money is summed as an exact decimal so the total does not depend on the
# order in which partitions are added; it is reported as a double.
MONEY = "decimal(38,2)"


def country_sales(df: DataFrame, country: str = "country", key: str = "customer_id",
                  amount: str = "sales_amount") -> DataFrame:
    """Per country: non-NULL key count and sum, average, minimum, maximum of amounts.

    NULL countries form their own group. NULL amounts are left out of the
    four amount measures, so the average is not total_sales / total_customers.
    """
    a = F.col(amount)
    exact = F.sum(a.cast(MONEY))
    return df.groupBy(country).agg(
        F.count(key).alias("total_customers"),
        exact.cast("double").alias("total_sales"),
        (exact.cast("double") / F.count(a)).alias("average_sales"),
        F.min(a).alias("minimum_sales"),
        F.max(a).alias("maximum_sales"),
    )


def countries_by_sales(df: DataFrame) -> DataFrame:
    """Countries by total sales, largest first, NULL totals last."""
    return df.orderBy(F.col("total_sales").desc_nulls_last(), F.col("country").asc_nulls_last())


def customers_by_state(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per state and status: row count and exact distinct keys, NULL groups first."""
    return in_state_order(
        df.groupBy("state", "status")
        .agg(F.count(F.lit(1)).alias("customer_count"),
             F.countDistinct(key).alias("unique_customers")))


def add_up_states(parts: DataFrame) -> DataFrame:
    """One report out of several made by :func:`customers_by_state`, if no key is in more than one of them."""
    return in_state_order(
        parts.groupBy("state", "status")
        .agg(F.sum("customer_count").alias("customer_count"),
             F.sum("unique_customers").alias("unique_customers")))


def in_state_order(report: DataFrame) -> DataFrame:
    """By state and status, NULL groups first. Stored rows have no order, so readers sort them again."""
    return report.orderBy(F.col("state").asc_nulls_first(), F.col("status").asc_nulls_first())


def row_count(df: DataFrame, label: str, column: str = "layer") -> DataFrame:
    """A one-row DataFrame ``(label, row_count)``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias(column), F.col("row_count").cast("bigint").alias("row_count"))


def layer_counts(layers: Mapping[str, DataFrame], column: str = "layer") -> DataFrame:
    """One ``(layer, row_count)`` row per named DataFrame, as a union of counts."""
    parts = [row_count(df, name, column) for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
