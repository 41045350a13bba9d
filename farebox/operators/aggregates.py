"""Counts, sums, grouped summaries and shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def summarize(df: DataFrame, keys: Mapping[str, Column | str], aggregates: Mapping[str, Column]) -> DataFrame:
    """Group by named key expressions and compute named aggregates.

    Spark plans this as a partial aggregate before the shuffle and a final one
    after it, so only one row per group and map task crosses the network.
    """
    key_cols = [(F.col(k) if isinstance(k, str) else k).alias(name) for name, k in keys.items()]
    return df.groupBy(*key_cols).agg(*[agg.alias(name) for name, agg in aggregates.items()])


def count_distinct(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(column)).alias(name))


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """The distinct values themselves; NULL is one of them when present."""
    return df.select(F.col(column).alias(alias or column)).distinct()


def share_by(df: DataFrame, keys: Sequence[str], count_name: str = "trips", share_name: str = "share_pct") -> DataFrame:
    """Rows per group and each group's percentage of all rows.

    The total is a scalar subquery summing the group counts, so the input is
    aggregated once and no window gathers rows into one partition.
    """
    counts = count_by(df, *keys, name=count_name)
    total = counts.agg(F.sum(count_name).cast("double")).scalar()
    return counts.withColumn(share_name, F.lit(100.0) * F.col(count_name) / total)
