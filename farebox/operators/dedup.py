"""First row per key, with the row limit applied before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order_by`` ascending, NULLs last.

    Remaining ties are broken by every other column in frame order (ascending,
    NULLs first), so the surviving row does not depend on partitioning.

    Written as ``row_number() == 1``, which Spark plans as a partial group
    limit on each map task, the shuffle, and a final limit: a key repeated in
    many input rows reaches its reducer as at most one row per map task, so a
    hot key cannot overload one task.
    """
    others = [c for c in df.columns if c not in keys and c not in order_by]
    ordering = [F.col(c).asc_nulls_last() for c in order_by] + [F.col(c).asc_nulls_first() for c in others]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_row", F.row_number().over(window)).where(F.col("_row") == 1).drop("_row")
