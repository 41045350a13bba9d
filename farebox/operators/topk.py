"""Top-k rows, top-k groups, unordered previews and rows at the maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F



def top_rows(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, largest first, NULLs last.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k``
    and only those reach the final merge.
    """
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows: a preview. Which rows is not defined."""
    return df.limit(n)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals its maximum (all ties).

    The maximum is a scalar subquery, computed once with partial aggregation
    and compared in a plain filter; no window gathers all rows in one task.
    """
    maximum = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == maximum)
