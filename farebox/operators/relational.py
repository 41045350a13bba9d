"""Projections, renames, casts, filters and unions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from farebox.functions.expressions import null_if_nan, whole_number, whole_number_text


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns named in ``mapping``; others are kept."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def strip_prefixes(df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Drop a leading prefix such as ``lpep_`` or ``tpep_`` from column names."""
    mapping = {}
    for name in df.columns:
        for prefix in prefixes:
            if name.startswith(prefix):
                mapping[name] = name[len(prefix):]
                break
    return rename_columns(df, mapping)


def select_common(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the columns both frames have, in the left frame's order."""
    shared = [c for c in left.columns if c in set(right.columns)]
    return left.select(*shared), right.select(*shared)


def conform(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Force a frame to fixed types, column by column, in the schema's order.

    Integral targets go through :func:`whole_number`, so ``1``, ``1.0`` and
    ``'1.0'`` agree and NaN becomes NULL; a string target from a number keeps
    its integer digits; doubles lose NaN. A column missing from the frame
    becomes a typed NULL; names match in any case. Columns named in ``keep`` follow unchanged.
    """
    source_types = {f.name.lower(): f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        name, target = field.name, field.dataType
        if name.lower() not in source_types:
            columns.append(F.lit(None).cast(target).alias(name))
            continue
        source = source_types[name.lower()]
        c = F.col(name)
        if source == target and not isinstance(target, (T.DoubleType, T.FloatType)):
            columns.append(c.alias(name))
        elif isinstance(target, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            if isinstance(source, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
                columns.append(c.cast(target).alias(name))
            else:
                columns.append(whole_number(c).cast(target).alias(name))
        elif isinstance(target, T.StringType) and isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
            columns.append(whole_number_text(c).alias(name))
        elif isinstance(target, (T.DoubleType, T.FloatType)):
            columns.append(null_if_nan(c.cast(T.DoubleType())).cast(target).alias(name))
        else:
            columns.append(c.cast(target).alias(name))
    return df.select(*columns, *keep)


def filter_all_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows where every listed column is NULL."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns]))


def known_zones(zones: DataFrame, borough: str = "borough") -> DataFrame:
    """Zones whose borough is known: not ``'Unknown'`` and not NULL."""
    return zones.where(F.col(borough) != F.lit("Unknown"))


def drop_zero_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Drop trips with a count of 0 and keep trips whose count is missing."""
    return df.where(~F.col(column).eqNullSafe(F.lit(0)))


def _day_bounds(day: dt.date | str) -> tuple[Column, Column]:
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return _timestamp(day), _timestamp(day + dt.timedelta(days=1))


def _timestamp(day: dt.date) -> Column:
    """Midnight of ``day`` in the session's zone (UTC for every job)."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast(T.TimestampType())


def filter_on_date(df: DataFrame, columns: Iterable[str], day: dt.date | str) -> DataFrame:
    """Rows whose listed timestamps all fall on ``day`` (a half-open range, so it prunes)."""
    start, end = _day_bounds(day)
    cond = reduce(lambda a, b: a & b, [(F.col(c) >= start) & (F.col(c) < end) for c in columns])
    return df.where(cond)


def filter_date_range(
    df: DataFrame,
    column: str,
    first: dt.date | str,
    last: dt.date | str,
    partition_column: str | None = None,
) -> DataFrame:
    """Rows whose timestamp falls on a day from ``first`` to ``last``, inclusive.

    The timestamp is compared with a half-open range so the filter reaches the
    Parquet scan; when the table is partitioned by a derived date column, the
    same range is also applied to that column so Spark reads only the matching
    partitions.
    """
    first = dt.date.fromisoformat(first) if isinstance(first, str) else first
    last = dt.date.fromisoformat(last) if isinstance(last, str) else last
    start, _ = _day_bounds(first)
    _, end = _day_bounds(last)
    cond = (F.col(column) >= start) & (F.col(column) < end)
    if partition_column is not None:
        cond = F.col(partition_column).between(F.lit(first), F.lit(last)) & cond
    return df.where(cond)


def filter_years(df: DataFrame, column: str, years: Iterable[int]) -> DataFrame:
    """Rows whose timestamp lies in one of the given calendar years, as ranges."""
    conds = [
        (F.col(column) >= _timestamp(dt.date(y, 1, 1))) & (F.col(column) < _timestamp(dt.date(y + 1, 1, 1)))
        for y in sorted(set(years))
    ]
    return df.where(reduce(lambda a, b: a | b, conds))


def filter_day_of_month(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows whose timestamp falls on day ``n`` of any month."""
    return df.where(F.dayofmonth(column) == F.lit(n))


def union_services(frames: Mapping[str, DataFrame], tag: str = "service_type") -> DataFrame:
    """``UNION ALL`` by name of frames that share columns, each tagged with its key."""
    tagged = [df.withColumn(tag, F.lit(value)) for value, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)
