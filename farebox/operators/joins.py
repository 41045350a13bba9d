"""Equi-joins of trips to the zone dimension, and anti joins for orphan keys.

The zone dimension is small and does not grow with the trips, so it is
broadcast; the size is checked first, and a larger dimension falls back to a
shuffled join that adaptive execution can still split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows, counted where they lie."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _role(zones: DataFrame, key: str, role: str, columns: dict[str, str]) -> DataFrame:
    """The dimension with its key and attributes renamed for one end of a trip."""
    return zones.select(
        F.col(key).alias(f"{role}_locationid"),
        *[F.col(src).alias(f"{role}_{dst}") for src, dst in columns.items()],
    )


def join_zone_roles(
    trips: DataFrame,
    zones: DataFrame,
    how: str,
    key: str = "locationid",
    columns: dict[str, str] | None = None,
    pickup: str = "pickup_locationid",
    dropoff: str = "dropoff_locationid",
) -> DataFrame:
    """Join the dimension twice, once per trip end, on ``key``.

    ``columns`` maps dimension columns to the suffix they get after the role
    prefix, e.g. ``{"borough": "borough"}`` gives ``pickup_borough``.
    """
    columns = columns or {"borough": "borough", "zone": "zone"}
    dim = checked_broadcast(zones)
    pu = _role(dim, key, "pickup", columns).withColumnRenamed("pickup_locationid", "_pu_key")
    do = _role(dim, key, "dropoff", columns).withColumnRenamed("dropoff_locationid", "_do_key")
    out = trips.join(pu, F.col(pickup) == F.col("_pu_key"), how).drop("_pu_key")
    return out.join(do, F.col(dropoff) == F.col("_do_key"), how).drop("_do_key")


def join_known_zones(trips: DataFrame, known: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Inner joins to a filtered dimension: a NULL, unmatched or unknown end drops the trip."""
    return join_zone_roles(trips, known, "inner", columns=columns)


def join_all_zones(
    trips: DataFrame,
    lookup: DataFrame,
    pickup: str,
    dropoff: str,
    key: str = "LocationID",
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Inner joins to the raw lookup for both ends; Unknown zones stay, an
    unmatched or NULL end drops the trip. The lookup key is cast to the
    trips' key type, so a text key matches an integer id."""
    key_type = dict(trips.dtypes)[pickup]
    typed = lookup.withColumn(key, F.col(key).cast(key_type))
    return join_zone_roles(trips, typed, "inner", key=key, columns=columns, pickup=pickup, dropoff=dropoff)


def left_join_zones(trips: DataFrame, zones: DataFrame, columns: dict[str, str] | None = None, **kw) -> DataFrame:
    """Left joins: every trip stays, with NULL attributes where no zone matches."""
    return join_zone_roles(trips, zones, "left", columns=columns, **kw)


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` has no ``field`` in ``parent``."""
    keys = checked_broadcast(parent.select(F.col(field).alias("_parent_key")).distinct())
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def orphan_key_counts(
    df: DataFrame,
    columns: dict[str, str],
    parent: DataFrame,
    parent_field: str,
    role: str = "side",
    key: str = "locationid",
    count: str = "rows",
) -> DataFrame:
    """Rows per (role, key) whose non-NULL key is missing from ``parent``.

    ``columns`` maps a role name to the column holding its key, e.g.
    ``{"pickup": "PULocationID", "dropoff": "DOLocationID"}``. The frame is read
    once: both keys of a row become (role, key) pairs, these are counted with a
    partial aggregate (so a hot key costs one row per task), and only the small
    counted table is anti-joined with the parent's keys.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias(role), F.col(column).cast("bigint").alias(key)) for name, column in columns.items()
    ]))
    counted = (
        df.select(pairs.alias("_pair"))
        .select(f"_pair.{role}", f"_pair.{key}")
        .where(F.col(key).isNotNull())
        .groupBy(role, key)
        .agg(F.count(F.lit(1)).alias(count))
    )
    keys = checked_broadcast(parent.select(F.col(parent_field).cast("bigint").alias("_parent_key")).distinct())
    return counted.join(keys, F.col(key) == F.col("_parent_key"), "left_anti")
