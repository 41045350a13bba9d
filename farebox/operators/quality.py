"""Data tests: each returns the failing rows or values, and passes when there are none.

``quality_report`` runs a table's tests together: the row-level tests share a
single scan and aggregate (relationship tests join a broadcast key set), and
uniqueness tests add one grouped aggregate each, evaluated as scalar
subqueries. The report has one row per test.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from farebox.operators.joins import checked_broadcast

WARN, ERROR = "warn", "error"


def check_unique(df: DataFrame, column: str, name: str = "occurrences") -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable, name: str = "failures") -> DataFrame:
    """One row per non-NULL value outside ``values``, with the rows holding it."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
    )


# Type families a type test may name: 'integer' accepts any integral type and
# 'numeric' any decimal.
_FAMILIES = {
    "INTEGER": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "NUMERIC": (T.DecimalType,),
}


def type_accepted(dtype: T.DataType, accepted: Iterable[str]) -> bool:
    """Whether a declared type matches one of the listed names, ignoring case."""
    name = dtype.simpleString().upper()
    for wanted in accepted:
        wanted = wanted.upper()
        if wanted in _FAMILIES and isinstance(dtype, _FAMILIES[wanted]):
            return True
        if name == wanted or name.split("(")[0] == wanted:
            return True
    return False


def check_type_in(schema: T.StructType, column: str, accepted: Iterable[str], strict: bool = False) -> tuple[str | None, bool]:
    """Declared type of ``column`` in upper case, and whether it is accepted.

    A missing column passes unless ``strict``.
    """
    by_name = {f.name.lower(): f.dataType for f in schema.fields}
    dtype = by_name.get(column.lower())
    if dtype is None:
        return None, not strict
    return dtype.simpleString().upper(), type_accepted(dtype, accepted)


def column_type_report(
    spark: SparkSession,
    models: dict[str, T.StructType],
    expectations: dict[str, Sequence[str]],
    strict: bool = False,
) -> DataFrame:
    """Rows of (model, column_name, actual_type, passed) for each model and expectation."""
    rows = []
    for model, schema in models.items():
        for column, accepted in expectations.items():
            actual, passed = check_type_in(schema, column, accepted, strict)
            rows.append((model, column, actual, passed))
    out_schema = T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, out_schema)


@dataclass(frozen=True)
class DataTest:
    """One declared test of a table column."""

    kind: str  # 'unique', 'not_null', 'relationships' or 'accepted_values'
    column: str
    severity: str = WARN
    values: tuple = ()
    parent: DataFrame | None = field(default=None, compare=False, hash=False)
    parent_field: str | None = None


def quality_report(model: str, df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Run a table's tests; one row per test with its failures and status.

    ``status`` is ``pass`` with no failures, else ``warn`` or ``fail`` by severity.
    Failures count rows for not-null and relationship tests, and distinct values
    for unique and accepted-values tests.
    """
    scanned = df
    counts = {}
    for i, test in enumerate(tests):
        c = F.col(test.column)
        if test.kind == "not_null":
            counts[i] = F.count_if(c.isNull())
        elif test.kind == "relationships":
            marker = f"_matched_{i}"
            keys = checked_broadcast(
                test.parent.select(F.col(test.parent_field).alias(f"_key_{i}")).distinct().withColumn(marker, F.lit(True))
            )
            scanned = scanned.join(keys, c == F.col(f"_key_{i}"), "left")
            counts[i] = F.count_if(c.isNotNull() & F.col(marker).isNull())
        elif test.kind == "accepted_values":
            counts[i] = F.count_distinct(F.when(~c.isin(list(test.values)), c))
        elif test.kind != "unique":
            raise ValueError(f"unknown test kind {test.kind!r}")
    aggs = [expr.cast("bigint").alias(f"t{i}") for i, expr in counts.items()]
    summary = scanned.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    for i, test in enumerate(tests):
        if test.kind == "unique":
            repeated = check_unique(df, test.column).agg(F.count(F.lit(1)))
            summary = summary.withColumn(f"t{i}", repeated.scalar())
    long = summary.unpivot([], [f"t{i}" for i in range(len(tests))], "test_index", "failures")
    meta = F.create_map(*[
        x for i, t in enumerate(tests)
        for x in (F.lit(f"t{i}"), F.struct(F.lit(t.kind).alias("test"), F.lit(t.column).alias("column_name"), F.lit(t.severity).alias("severity")))
    ])
    info = meta[F.col("test_index")]
    return long.select(
        F.lit(model).alias("model"),
        info["test"].alias("test"),
        info["column_name"].alias("column_name"),
        info["severity"].alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").when(info["severity"] == ERROR, "fail").otherwise("warn").alias("status"),
    )
