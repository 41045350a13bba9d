"""Scalar column expressions used by the models, loaders and reports.

Each function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so every expression stays inside whole-stage code
generation and no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

from farebox.schemas import MONEY

ColumnOrName = Column | str

# Payment type codes and their descriptions. 0 and 5 are both unknown; any
# other code, and a missing one, has no description.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
    0: "Unknown",
}

# Text layout of trip times in keys, files and messages.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: ColumnOrName) -> Column:
    """A double column with NaN turned into NULL."""
    return F.nanvl(_col(c), F.lit(None).cast(T.DoubleType()))


def whole_number(c: ColumnOrName) -> Column:
    """A stored code or count as bigint.

    Works for integers, doubles and decimal text: the value is read as a
    double, NaN becomes NULL and the result is rounded half up, so ``1``,
    ``1.0`` and ``'1.0'`` all give 1 and a missing value stays NULL. A value no
    bigint can hold (text that is not a number, an infinite double) gives NULL
    rather than failing the job.
    """
    as_double = _col(c).try_cast(T.DoubleType())
    return F.round(null_if_nan(as_double)).try_cast(T.LongType())


def whole_number_text(c: ColumnOrName) -> Column:
    """A stored code as the text of its integer digits (``2.0`` gives ``'2'``)."""
    return whole_number(c).cast(T.StringType())


def to_decimal(c: ColumnOrName, dtype: T.DecimalType = MONEY) -> Column:
    """A double or decimal text as an exact decimal; NaN becomes NULL.

    A value the decimal cannot hold (an infinite double, text that is not a
    number) also gives NULL rather than failing the job.
    """
    column = _col(c)
    return F.when(F.isnan(column.try_cast(T.DoubleType())), None).otherwise(column).try_cast(dtype)


def null_if_sentinel(c: ColumnOrName, sentinel: str = "nan") -> Column:
    """Text that spells a missing value (``'nan'``) turned into NULL."""
    return F.nullif(_col(c), F.lit(sentinel))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``; a NULL part is empty text.

    Times go in as :func:`key_part_time` renders them.
    """
    parts = []
    for c in cols:
        column = _col(c)
        parts.append(F.coalesce(column.cast(T.StringType()), F.lit("")))
    return F.md5(F.concat_ws("-", *parts))


def key_part_time(c: ColumnOrName) -> Column:
    """A trip time as it appears inside a surrogate key: ``yyyy-MM-dd HH:mm:ss``, then any fraction without trailing zeros."""
    return _col(c).cast(T.TimestampType()).cast(T.StringType())


def payment_description(c: ColumnOrName) -> Column:
    """Description of a payment type code; NULL for unknown codes and NULL."""
    column = _col(c)
    expr = None
    for code, text in PAYMENT_DESCRIPTIONS.items():
        expr = (F.when if expr is None else expr.when)(column == F.lit(code), F.lit(text))
    return expr


def replace_text(c: ColumnOrName, old: str, new: str) -> Column:
    """Every exact, case-sensitive occurrence of ``old`` replaced by ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def parse_timestamp(c: ColumnOrName, lenient: bool = True) -> Column:
    """Trip time text as a timestamp.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with a blank or a ``T`` between date and
    time. With ``lenient`` (the default) empty text and impossible dates such
    as ``2019-02-30`` give NULL instead of failing the job.
    """
    text = F.regexp_replace(F.trim(_col(c)), "T", " ")
    if lenient:
        return F.try_to_timestamp(text, F.lit(TIME_FORMAT))
    return F.to_timestamp(text, TIME_FORMAT)


def date_of(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def month_start(c: ColumnOrName) -> Column:
    """Midnight of the first day of the timestamp's month, as a timestamp."""
    return F.date_trunc("month", _col(c))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Calendar days crossed: 23:59 to 00:01 the next day is 1."""
    return F.datediff(_col(end), _col(start))


def hours_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Difference in whole epoch seconds divided by 3600; negative if end is earlier."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(3600.0)


def period_label(c: ColumnOrName) -> Column:
    """``YYYY-MM`` label of a timestamp's month."""
    return F.date_format(_col(c), "yyyy-MM")
