"""Column expressions: each function builds a native Spark expression."""

from farebox.functions.expressions import (
    date_of,
    days_between,
    hours_between,
    month_start,
    null_if_nan,
    null_if_sentinel,
    parse_timestamp,
    payment_description,
    period_label,
    replace_text,
    surrogate_key,
    to_decimal,
    whole_number,
    whole_number_text,
)
