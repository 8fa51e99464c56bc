"""Column expressions: parsing, normalisation and rule helpers."""

from starmart.functions.parsing import (
    as_decimal,
    as_int,
    clean_initcap,
    clean_lower,
    clean_upper,
    parse_date,
    parse_time_of_day,
    parse_timestamp,
)
from starmart.functions.rules import (
    band,
    flag,
    floor_at_zero,
    is_missing,
    null_out_of_range,
    null_if_negative,
)
