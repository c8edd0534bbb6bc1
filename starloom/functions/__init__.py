"""Column-level building blocks: every function returns a native Spark Column."""

from starloom.functions.dates import month_start, parse_int_date, plausible_int_date
from starloom.functions.measures import (
    repaired_amount,
    repaired_price,
    repaired_price_from_amount,
)
from starloom.functions.text import (
    code_of,
    flag_unmapped,
    join_key,
    map_codes,
    strip_spaces,
    untrimmed,
)

__all__ = [
    "code_of",
    "flag_unmapped",
    "join_key",
    "map_codes",
    "month_start",
    "parse_int_date",
    "plausible_int_date",
    "repaired_amount",
    "repaired_price",
    "repaired_price_from_amount",
    "strip_spaces",
    "untrimmed",
]
