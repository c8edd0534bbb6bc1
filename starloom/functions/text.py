"""Text rules shared by cleansing, joins and checks.

Trimming removes ASCII spaces (U+0020) only; tabs, carriage returns and no-break spaces
are data. Spark's ``trim``/``rtrim`` already behave this way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove ASCII spaces at both ends."""
    return F.trim(_col(c))


def code_of(c: str | Column) -> Column:
    """The comparable form of a code: spaces trimmed at both ends, upper case."""
    return F.upper(F.trim(_col(c)))


def map_codes(
    c: str | Column,
    mapping: Mapping[str, str],
    otherwise: str | Column | None = "Unknown",
) -> Column:
    """Decode a code column with one CASE expression.

    ``mapping`` keys are compared with the trimmed, upper-cased value, so ``' m '`` and
    ``'M'`` decode alike. Anything unlisted, blank or NULL gives ``otherwise``.
    """
    code = code_of(c)
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == key, F.lit(label)) if expr is None else expr.when(code == key, F.lit(label))
    fallback = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return fallback if expr is None else expr.otherwise(fallback)


def flag_unmapped(c: str | Column, mapping: Mapping[str, str], missing: str = "Unknown") -> Column:
    """Decode like ``map_codes`` but tell a missing code from an invalid one.

    NULL or blank gives ``missing``; a listed code its label; any other value ``'error'``.
    """
    raw = _col(c)
    code = code_of(raw)
    return F.when(raw.isNull() | (code == ""), F.lit(missing)).otherwise(
        map_codes(raw, mapping, otherwise="error")
    )


def untrimmed(c: str | Column) -> Column:
    """True where the value has an ASCII space at either end; NULL for NULL."""
    col = _col(c)
    return col != F.trim(col)


def join_key(c: str | Column) -> Column:
    """Equality form of a text key: case-sensitive, trailing spaces ignored."""
    return F.rtrim(_col(c))
