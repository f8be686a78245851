"""Column expressions shared by the loaders, features and scoring.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(at: str | Column, birth: str | Column) -> Column:
    """Completed calendar years from ``birth`` to ``at``.

    The year difference, less one when ``at``'s month and day come before the
    birthday's; someone born 29 February turns a year older on 1 March in
    common years.  NULL when either date is NULL.  Negative ages are kept.
    """
    at, birth = col_of(at), col_of(birth)
    before_birthday = (F.month(at) < F.month(birth)) | (
        (F.month(at) == F.month(birth)) & (F.dayofmonth(at) < F.dayofmonth(birth)))
    return (F.year(at) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def code_equals(c: str | Column, code: str) -> Column:
    """Exact, case-sensitive code match."""
    return col_of(c) == F.lit(code)


def code_prefix(c: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix match (``LIKE 'x%'``)."""
    return col_of(c).startswith(prefix)


def has_keyword(c: str | Column, word: str) -> Column:
    """Case-insensitive substring match (``ILIKE '%x%'``)."""
    return F.lower(col_of(c)).contains(word.lower())


def day_number(c: str | Column) -> Column:
    """Days since 1970-01-01 of a date, for integer range frames."""
    return F.datediff(col_of(c), F.lit("1970-01-01").cast("date"))
