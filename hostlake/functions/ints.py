"""Strict base-10 int64 parsing.

``try_cast`` trims white space and accepts forms the exporters never write,
so the text is first checked against an anchored pattern: an optional sign
and digits only.  Overflow gives NULL through ``try_cast``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT64_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_int64(text: Column) -> Column:
    """bigint of ``text`` when it is exactly a signed base-10 int64, else NULL."""
    return F.when(text.rlike(INT64_PATTERN), text.try_cast("bigint"))
