"""Reading the seqnum id and seqnum out of journal cursor text.

Cursors look like ``s=<seqnum id>;i=<hex seqnum>;b=...;m=...;t=...;x=...``.
The hex is unpadded, so cursors are never ordered as text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = r"\A[0-9a-fA-F]+\z"


def _field(cursor: Column, name: str) -> Column:
    """Text after ``name=`` up to the next ';' (or the end); NULL when the field is absent."""
    found = cursor.rlike(rf"(^|;){name}=")
    return F.when(found, F.regexp_extract(cursor, rf"(?:^|;){name}=([^;]*)", 1))


def cursor_sid(cursor: Column) -> Column:
    """Seqnum id of a cursor, NULL when missing."""
    return _field(cursor, "s")


def cursor_seq(cursor: Column) -> Column:
    """Seqnum of a cursor from its hex ``i=`` field (either case), NULL when missing or not int64 hex."""
    h = _field(cursor, "i")
    # conv returns an unsigned decimal string; keep it only when it fits int64.
    ok = h.rlike(_HEX) & (F.length(F.regexp_replace(h, r"^0+", "")) <= 16)
    dec = F.conv(h, 16, 10)
    return F.when(ok, dec.try_cast("decimal(20,0)")).try_cast("bigint")
