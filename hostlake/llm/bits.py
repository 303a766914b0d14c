"""Bit tables: a fixed-size summary of a set of numbers that tells most of what is not in it.

A number outside the set may be taken for a member, never the other way round.  So a table can
only save work; what it lets through is still checked exactly.  Its size is the same for any input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**27 bits, 16 MB.
MASK = (1 << 27) - 1


def bit_table(rows: DataFrame, value: Column) -> np.ndarray:
    """Table of the low 27 bits of a whole-number column."""
    slot = rows.select(value.bitwiseAND(MASK).alias("slot"))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    found = slot.groupBy(F.shiftright("slot", 6).alias("at")).agg(bits).toArrow()
    table = np.zeros((MASK + 1) >> 6, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for values that are certainly not in the table's set."""
    slot = values.astype(np.int64) & MASK
    return (table[slot >> 6] >> (slot & 63)) & 1 == 1
