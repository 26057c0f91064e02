"""Small tables of bits that tell most codes of a set from all others inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most slots of a table (128 MB). A full table only lets more codes pass, but
#: then nearly everything it should rule out travels on.
MOST_SLOTS = 1 << 30


def bit_table(codes: DataFrame) -> np.ndarray:
    """A bit for the slot of every 64-bit ``code``, with 16 slots or more to a code while they suffice."""
    codes = codes.select("code").persist()
    try:
        slots = min(MOST_SLOTS, 1 << max(16, (16 * codes.count()).bit_length()))
        slot = F.col("code").bitwiseAND(F.lit(slots - 1))
        bits = F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")
        filled = codes.groupBy(F.shiftright(slot, 6).alias("at")).agg(bits).toArrow()
    finally:
        codes.unpersist()
    table = np.zeros(slots // 64, "<i8")
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint8)


def may_hold(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """False only for codes that are not in the table."""
    slot = (codes & np.uint64(8 * len(table) - 1)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7)) & 1 == 1
