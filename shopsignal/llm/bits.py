"""A fixed-size set of 64-bit hashes for tasks that only need a superset."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashFilter:
    """Says of any hash whether it may be in a set; it never denies a member.

    One bit per slot, so its size is the same however large the set is. Users
    must stay right when it wrongly says yes.
    """

    def __init__(self, words: np.ndarray, log_bits: int) -> None:
        self.words, self.log_bits = words, log_bits

    @classmethod
    def of(cls, hashes: DataFrame, column: str, log_bits: int = 24) -> HashFilter:
        """Built by Spark from a long column; at most ``2 ** log_bits / 64`` numbers reach the driver."""
        slot = F.shiftrightunsigned(F.col(column), 64 - log_bits)
        rows = (hashes.where(F.col(column).isNotNull()).select(slot.alias("_slot"))
                .groupBy(F.shiftrightunsigned("_slot", 6).cast("int").alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(_slot & 63 as int))")).alias("bits")))
        table = rows.toArrow()
        words = np.zeros(1 << (log_bits - 6), np.uint64)
        words[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
        return cls(words, log_bits)

    def test(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.log_bits)
        return (self.words[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
