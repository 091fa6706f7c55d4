"""A filter of bounded size that tells which numbers surely aren't in a table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 27  # 2 ** 27 bits take 16 MB


@dataclass
class Members:
    """True for all numbers of the table and, while it fits, for few others."""

    bits: int
    table: Broadcast

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        slot = numbers.astype(np.int64) & ((1 << self.bits) - 1)
        return (self.table.value[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1 == 1


def members(table: DataFrame, column: str) -> Members:
    """Filter of the ``bigint`` column; a table too large for ``MAX_BITS`` gets a less selective one."""
    numbers = table.select(F.col(column).alias("x")).where("x is not null")
    bits = min(MAX_BITS, max(16, int(numbers.count() * 16).bit_length()))
    slot = F.col("x").bitwiseAND((1 << bits) - 1)
    words = (numbers.groupBy(F.shiftright(slot, 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(x & 31 as int))")).alias("set")).toPandas())
    packed = np.zeros(1 << (bits - 5), dtype=np.uint32)
    packed[words.word.to_numpy(dtype=np.int64)] = words.set.to_numpy(dtype=np.int64)
    return Members(bits, table.sparkSession.sparkContext.broadcast(packed))
