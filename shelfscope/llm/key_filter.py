"""A filter of fixed size that tells which keys may be in a set of any size.

Spark sets one bit for each key, and the bits come together as a few megabytes however many
keys there are. A key of the set is never missed; others pass now and then, the more the
fuller the filter is, so whatever passes has to be looked up exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_PART_BITS = 32768  # what Spark puts into one bitmap


class KeyFilter:
    """Made from a column of 64-bit hashes."""

    def __init__(self, bitmap: np.ndarray | None):
        self._bitmap = bitmap

    @classmethod
    def of(cls, keys: DataFrame, key: str) -> KeyFilter:
        slot = F.pmod(key, F.lit(BITS))
        parts = keys.where(F.col(key).isNotNull()).groupBy(F.floor(slot / _PART_BITS).alias("part")).agg(F.bitmap_construct_agg(slot % _PART_BITS).alias("bits")).collect()
        if not parts:
            return cls(None)
        bitmap = np.zeros(BITS // 8, dtype=np.uint8)
        for part, bits in parts:
            start = part * _PART_BITS // 8
            bitmap[start:start + len(bits)] = np.frombuffer(bits, np.uint8)
        return cls(bitmap)

    def __bool__(self) -> bool:
        return self._bitmap is not None

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        if self._bitmap is None:
            return np.zeros(len(keys), dtype=bool)
        slot = keys % BITS
        return (self._bitmap[slot >> 3] >> (slot & 7) & 1).astype(bool)

    def column(self, key: Column | str) -> Column:
        """Whether a hash may be in the set."""
        if not self:
            return F.lit(False)

        @F.pandas_udf("boolean")
        def passes(keys: pd.Series) -> pd.Series:
            return pd.Series(self.may_hold(keys.to_numpy()))

        return passes(key)
