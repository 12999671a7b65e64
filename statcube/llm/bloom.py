"""A bounded-size Bloom filter for dropping non-matching rows before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_MAX_SLOTS = 1 << 22
_HASHES_PER_SLOT = 4
_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """Each hash sets three bits of one 64-bit slot. Overfilling only adds false positives."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "BloomFilter":
        """Build a filter from the ``hash`` column of a materialized DataFrame."""
        n_slots = min(_MAX_SLOTS, 1 << (df.count() // _HASHES_PER_SLOT).bit_length())
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        slot_bits = df.groupBy(expr(f"int(hash & {n_slots - 1}) AS slot"))
        slot_bits = slot_bits.agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
        slots = np.zeros(n_slots, np.int64)
        slots[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
        return cls(slots)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        slots = self.slots.take(hashes & (len(self.slots) - 1))
        all_bits_set = np.ones(len(hashes), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= slots >> ((hashes >> shift) & 63)
        return all_bits_set.astype(bool)
