"""A bounded-size Bloom filter that is built in Spark and queried from Python tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY, PROBES = 64, 5
# 64 MB. Exceeding the capacity only raises the false positive rate.
MAX_BITS = 2**29


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter over non-negative keys, with no false negatives and rare false positives."""

    bits: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter":
        """Build a filter from the ``key`` column of a materialized DataFrame."""
        # Use an odd size so that a key's high bits also affect the bit index.
        num_bits = min(max(keys.count(), 16) * BITS_PER_KEY, MAX_BITS) - 3
        bit_indices_sql = ", ".join(
            _bit_index("key", num_bits, probe) for probe in range(PROBES)
        )
        nonzero_cells = (
            keys.selectExpr(f"explode(array({bit_indices_sql})) AS slot")
            .groupBy(F.expr("slot div 64"))
            .agg(F.expr("bit_or(1L << int(slot % 64))"))
        )
        cell_indices, values = (
            column.to_numpy() for column in nonzero_cells.toArrow().columns
        )
        cells = np.zeros(num_bits // 64 + 1, np.int64)
        cells[cell_indices] = values
        return cls(num_bits, cells)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        candidates = np.arange(len(keys))
        for probe in range(PROBES):
            stride, start = np.divmod(keys[candidates], self.bits)
            cell, bit = np.divmod(
                (start + probe * (stride % self.bits + 1)) % self.bits, 64
            )
            candidates = candidates[(self.cells[cell] >> bit) & 1 == 1]
        return candidates


def _bit_index(key_col: str, num_bits: int, probe: int) -> str:
    return f"({key_col} % {num_bits} + {probe} * ({key_col} div {num_bits} % {num_bits} + 1)) % {num_bits}"
