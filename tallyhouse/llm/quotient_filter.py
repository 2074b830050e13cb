"""An immutable rank-and-select counting quotient filter that supports merging and serialization.

Based on Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017).
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<BBQ")


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each split into a quotient and a remainder.

    Quotients are not stored. Remainders are stored in one sorted run per quotient, and the n-th
    occupied quotient maps to the n-th run. The filter is bulk-loaded, so it needs no empty slots.

    Attributes:
        remainder_bits: Number of low-order fingerprint bits that are stored.
        occupied: Whether each possible quotient has a run.
        run_ends: Whether each slot is the last in its run.
        remainders: The remainder stored in each slot.
        counts: Number of occurrences of each slot's fingerprint.
    """

    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, bits: int, counts: np.ndarray | int = 1
    ) -> "QuotientFilter":
        """Build a filter of unsigned ``bits``-bit fingerprints, sized for one quotient per slot."""
        # Merged filters arrive as sorted runs, which a stable sort only has to merge.
        order = np.argsort(fingerprints, kind="stable")
        sorted_values = fingerprints[order]
        counts = np.broadcast_to(counts, len(order))[order]
        is_last = _run_end_mask(sorted_values)
        distinct = sorted_values[is_last]
        totals = np.diff(np.cumsum(counts)[is_last], prepend=0)
        quotient_bits = min(max(len(distinct) - 1, 1).bit_length(), bits)
        remainder_bits = bits - quotient_bits
        quotients = distinct >> remainder_bits
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        remainders = distinct - (quotients << remainder_bits)
        return cls(
            remainder_bits, occupied, _run_end_mask(quotients), remainders, totals
        )

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters into one, resizing by moving bits from the remainder to the quotient."""
        fingerprints = np.concatenate([qf.fingerprints() for qf in filters])
        counts = np.concatenate([qf.counts for qf in filters])
        return cls.of(
            fingerprints, filters[0].quotient_bits + filters[0].remainder_bits, counts
        )

    @property
    def quotient_bits(self) -> int:
        """The number of high-order fingerprint bits used to select a run."""
        return len(self.occupied).bit_length() - 1

    def fingerprints(self) -> np.ndarray:
        """Reconstruct the full fingerprint of each slot, in ascending order."""
        run_indices = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied).astype(np.uint64)[run_indices]
        return quotients << self.remainder_bits | self.remainders

    def to_bytes(self) -> bytes:
        """Serialize the filter with under four metadata bits per slot, omitting counts of one."""
        has_count = self.counts > 1
        unpacked = np.unpackbits(
            self.remainders.astype("<u8").view(np.uint8), bitorder="little"
        )
        remainders = unpacked.reshape(-1, 64)[:, : self.remainder_bits].ravel()
        bits = np.concatenate([self.occupied, self.run_ends, has_count, remainders])
        header = _HEADER.pack(self.quotient_bits, self.remainder_bits, len(has_count))
        return (
            header
            + np.packbits(bits).tobytes()
            + self.counts[has_count].astype("<i8").tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter produced by ``to_bytes``."""
        quotient_bits, remainder_bits, n_slots = _HEADER.unpack_from(data)
        ends = np.cumsum(
            [1 << quotient_bits, n_slots, n_slots, n_slots * remainder_bits]
        )
        packed = np.frombuffer(data, np.uint8, -(-ends[-1] // 8), _HEADER.size)
        occupied, run_ends, has_count, low_bits, _ = np.split(
            np.unpackbits(packed).view(bool), ends
        )
        unpacked = np.zeros((n_slots, 64), bool)
        unpacked[:, :remainder_bits] = low_bits.reshape(n_slots, remainder_bits)
        remainders = np.packbits(unpacked, bitorder="little").view("<u8")
        counts = np.ones(n_slots, np.int64)
        counts[has_count] = np.frombuffer(
            data, "<i8", offset=_HEADER.size + len(packed)
        )
        return cls(remainder_bits, occupied, run_ends, remainders, counts)


def _run_end_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(sorted_values[1:] != sorted_values[:-1], True)[
        : len(sorted_values)
    ]
