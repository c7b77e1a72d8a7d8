"""Perfect binary codes whose codewords serve as anchors in the fingerprint space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CoveringCode:
    """A cyclic code of length ``bits`` with exactly one codeword within Hamming distance ``radius`` of any word."""

    bits: int
    radius: int
    generator: int

    @property
    def check_bits(self) -> int:
        return self.generator.bit_length() - 1

    @property
    def index_bits(self) -> int:
        """The number of high-order message bits; each value of these bits identifies one codeword."""
        return self.bits - self.check_bits

    def syndrome(self, word: Column) -> Column:
        """Compute the remainder modulo the generator polynomial. Words with equal syndromes differ by a codeword."""
        syndrome = F.lit(0)
        for check_bit in range(self.check_bits):
            mask = sum(
                (remainder >> check_bit & 1) << bit
                for bit, remainder in enumerate(self._remainders())
            )
            syndrome += F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << check_bit)
        return syndrome

    def flips_by_syndrome(self, max_flips: int) -> pa.Table:
        """For each syndrome, list the XOR masks that turn a word into a codeword in at most ``max_flips`` bit flips."""
        flips, syndromes = np.zeros((2, 1), np.int32)
        for bit, remainder in enumerate(self._remainders()):
            below_limit = np.bitwise_count(flips) < max_flips
            flips = np.append(flips, flips[below_limit] | 1 << bit)
            syndromes = np.append(syndromes, syndromes[below_limit] ^ remainder)
        grouped = pa.table({"syndrome": syndromes, "flip": flips}).group_by(
            "syndrome", use_threads=False
        )
        return grouped.aggregate([("flip", "list")]).rename_columns(
            {"flip_list": "flips"}
        )

    def _remainders(self) -> list[int]:
        """Return the syndrome of each single-bit word."""
        remainders = [1]
        while len(remainders) < self.bits:
            shifted = remainders[-1] << 1
            remainders.append(
                shifted ^ self.generator if shifted >> self.check_bits else shifted
            )
        return remainders


# The generator polynomials are x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 and x^4 + x + 1.
GOLAY = CoveringCode(bits=23, radius=3, generator=0b101011100011)
HAMMING = CoveringCode(bits=15, radius=1, generator=0b10011)
