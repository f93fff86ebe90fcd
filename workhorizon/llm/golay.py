"""Fuzzy hashing with the binary Golay code, as a Spark expression.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. A word's keys are the indices that it and its 23 one-bit neighbours decode to, giving
either one or six keys. Two words within distance 2 share a neighbour, and therefore a key. See
Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing",
2000.
"""

import json
from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def codeword_indices(word: Column) -> Column:
    """Return the indices of the codewords near a 23-bit word, nearest first."""
    check_bits, corrections = _build_decoding_tables()
    index = F.shiftright(word, CHECK_BITS).cast("int")
    received = word.bitwiseAND((1 << CHECK_BITS) - 1).cast("int")
    syndrome = F.from_json(F.lit(check_bits), "array<int>")[index].bitwiseXOR(received)
    flip_masks = F.from_json(F.lit(corrections), "array<array<int>>")[syndrome]
    return F.transform(flip_masks, lambda mask: index.bitwiseXOR(mask))


@cache
def _build_decoding_tables() -> tuple[str, str]:
    """Build two JSON lookup tables: check bits by index, and index bits to flip by syndrome."""
    bits = [1 << i for i in range(WORD_BITS)]
    errors = (
        sum(error_bits)
        for weight in range(4)
        for error_bits in combinations(bits, weight)
    )
    error_by_syndrome = {_syndrome(error): error for error in errors}
    bit_syndromes = {bit: _syndrome(bit) for bit in (0, *bits)}

    def get_flip_masks(syndrome: int) -> list[int]:
        codeword_masks = (
            bit ^ error_by_syndrome[syndrome ^ delta]
            for bit, delta in bit_syndromes.items()
        )
        return list(dict.fromkeys(mask >> CHECK_BITS for mask in codeword_masks))

    check_bits = [_syndrome(index << CHECK_BITS) for index in range(1 << INDEX_BITS)]
    return json.dumps(check_bits), json.dumps(
        [get_flip_masks(syndrome) for syndrome in range(1 << CHECK_BITS)]
    )


def _syndrome(word: int) -> int:
    while word >> CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word
