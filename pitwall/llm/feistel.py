"""A keyed permutation of mixed-radix numbers, as a Spark column expression.

This is an alternating Feistel network with digit-wise addition, as in the FFX mode of Bellare,
Rogaway and Spies (2010). Each round adds a pseudorandom function of one half of the digits to the
other half. Every round is invertible, so distinct inputs always produce distinct outputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm.expressions import let

_NUM_ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Map an array of digits, each below its radix, to another such array. `inverse` reverses the mapping."""
    midpoint = F.floor(F.size(digits) / 2)

    def apply_round(state: Column, round_index: Column) -> Column:
        def in_active_half(index: Column) -> Column:
            return (index < midpoint) == (round_index % 2 == 0)

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            shift = F.conv(F.substring(_digest(seed, index), 1, 14), 16, 10).cast(
                "bigint"
            )
            shifted = F.pmod(
                digit - shift if inverse else digit + shift, radices[index]
            ).cast("int")
            return F.when(in_active_half(index), shifted).otherwise(digit)

        inactive_half = F.filter(state, lambda _, index: ~in_active_half(index)).cast(
            "array<string>"
        )
        return let(
            _digest(key, F.size(state), round_index, inactive_half),
            lambda seed: F.transform(
                state, lambda digit, index: shift_digit(seed, digit, index)
            ),
        )

    rounds = F.lit(sorted(range(_NUM_ROUNDS), reverse=inverse))
    return F.aggregate(rounds, digits.cast("array<int>"), apply_round)


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws(",", *parts), 256)
