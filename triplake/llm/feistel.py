"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

The digits at even and odd positions form the two halves of a Feistel network. Each round adds a
keyed SHA-256 hash of one half to every digit of the other, modulo that digit's radix. Rounds are
invertible, so distinct inputs never collide. Every digit stays in range, so no cycle walking is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from triplake.llm.expressions import let

_ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply the permutation, or its inverse, to an array of digits, each less than its radix."""
    first_round, last_round, sign = (
        (_ROUNDS - 1, 0, -1) if inverse else (0, _ROUNDS - 1, 1)
    )

    def apply_network(bound_radices: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            other_half = F.filter(
                state, lambda _, position: position % 2 != round_index % 2
            ).cast("array<string>")

            def shift_digit(digit: Column, position: Column) -> Column:
                digest = sha2(
                    concat_ws(",", key, size(state), round_index, position, other_half),
                    256,
                )
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted_digit = pmod(digit + sign * shift, bound_radices[position])
                return when(position % 2 == round_index % 2, shifted_digit).otherwise(
                    digit
                )

            return transform(state, shift_digit)

        rounds = sequence(lit(first_round), lit(last_round))
        return aggregate(rounds, digits.cast("array<long>"), apply_round)

    return let(radices, apply_network)
