"""A keyed permutation of mixed-radix digit arrays, implemented with Spark's built-in functions.

Uses an alternating Feistel network with digit-wise addition, as in the FFX mode (Bellare, Rogaway and Spies, 2010).
The digits at even and odd indices form the two halves. Each round adds a keyed hash of one half to the other.
Every round is invertible given the key, so distinct values never map to the same pseudonym.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.columns import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher. Set ``inverse`` to decrypt values encrypted with the same secret."""

    secret: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Apply the permutation for ``domain``, preserving each digit's radix. Digits with radix 1 stay fixed."""
        key = F.lit(hashlib.sha256(f"{domain}:{self.secret}".encode()).hexdigest())
        first_round, last_round, sign = (
            (ROUNDS - 1, 0, -1) if self.inverse else (0, ROUNDS - 1, 1)
        )

        def apply_round(radix: Column, state: Column, round_no: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: (i + round_no) % 2 == 1)
            seed = _hash_parts(
                key, round_no, F.size(state), fixed_half.cast("array<string>")
            )

            def shift_digit(round_hash: Column, digit: Column, i: Column) -> Column:
                shift = F.conv(
                    F.substring(_hash_parts(round_hash, i), 1, 15), 16, 10
                ).cast("long")
                return F.when(
                    (i + round_no) % 2 == 0, F.pmod(digit + sign * shift, radix[i])
                ).otherwise(digit)

            return let(
                seed,
                lambda round_hash: F.transform(
                    state, lambda digit, i: shift_digit(round_hash, digit, i)
                ),
            )

        rounds = F.sequence(F.lit(first_round), F.lit(last_round))
        initial_state = digits.cast("array<long>")
        return let(
            radices,
            lambda radix: F.aggregate(
                rounds, initial_state, lambda state, n: apply_round(radix, state, n)
            ),
        )


def _hash_parts(*parts: Column) -> Column:
    return F.sha2(F.concat_ws(",", *parts), 256)
