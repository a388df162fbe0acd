"""Keyed pseudorandom permutations of 0..n-1, as a column expression.

Follows Black and Rogaway, "Ciphers with arbitrary finite domains" (CT-RSA 2002). Each row's position is
computed independently, so permuting a table requires no sort or lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import let
from shelfwatch.llm.expressions import int_div

_FEISTEL_STEPS = 8


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of ``0..size-1`` determined by ``key``, for sizes below 2**52.

    A Feistel network permutes a domain whose size is the smallest perfect square greater than ``size``.
    Out-of-range values are re-encrypted until they are in range (cycle-walking). No out-of-range value
    is visited twice, so the number of such values bounds the iteration count.
    """
    radix = F.floor(F.sqrt(size)) + 1

    def feistel_step(value: Column, step: Column) -> Column:
        high, low = int_div(value, radix), value % radix
        return low * radix + (high + F.pmod(F.xxhash64(key, step, low), radix)) % radix

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_STEPS)), value, feistel_step
        )

    def cycle_walk(start: Column) -> Column:
        steps = F.sequence(F.lit(1), radix * radix - size)
        return F.aggregate(
            steps,
            start,
            lambda value, _: F.when(value < size, value).otherwise(encrypt(value)),
        )

    return let(
        encrypt(index.cast("bigint")),
        lambda candidate: F.when(candidate < size, candidate).otherwise(
            cycle_walk(candidate)
        ),
    )
