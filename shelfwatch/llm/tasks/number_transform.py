"""Exact pattern matching of integer blocks within windows, using the number-theoretic transform (NTT).

A block matches a window at a given shift if and only if the sum of squared differences is zero. That sum is the
block's sum of squares, plus the window's sliding sum of squares, minus twice a convolution. Residues stay below
2**23, so sums of 32 products are exact in float64, and the butterflies can run as matrix multiplications.
"""

from __future__ import annotations

import math

import numpy as np

LONGEST_BLOCK = 1 << 13
_RADIX_BITS = 5


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))


# Primes below 2**23, in descending order, that have a root of unity for the maximum window length.
PRIMES = tuple(
    filter(
        _is_prime, range((1 << 23) - 2 * LONGEST_BLOCK + 1, 1 << 22, -2 * LONGEST_BLOCK)
    )
)


class NumberTheoreticTransform:
    """Column-wise NTT for a fixed power-of-two length and prime modulus."""

    def __init__(self, length: int, prime: int):
        self.prime = prime
        non_residue = next(
            number for number in range(2, prime) if pow(number, prime // 2, prime) != 1
        )
        root = pow(non_residue, (prime - 1) // length, prime)
        powers = np.ones(1, np.int64)
        while len(powers) < length:
            powers = np.append(powers, powers * pow(root, len(powers), prime) % prime)

        # Each stage splits every polynomial modulo z**n - root**exponent into remainders of degree below n / radix.
        self.splits, self.joins = [], []
        n_bits = length.bit_length() - 1
        exponents = np.zeros(1, np.int64)
        for stage_bits in np.array_split(range(n_bits), -(-n_bits // _RADIX_BITS)):
            radix = 1 << len(stage_bits)
            exponents = (exponents.reshape(-1, 1) + length * np.arange(radix)) // radix
            twiddle_exponents = exponents[..., None] * np.arange(radix)
            self.splits.append(powers[twiddle_exponents % length].astype(float))
            inverses = (
                powers[-twiddle_exponents % length] * pow(radix, -1, prime) % prime
            )
            self.joins.insert(0, np.ascontiguousarray(inverses.swapaxes(1, 2), float))

    def reduce(self, values: np.ndarray) -> np.ndarray:
        """Reduce values modulo the prime, returning the signed residues closest to zero."""
        multiples = values * (1 / self.prime)
        np.rint(multiples, out=multiples)
        multiples *= self.prime
        return np.subtract(values, multiples, out=multiples)

    def _run(self, stages: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
        for matrices in stages:
            columns = self.reduce(
                matrices @ columns.reshape(*matrices.shape[:2], -1)
            ).reshape(columns.shape)
        return columns

    def convolve(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the column-wise cyclic convolution of two arrays of residues."""
        return self._run(
            self.joins,
            self.reduce(self._run(self.splits, left) * self._run(self.splits, right)),
        )


class BlockMatcher:
    """Exact block matcher that caches transforms by length and prime."""

    def __init__(self) -> None:
        self._transforms: dict[tuple[int, int], NumberTheoreticTransform] = {}

    def _vanishes(
        self, blocks: np.ndarray, windows: np.ndarray, prime: int
    ) -> np.ndarray:
        """Return whether the sum of squared differences is zero modulo ``prime``, for each shift and column."""
        size, key = len(blocks), (len(windows), prime)
        transform = self._transforms.get(key) or self._transforms.setdefault(
            key, NumberTheoreticTransform(*key)
        )
        blocks, windows = (
            transform.reduce(np.ascontiguousarray(values, float))
            for values in (blocks, windows)
        )
        correlation = transform.convolve(
            np.vstack([blocks[::-1], np.zeros_like(blocks)]), windows
        )[size - 1 : -1]
        cum_squares = transform.reduce(windows * windows).cumsum(axis=0)
        sq_distances = (
            cum_squares[size - 1 : -1]
            + transform.reduce(blocks * blocks).sum(axis=0)
            - 2 * correlation
        )
        sq_distances[1:] -= cum_squares[: size - 1]
        return transform.reduce(sq_distances) == 0

    def occurrences(
        self, blocks: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of columns whose block occurs in its window, and their match mask by shift.

        Blocks are columns of n non-negative integers, windows have 2n, and shifts range from 0 to n - 1. To rule out
        false positives, candidates are rechecked with more primes until the primes' product exceeds any possible sum.
        """
        max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
        columns = np.arange(blocks.shape[1])
        matches = True
        modulus = 1
        for prime in PRIMES:
            matches = matches & self._vanishes(blocks, windows, prime)
            mask = matches.any(axis=0)
            columns = columns[mask]
            matches = matches[:, mask]
            blocks = blocks[:, mask]
            windows = windows[:, mask]
            modulus *= prime
            if modulus > max_sum or not len(columns):
                break
        return columns, matches
