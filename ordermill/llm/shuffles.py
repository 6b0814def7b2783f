"""Pseudorandom permutations of 0..n-1 as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 24


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """Where ``index`` goes in the permutation of 0..n-1 that ``key`` selects.

    A swap-or-not shuffle: each round pairs the numbers that add up to a keyed constant and
    swaps a pair if its keyed bit says so. It needs no table and fits any n.
    """

    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *key), n) - at, n)
        return F.when(F.xxhash64(F.greatest(at, other), turn, *key).bitwiseAND(F.lit(1)) == 1, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)
