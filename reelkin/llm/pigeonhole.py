"""Blocking keys that guarantee 64-bit fingerprints within a Hamming distance share a bucket.

If fingerprints are split into ``r + k`` blocks, any two that differ in at most ``r`` bits match on
at least ``k`` blocks (Manku et al., WWW 2007). Each combination of ``k`` blocks defines one key.
"""

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64


def build_block_masks(
    n_fingerprints: int, max_distance: int, bucket_size: int
) -> list[int]:
    """Return one bitmask per blocking key.

    Uses the smallest ``k`` that gives at most ``bucket_size`` expected fingerprints per bucket.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    blocks_per_key = 1
    while n_fingerprints > bucket_size * 2 ** (
        64 * blocks_per_key / (max_distance + blocks_per_key)
    ):
        blocks_per_key += 1
    n_blocks = max_distance + blocks_per_key
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)]


def block_keys(fingerprint: Column, masks: list[int]) -> list[Column]:
    """Return the fingerprint's blocking key for each mask."""
    signed_masks = [lit(mask - (mask >> 63 << 64)).cast("long") for mask in masks]
    return [xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in signed_masks]
