"""Vectorized 64-bit hash functions that are deterministic across machines and runs."""

import numpy as np

from paperloom.llm.ragged import Ragged, lengths_to_offsets, ranges

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers with the SplitMix64 mixer; each seed gives a different bijection."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA * (seed + 1) % 2**64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_to_range(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map the upper 32 bits of each hash to ``[0, num_buckets)``, for up to 2**32 buckets."""
    return ((hashes >> 32) * np.asarray(num_buckets, np.uint64) >> 32).view(np.int64)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_low_bytes(windows: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Left-shift ``uint64_windows`` values to discard all but their lowest ``num_bytes`` bytes."""
    return windows << np.asarray(64 - 8 * np.minimum(num_bytes, 8), np.uint64)


def hash_strings(strings: Ragged) -> np.ndarray:
    """Hash each byte string in a ragged array."""
    lengths = strings.lengths
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = ranges(0, chunk_counts) << 3
    chunks = uint64_windows(strings.values)[
        np.repeat(strings.offsets[:-1], chunk_counts) + chunk_offsets
    ]
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunk_hashes = mix_hash(
        mask_low_bytes(chunks, remaining_bytes)
        + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
    )
    return Ragged(chunk_hashes, lengths_to_offsets(chunk_counts)).sums(np.uint64)


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a polynomial hash of each ``hashes[start:stop]``, in O(1) per span via prefix sums."""
    base = (GOLDEN_GAMMA * (8 * seed + 1)) % 2**64

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(base), out=prefix_sums[1:])
    return mix_hash(
        (prefix_sums[stops] - prefix_sums[starts])
        * powers(pow(base, -1, 2**64))[starts],
        seed,
    )
