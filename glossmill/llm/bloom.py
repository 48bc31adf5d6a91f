"""A log-frequency Bloom filter (Talbot and Osborne, 2007) over 64-bit keys.

Each count is quantized to its bit length, called its level, and the key is inserted once per level
up to that value. A lookup probes successive levels until the first miss. Levels are therefore never
underestimated, and the probability of overestimating by n is the false-positive rate to the power n.
"""

import numpy as np

from glossmill.llm.batches import mix64

MAX_LEVEL = 63
# The estimated count for each level: the geometric mean of the bounds of its count range.
LEVEL_COUNTS = np.array(
    [0.0] + [(2**n * (2 ** (n + 1) - 1)) ** 0.5 for n in range(MAX_LEVEL)]
)

_BITS_PER_PROBE = 5


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Return the filter's 64-bit blocks. Twelve bits per entry give about 1% false positives."""
    levels = np.frexp(counts)[1]
    blocks = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(blocks, *_get_probe_positions(keys, level, len(blocks)))
    return blocks


def lookup_levels(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's level, or 0 if the key is not in the filter."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        block_indices, masks = _get_probe_positions(
            keys[active_indices], level, len(blocks)
        )
        active_indices = active_indices[blocks[block_indices] & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _get_probe_positions(
    keys: np.ndarray, level: int, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and bit mask. Using one block makes a probe one memory read."""
    hashes = mix64(keys ^ mix64(np.array([level], np.uint64)))
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * np.uint64(num_blocks) >> 32).view(np.int64), masks
