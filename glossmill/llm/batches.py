"""Executor-side helpers for chunking Arrow batches of text and hashing their words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

_EIGHT_SPACES = np.frombuffer(b" " * 8, np.uint64)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about ``chunk_bytes`` in ``column`` to bound memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in iter_run_slices(np.cumsum(lengths) // chunk_bytes):
            yield batch[row_slice]


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (slice(*bounds) for bounds in pairwise(find_run_boundaries(values).tolist()))


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for all starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``keys`` found in ``sorted_keys``, and their positions in it."""
    positions = np.searchsorted(sorted_keys, keys)
    found = np.flatnonzero(positions < len(sorted_keys))
    found = found[sorted_keys[positions[found]] == keys[found]]
    return found, positions[found]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, whose ``split`` and ``lower`` are ASCII-only. Nulls become empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of ``True`` values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in a text."""
    byte_values = np.frombuffer(text, np.uint8)
    return find_true_runs(
        (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    )


def hash_words(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes, in text order, and the word count of each text.

    Words of up to 16 bytes are read as two uint64 values, so only longer ones need a Python loop.
    Bytes are XORed with a space, which no word contains, so zero padding cannot cause collisions.
    """
    texts = list(texts)
    buffer = b" ".join([*texts, b" " * 16])
    starts, ends = find_word_boundaries(buffer)
    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def read_uint64(offsets: np.ndarray) -> np.ndarray:
        word_masks = _BYTE_PREFIX_MASKS[np.clip(ends - offsets, 0, 8)]
        return (uint64_windows[offsets] ^ _EIGHT_SPACES) & word_masks

    hashes = hash_pairs(mix64(read_uint64(starts)), read_uint64(starts + 8))
    is_long = ends - starts > 16
    long_words = (
        buffer[a:b] for a, b in zip(starts[is_long].tolist(), ends[is_long].tolist())
    )
    hashes[is_long] = np.fromiter(map(xxhash.xxh3_64_intdigest, long_words), np.uint64)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` hashes by repeatedly merging shorter windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


class TokenStream:
    """A flat array of token hashes for a batch of texts, each wrapped in boundary tokens.

    A model predicts every word and the closing boundary; the opening boundary is only context.
    """

    BOUNDARY = xxhash.xxh3_64_intdigest(b" ")

    def __init__(self, texts: Iterable[bytes]):
        hashes, word_counts = hash_words(texts)
        self.predicted = word_counts + 1
        self.starts = np.cumsum(word_counts + 2) - word_counts - 2
        self.positions = concat_ranges(0, word_counts + 2)
        self.tokens = np.full(len(self.positions), self.BOUNDARY, np.uint64)
        self.tokens[concat_ranges(self.starts + 1, word_counts)] = hashes

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding its opening boundary token."""
        return np.add.reduceat(np.where(self.positions > 0, values, 0), self.starts)
