"""Pack fixed-size records into binary payloads for shuffling, one row per chunk and bucket.

This takes a fraction of the bytes and time of shuffling one row per record. Payloads shrink as the
bucket count grows, down to single records, so small ones are handled without a Python-level loop.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from glossmill.llm.batches import iter_chunks, find_run_boundaries

PAYLOAD_SCHEMA = "bucket int, parcel binary, is_compressed boolean"
MIN_COMPRESSED_BYTES = 512


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign hashes to buckets by their high bits, so sorting by hash also sorts by bucket."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)


def serialize_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records already grouped by bucket into payload rows, compressed if large enough."""
    boundaries = find_run_boundaries(buckets)
    payloads = cut_records(records, boundaries)
    is_compressed = records.nbytes >= MIN_COMPRESSED_BYTES * len(payloads)
    if is_compressed:
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = pa.array(
            [compress(payload.as_buffer()) for payload in payloads], pa.binary()
        )
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[boundaries[:-1]], pa.int32()),
            "parcel": payloads,
            "is_compressed": np.full(len(payloads), is_compressed),
        }
    )


def deserialize_records(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize a batch of payload rows into records. Order is not preserved."""
    uncompressed = batch["parcel"].filter(pc.invert(batch["is_compressed"]))
    compressed = batch["parcel"].filter(batch["is_compressed"])
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [
        concat_binary(uncompressed),
        *(decompress(payload.as_buffer()) for payload in compressed),
    ]
    return np.frombuffer(b"".join(buffers), dtype)


def iter_record_chunks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, chunk_bytes: int
) -> Iterator[np.ndarray]:
    """Yield one bucket's records in chunks of about ``chunk_bytes`` bytes.

    A hot hash can arrive once from every chunk of the corpus. A task that reduces each yielded
    chunk before reading the next only keeps the bucket's distinct hashes in memory.
    """
    buffer = bytearray()
    for batch in iter_chunks(batches, chunk_bytes // 4 + 1, "parcel"):
        buffer += deserialize_records(batch, dtype).data
        if len(buffer) >= chunk_bytes:
            yield np.frombuffer(buffer, dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, dtype)


def cut_records(records: np.ndarray, boundaries: np.ndarray) -> pa.BinaryArray:
    """Split records at ``boundaries`` and return each slice as one binary value."""
    offsets = pa.array(boundaries * records.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(records.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, offsets, data]
    )


def concat_binary(values: pa.Array) -> pa.Buffer:
    """Concatenate binary values."""
    list_array = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return pc.binary_join(list_array, b"")[0].as_buffer()
