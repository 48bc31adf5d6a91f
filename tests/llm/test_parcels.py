"""Tests that records round-trip through serialization at any payload size."""

import numpy as np
import pyarrow as pa
import pytest

from glossmill.llm import parcels

RECORD_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])


def make_packed_records(size: int, buckets: int) -> tuple[np.ndarray, pa.RecordBatch]:
    keys = np.sort(np.random.default_rng(buckets).integers(0, 2**64, size, np.uint64))
    records = np.rec.fromarrays([keys, np.arange(size)], RECORD_DTYPE)
    return records, parcels.serialize_records(
        records, parcels.assign_buckets(keys, buckets)
    )


@pytest.mark.parametrize("size", [0, 1, 2000])
@pytest.mark.parametrize("buckets", [1, 7, 6_000_000])
def test_records_round_trip_and_are_partitioned_by_bucket(size, buckets):
    records, batch = make_packed_records(size, buckets)
    assert parcels.deserialize_records(batch, RECORD_DTYPE).tolist() == records.tolist()
    for i, bucket in enumerate(batch["bucket"].to_pylist()):
        keys = parcels.deserialize_records(batch[i : i + 1], RECORD_DTYPE)["key"]
        assert set(parcels.assign_buckets(keys, buckets)) == {bucket}


def test_compresses_only_large_payloads_and_deserializes_mixed_batches():
    (large_records, large_batch), (small_records, small_batch) = make_packed_records(
        2000, 7
    ), make_packed_records(2000, 6_000_000)
    assert (
        large_batch["is_compressed"].false_count
        == small_batch["is_compressed"].true_count
        == 0
    )
    combined = parcels.deserialize_records(
        pa.concat_batches([large_batch, small_batch]), RECORD_DTYPE
    )
    assert sorted(combined.tolist()) == sorted(
        large_records.tolist() + small_records.tolist()
    )


def test_bucket_is_fully_read_in_bounded_chunks():
    records, batch = make_packed_records(100, 1)
    chunks = list(
        parcels.iter_record_chunks([batch] * 10, RECORD_DTYPE, 3 * records.nbytes)
    )
    assert list(map(len, chunks)) == [300, 300, 300, 100]
    assert np.concatenate(chunks).tolist() == records.tolist() * 10
