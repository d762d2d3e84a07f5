"""Pack many small records into one compressed binary value to reduce shuffle rows and bytes.

Records are the columns of a matrix of 64-bit integers. ``BY_NUMBER`` stores each integer contiguously, which
compresses repeated values well. ``BY_BYTE`` groups bytes of the same significance (byte stream split), which
suits sorted or small values, whose high bytes barely vary.
"""

import numpy as np
import pyarrow as pa
import zstandard

from meterloom.llm.tasks import find_run_starts, iter_runs

BUNDLE_SCHEMA = "bucket long, bundle binary"
BY_NUMBER = np.dtype(np.uint64)
BY_BYTE = np.dtype(np.uint8)


def pack_bundles(
    records: np.ndarray, buckets: np.ndarray, unit: np.dtype = BY_BYTE
) -> pa.RecordBatch:
    """Compress each run of consecutive records with the same bucket into one row."""
    planes = (
        np.ascontiguousarray(records)
        .view(unit)
        .reshape(*records.shape, 8 // unit.itemsize)
        .transpose(0, 2, 1)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    # Arrow wraps a single buffer zero-copy. Building from a list would make an extra copy in Arrow's memory pool.
    data, offsets = bytearray(), [0]
    for start, end in iter_runs(buckets):
        data += compress(planes[:, :, start:end].tobytes())
        offsets.append(len(data))
    buffers = [None, pa.py_buffer(np.array(offsets, np.int32)), pa.py_buffer(data)]
    bundles = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch(
        {"bucket": buckets[find_run_starts(buckets)], "bundle": bundles}
    )


def unpack_bundles(
    table: pa.Table, n_fields: int, unit: np.dtype = BY_BYTE
) -> np.ndarray:
    """Decompress all bundles into a signed integer matrix with ``n_fields`` rows and one column per record."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [np.zeros((n_fields, 0), np.int64)]
    for bundle in table["bundle"]:
        planes = np.frombuffer(decompress(bundle.as_buffer()), unit).reshape(
            n_fields, 8 // unit.itemsize, -1
        )
        chunks.append(
            np.frombuffer(planes.transpose(0, 2, 1).tobytes(), np.int64).reshape(
                n_fields, -1
            )
        )
    return np.concatenate(chunks, axis=1)
