"""Helpers for processing Arrow batches with bounded memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256


def slice_by_text_size(
    batch: pa.RecordBatch, column: str, step: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with about 1 MiB of ``column`` data each. Slices start only at multiples of ``step``."""
    row_bytes = (
        pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    byte_offsets = (row_bytes.cumsum() - row_bytes)[::step]
    starts = (
        np.unique(byte_offsets // _SLICE_BYTES, return_index=True)[1] * step
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)
