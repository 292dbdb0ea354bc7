"""Arrow batches in small slices, for Python workers that share an executor's memory with the JVM."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_ROWS = 256


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """All rows of the batches, few at a time: what a function makes of a slice is gone before the next one."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()  # workers live on beside the JVM
