"""Arrow batches of sorted rows, taken group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """Consecutive rows with one value of ``key``, across batches. One group is
    held at a time."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for start, end in zip(edges[:-1], edges[1:]):
            if held and values[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = values[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)
